"""Batch jobs that publish tables. Each is safe to rerun after a failure at any stage."""
