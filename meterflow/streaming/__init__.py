"""Structured Streaming jobs that incrementally update versioned tables.

Readings can arrive months late and must not be dropped, so no job sets a watermark. Results do
not depend on micro-batch boundaries, and a restarted job neither loses nor duplicates rows.
"""
