"""Usage metrics from equipment hour meters, computed with Spark."""

__version__ = "0.1.0"
