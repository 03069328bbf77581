"""Column expressions used across the jobs; all are built-in Spark functions."""

from repolake.functions import columns

__all__ = ["columns"]
