"""Aggregates of money amounts and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def money_sum(c: Column) -> Column:
    """Sum of two-place amounts as decimal(22,2); NULLs ignored, NULL when all are NULL."""
    return F.sum(c).cast("decimal(22,2)")


def mean(c: Column) -> Column:
    """Mean of the non-NULL values, as a double."""
    return F.avg(c.cast("double"))
