"""Numeric predicates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(c: Column) -> Column:
    """True for a non-NULL value that is neither NaN nor infinite.

    Spark orders NaN above +infinity, so ``abs(c) < inf`` is false for NaN,
    infinities and NULL (NULL comparisons are not true).
    """
    return F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False))


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL so that aggregates skip it, as pandas does."""
    return F.when(~F.isnan(c), c)
