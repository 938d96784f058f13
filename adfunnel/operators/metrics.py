"""Counting, distinct counting and shares of a day's total.

All aggregates are plain ``groupBy`` aggregations, which Spark splits into a
map-side partial aggregate and a final one, so a hot group is collapsed before
the shuffle.  NULL is a group value like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.model import DAY


def count_rows() -> Column:
    """``count(*)`` as a bigint."""
    return F.count(F.lit(1))


def count_by_dims(df: DataFrame, dims: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per combination of ``dims``."""
    return df.groupBy(*dims).agg(count_rows().alias(name))


def count_non_null(col: str) -> Column:
    """Non-NULL values of ``col`` (the empty string counts)."""
    return F.count(F.col(col))


def count_distinct_non_null(col: str) -> Column:
    """Exact number of distinct non-NULL values of ``col``."""
    return F.count_distinct(F.col(col))


def max_per_group(col: str) -> Column:
    """Greatest value of ``col`` in the group."""
    return F.max(F.col(col))


def share_of_day(count_col: str, total: Column | None = None) -> Column:
    """``count_col`` divided by the day's total, as an unrounded fraction.

    Without ``total`` the denominator is the sum of ``count_col`` over the day,
    computed by a window over already-aggregated rows (a day holds one row per
    dimension combination, so the window partition is small).  Division by
    zero yields NULL.
    """
    denom = total if total is not None else F.sum(F.col(count_col)).over(Window.partitionBy(DAY))
    return F.try_divide(F.col(count_col).cast("double"), denom.cast("double"))


def count_total_per_day(df: DataFrame, name: str = "day_total") -> DataFrame:
    """Rows per day, kept lazy so it can be joined back to aggregates."""
    return df.groupBy(DAY).agg(count_rows().alias(name))
