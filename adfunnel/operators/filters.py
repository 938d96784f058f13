"""Day and stage filters.

Both are plain equality predicates on columns, so Catalyst pushes them into
the Parquet scan (``PushedFilters``) and, on a day-partitioned table, prunes
partitions (``PartitionFilters``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.model import DAY, STATUS


def filter_day(df: DataFrame, day: str) -> DataFrame:
    """Rows of one log day."""
    return df.where(F.col(DAY) == F.lit(day))


def filter_days(df: DataFrame, days: Sequence[str] | None) -> DataFrame:
    """Rows of the given log days; all rows when ``days`` is None."""
    if days is None:
        return df
    days = sorted(set(days))
    if len(days) == 1:
        return filter_day(df, days[0])
    return df.where(F.col(DAY).isin(days))


def filter_stage(df: DataFrame, code: str, days: Sequence[str] | None = None) -> DataFrame:
    """Rows whose ``release_status`` equals ``code`` exactly (no trimming)."""
    return filter_days(df.where(F.col(STATUS) == F.lit(code)), days)


def stamp_day(df: DataFrame, day: str) -> DataFrame:
    """Append ``bdp_day`` as a constant last column."""
    return df.withColumn(DAY, F.lit(day))
