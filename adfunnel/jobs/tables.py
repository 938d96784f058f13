"""Writing a job's table and reading it back."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adfunnel.session import new_run_dir
from adfunnel.sources.sinks import write_day_partitions
from adfunnel.sources.tables import read_table


def write_and_read_back(
    spark: SparkSession,
    df: DataFrame,
    name: str,
    schema: T.StructType,
    files_per_day: int | None = None,
    days: Sequence[str] | None = None,
    path: str | None = None,
) -> DataFrame:
    """Write ``df`` as day-partitioned table ``name`` and return the stored rows.

    Without ``path`` the table goes to a fresh folder of this run.
    """
    target = path or f"{new_run_dir(spark, name)}/{name}"
    write_day_partitions(df, target, schema, "overwrite", files_per_day, days)
    return read_table(spark, target, schema)
