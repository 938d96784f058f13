"""Writing day-partitioned Parquet tables.

Every table is partitioned by ``bdp_day``.  An overwrite replaces only the
days it writes (dynamic partition overwrite) and keeps every other day, so
reruns and backfills are idempotent.  Columns are matched by name to the
table's declared schema, never by position.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.model import DAY

# Hard bound on files per day for compacted tables.
DEFAULT_FILES_PER_DAY = 4


def align_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, in its order, cast to its types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def spread_within_days(df: DataFrame, files_per_day: int) -> DataFrame:
    """Shuffle rows so each day lands in at most ``files_per_day`` write tasks.

    Rows are keyed by (day, salt) where the salt is a hash of the whole row
    modulo ``files_per_day``.  Each key goes to exactly one task, so each day
    is written as at most ``files_per_day`` files of about equal size, however
    large or skewed the day is.  The salt is a pure function of the row, so a
    retried task reproduces the same split.
    """
    n = int(files_per_day)
    if n < 1:
        raise ValueError("files_per_day must be at least 1")
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(n))
    return df.withColumn("_file_slot", salt).repartition(F.col(DAY), F.col("_file_slot")).drop("_file_slot")


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table is readable at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def stored_days(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Distinct ``bdp_day`` values stored in the table (reads only file metadata)."""
    return spark.read.schema(schema).parquet(path).select(DAY).distinct()


def clear_days(spark: SparkSession, path: str, schema: T.StructType, days: Iterable[str]) -> None:
    """Replace the given day partitions of the table at ``path`` with nothing.

    Uses ``INSERT OVERWRITE ... PARTITION (bdp_day = d)`` with an empty query on
    a temporary external table definition over ``path``, so Spark's own
    overwrite removes the day's files.  Dropping the definition afterwards
    leaves the data in place.
    """
    days = sorted(set(days))
    if not days:
        return
    name = f"adfunnel_clear_{uuid.uuid4().hex}"
    data_cols = [f for f in schema.fields if f.name != DAY]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in data_cols)
    spark.sql(
        f"CREATE TABLE {name} ({ddl}, `{DAY}` string) USING parquet "
        f"PARTITIONED BY (`{DAY}`) LOCATION '{path}'"
    )
    try:
        nulls = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()})" for f in data_cols)
        for d in days:
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION (`{DAY}` = '{d}') SELECT {nulls} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def write_day_partitions(
    df: DataFrame,
    path: str,
    schema: T.StructType,
    mode: str = "overwrite",
    files_per_day: int | None = None,
    days: Sequence[str] | None = None,
    laid_out: bool = False,
) -> None:
    """Write ``df`` into the day-partitioned Parquet table at ``path``.

    ``mode="overwrite"`` replaces exactly the days present in ``df`` and keeps
    all others; ``mode="append"`` adds rows.  When ``days`` lists the days this
    write is responsible for, those of them with no rows in ``df`` are cleared,
    so a day that became empty does not keep stale rows.  Columns are matched
    to ``schema`` by name.

    The emptied days are those that the write itself does not come across, so
    the rows are computed once and not kept.

    File layout: by default rows are rebalanced by day (the ``REBALANCE``
    hint), so adaptive execution writes each day as files of about the
    advisory partition size, as many as the day's volume needs.
    ``files_per_day`` instead bounds each day to that many even files (see
    ``spread_within_days``).  Rows that already lie in few tasks a day are
    written from there if ``laid_out`` is set.
    """
    if mode not in ("overwrite", "append"):
        raise ValueError(f"unsupported mode {mode!r}")
    spark = df.sparkSession
    out = align_to_schema(df, schema)
    if files_per_day is not None:
        out = spread_within_days(out, files_per_day)
    elif not laid_out:
        out = out.hint("rebalance", DAY)
    stored, written = set(), Observation()
    if days is not None and mode == "overwrite" and table_exists(spark, path):
        wanted = sorted(set(days))
        stored = {
            r[0]
            for r in stored_days(spark, path, schema).where(F.col(DAY).isin(wanted)).collect()
        }
        if stored:
            # One entry per day.
            out = out.observe(written, F.collect_set(DAY).alias("days"))
    (
        out.write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(DAY)
        .parquet(path)
    )
    if stored:
        clear_days(spark, path, schema, stored - set(written.get["days"]))


def day_row_counts(spark: SparkSession, path: str, schema: T.StructType, days: Sequence[str]) -> DataFrame:
    """Rows stored per requested day (0 for a day with none): ``bdp_day, row_count``.

    The requested days are a small list built on the driver; the stored
    counts come from a scan pruned to those day partitions.
    """
    wanted = spark.createDataFrame([(d,) for d in sorted(set(days))], f"{DAY} string")
    if not table_exists(spark, path):
        return wanted.withColumn("row_count", F.lit(0).cast("bigint"))
    counts = (
        spark.read.schema(schema).parquet(path)
        .where(F.col(DAY).isin(sorted(set(days))))
        .groupBy(DAY)
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    return wanted.join(counts, DAY, "left").select(DAY, F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"))
