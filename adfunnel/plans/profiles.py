"""Per-person profile maintained by merging customer detail day by day.

Each merge stores the day's contribution per (person, session) in a
day-partitioned contributions table, replacing those days, so merging a day
twice changes nothing and days can arrive in any order or grouping.  The
profile table is partitioned into hash buckets of the person id; a merge
recomputes only the buckets of people it touched, from all of their stored
contributions, and replaces just those buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.model import DAY, SESSION
from adfunnel.operators.metrics import count_distinct_non_null, count_rows
from adfunnel.sources.sinks import table_exists, write_day_partitions
from adfunnel.sources.tables import read_table

PROFILE_BUCKETS = 64

CONTRIBUTION_SCHEMA = T.StructType(
    [
        T.StructField("idcard", T.StringType()),
        T.StructField(SESSION, T.StringType()),
        T.StructField("events", T.LongType()),
        T.StructField("bucket", T.IntegerType()),
        T.StructField(DAY, T.StringType()),
    ]
)
PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("idcard", T.StringType()),
        T.StructField("first_day", T.StringType()),
        T.StructField("last_day", T.StringType()),
        T.StructField("days_seen", T.LongType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("session_count", T.LongType()),
        T.StructField("bucket", T.IntegerType()),
    ]
)


def person_bucket(idcard: str = "idcard"):
    return F.pmod(F.xxhash64(F.col(idcard)), F.lit(PROFILE_BUCKETS)).cast("int")


def contributions(customers: DataFrame) -> DataFrame:
    """Rows per (person, day, session) of customer detail; NULL ids are nobody."""
    return (
        customers.where(F.col("idcard").isNotNull())
        .groupBy("idcard", DAY, SESSION)
        .agg(count_rows().alias("events"))
        .withColumn("bucket", person_bucket())
    )


def profiles_of(contrib: DataFrame) -> DataFrame:
    """Profile rows from stored contributions."""
    return contrib.groupBy("bucket", "idcard").agg(
        F.min(DAY).alias("first_day"),
        F.max(DAY).alias("last_day"),
        count_distinct_non_null(DAY).alias("days_seen"),
        F.sum("events").cast("bigint").alias("event_count"),
        count_distinct_non_null(SESSION).alias("session_count"),
    )


def merge_customer_days(spark: SparkSession, customers: DataFrame, store: str) -> None:
    """Merge the days present in ``customers`` into the profile store at ``store``."""
    contrib_path, profile_path = f"{store}/contributions", f"{store}/profile"
    contrib = contributions(customers)
    days = [r[0] for r in customers.select(DAY).distinct().collect()]
    # People whose rows are replaced may be missing from the new ones, so their buckets are recomputed too.
    replaced = set()
    if table_exists(spark, contrib_path):
        before = read_table(spark, contrib_path, CONTRIBUTION_SCHEMA).where(F.col(DAY).isin(days))
        replaced = {r[0] for r in before.select("bucket").distinct().collect()}
    write_day_partitions(contrib, contrib_path, CONTRIBUTION_SCHEMA, "overwrite", days=days)
    # Buckets are a fixed, small set of integers.
    written = read_table(spark, contrib_path, CONTRIBUTION_SCHEMA).where(F.col(DAY).isin(days))
    touched = sorted(replaced | {r[0] for r in written.select("bucket").distinct().collect()})
    if not touched:
        return
    stored = read_table(spark, contrib_path, CONTRIBUTION_SCHEMA).where(F.col("bucket").isin(touched))
    fresh = profiles_of(stored)
    cols = PROFILE_SCHEMA.fieldNames()
    # A row without a person makes the write replace buckets that became empty as well.
    marks = spark.createDataFrame([(b,) for b in touched], "bucket int").select(
        *(F.col("bucket") if f.name == "bucket" else F.lit(None).cast(f.dataType).alias(f.name) for f in PROFILE_SCHEMA)
    )
    fresh.select(*cols).unionByName(marks.select(*cols)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "bucket"
    ).parquet(profile_path)


def read_profiles(spark: SparkSession, store: str) -> DataFrame:
    """The stored profile table: one row per person."""
    path = f"{store}/profile"
    if not table_exists(spark, path):
        return spark.createDataFrame([], PROFILE_SCHEMA).drop("bucket")
    return read_table(spark, path, PROFILE_SCHEMA).where(F.col("idcard").isNotNull()).drop("bucket")
