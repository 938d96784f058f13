"""Gap-based sessionization: rows of a key split into visits wherever two
consecutive times (in time order) are more than ``gap_ms`` apart.

A window over the whole key would put a hot key (the all-zero placeholder
device) into one task.  Rows are instead windowed per (key, time bucket):

1. Within a bucket, each row's previous time comes from ``lag``; the first
   row of a bucket takes the last time of the nearest earlier occupied
   bucket, carried forward over per-bucket summaries (one row per occupied
   bucket of a key, a small group).  A row starts a visit when it has no
   previous time or the gap exceeds ``gap_ms``.
2. Each row's visit start is the latest visit start at or before it, found
   the same way: within the bucket, else carried from earlier buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_MS = 60_000


def visit_starts(df: DataFrame, key: str, time: str, gap_ms: int, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """``df`` with ``visit_start``: the time of the first row of the row's visit.

    Rows with a NULL key or time get a NULL visit start.
    """
    rows = df.withColumn("_bucket", F.floor(F.col(time) / F.lit(bucket_ms)))
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(time)
    summary = rows.where(F.col(key).isNotNull() & F.col(time).isNotNull()).groupBy(key, "_bucket").agg(
        F.max(time).alias("_last")
    )
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.withColumn("_carry_last", F.max("_last").over(earlier))
    prev = F.coalesce(F.lag(time).over(in_bucket), F.col("_carry_last"))
    flagged = rows.join(carried.select(key, "_bucket", "_carry_last"), [key, "_bucket"], "left").withColumn(
        "_start", F.when(prev.isNull() | ((F.col(time) - prev) > gap_ms), F.col(time))
    )
    local_start = F.max("_start").over(in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    starts = flagged.where(F.col("_start").isNotNull()).groupBy(key, "_bucket").agg(F.max("_start").alias("_bs"))
    carried_start = starts.join(summary.select(key, "_bucket"), [key, "_bucket"], "right").withColumn(
        "_carry_start", F.max("_bs").over(earlier)
    ).select(key, "_bucket", "_carry_start")
    out = flagged.withColumn("_local_start", local_start).join(carried_start, [key, "_bucket"], "left")
    visit = F.when(F.col(key).isNotNull() & F.col(time).isNotNull(), F.coalesce("_local_start", "_carry_start"))
    return out.withColumn("visit_start", visit).drop("_bucket", "_carry_last", "_start", "_local_start", "_carry_start")
