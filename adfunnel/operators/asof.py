"""As-of lookup: for each probe row, the latest earlier-or-equal lookup row
of the same key.

Spark has no as-of join, and a window over the whole key would put a hot key
(the placeholder session) into one task.  The lookup is split by time
bucket instead:

1. Lookup rows and probe rows are windowed per (key, bucket), ordered by
   time, which finds the latest lookup row inside the probe's bucket.
2. Per (key, bucket) the latest lookup row is summarised; a window over
   those summaries per key (one row per occupied bucket, a small group)
   carries the latest lookup row of earlier buckets forward.
3. A probe without a match in its own bucket takes the carried row.

Every window partition is bounded by one key's rows within one bucket, or by
its number of occupied buckets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET_MS = 3_600_000


def asof_latest(
    probes: DataFrame,
    refs: DataFrame,
    key: str,
    time: str,
    payload: Sequence[str],
    bucket_ms: int = DEFAULT_BUCKET_MS,
) -> DataFrame:
    """``probes`` with a struct column ``match`` holding ``time`` and ``payload``
    of the latest ``refs`` row with the same ``key`` and ``time`` not above the
    probe's.  ``refs`` must already hold one row per (key, time); ``match`` is
    NULL when no such row exists.  Probe rows are all kept, repeats included.
    """
    fields = [time, *payload]
    ref_type = refs.select(F.struct(*[F.col(c) for c in fields]).alias("r")).schema["r"].dataType
    probe_type = probes.select(F.struct(*[F.col(c) for c in probes.columns]).alias("p")).schema["p"].dataType
    # A NULL key matches nothing, so lookup rows without a key are dropped.
    ref_rows = refs.where(F.col(key).isNotNull()).select(
        key, time, F.lit(0).alias("_kind"), F.struct(*[F.col(c) for c in fields]).alias("_ref"),
        F.lit(None).cast(probe_type).alias("_probe"),
    )
    # Probe rows carry all their columns along, so no join back is needed.
    probe_rows = probes.select(
        key, time, F.lit(1).alias("_kind"), F.lit(None).cast(ref_type).alias("_ref"),
        F.struct(*[F.col(c) for c in probes.columns]).alias("_probe"),
    )
    bucket = F.floor(F.col(time) / F.lit(bucket_ms))
    both = ref_rows.unionByName(probe_rows).withColumn("_bucket", bucket)
    in_bucket = Window.partitionBy(key, "_bucket").orderBy(time, "_kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    windowed = both.withColumn("_local", F.last("_ref", ignorenulls=True).over(in_bucket))
    local = windowed.where(F.col("_kind") == 1)
    # The summary is taken from the windowed rows, which are already
    # partitioned by (key, bucket), so both branches share one shuffle.
    summary = windowed.groupBy(key, "_bucket").agg(F.max("_ref").alias("_latest"))
    earlier = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = summary.withColumn("_carry", F.last("_latest", ignorenulls=True).over(earlier)).select(
        key, "_bucket", "_carry"
    )
    matched = local.join(carried, [key, "_bucket"], "left")
    return matched.select("_probe.*", F.coalesce("_local", "_carry").alias("match"))
