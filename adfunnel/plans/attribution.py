"""Click attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adfunnel.model import DAY, SESSION, STAGE_CLICK, STAGE_EXPOSURE, STATUS
from adfunnel.operators.asof import DEFAULT_BUCKET_MS, asof_latest


def last_touch_attribution(log: DataFrame, bucket_ms: int = DEFAULT_BUCKET_MS) -> DataFrame:
    """Each click with the source and channel of the latest exposure of its session
    at or before the click's time, on any day.

    Exposures at the same time are first reduced to the least (source,
    channel), NULL first, so the lookup side has one row per (session, time).
    Clicks without such an exposure get NULLs.
    """
    clicks = log.where(
        (F.col(STATUS) == STAGE_CLICK) & F.col(SESSION).isNotNull() & F.col("ct").isNotNull()
    ).select(SESSION, "ct", DAY)
    exposures = (
        log.where((F.col(STATUS) == STAGE_EXPOSURE) & F.col("ct").isNotNull() & F.col(SESSION).isNotNull())
        .groupBy(SESSION, "ct")
        .agg(F.min(F.struct("sources", "channels")).alias("_sc"))
        .select(SESSION, "ct", F.col("_sc.sources").alias("sources"), F.col("_sc.channels").alias("channels"))
    )
    matched = asof_latest(clicks, exposures, SESSION, "ct", ["sources", "channels"], bucket_ms)
    return matched.select(
        SESSION, "ct", DAY,
        F.col("match.sources").alias("exp_sources"),
        F.col("match.channels").alias("exp_channels"),
        F.col("match.ct").alias("exp_ct"),
    )
