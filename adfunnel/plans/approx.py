"""Approximate and sampled views for dashboards and exploration.

Distinct counts use mergeable sketches (theta and HyperLogLog++), quantiles
use Spark's approximate percentile; all are aggregate functions with
map-side partial aggregation, so no group is ever materialised whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.model import CUSTOMER_SOURCES_DIMS, DAY, SESSION, STAGE_CLICK, STAGE_EXPOSURE, STATUS
from adfunnel.operators.metrics import count_rows

# Theta sketches with 2^14 nominal entries count exactly up to 16,384 distinct
# values and stay within about 0.8% relative standard error above that.
THETA_LG_NOM_ENTRIES = 14
# Relative standard deviation for HyperLogLog++ distinct counts.
HLL_RSD = 0.01
# Accuracy of approximate percentiles: rank error at most 1/accuracy.
PERCENTILE_ACCURACY = 10_000


def approx_reach_by_source(customers: DataFrame) -> DataFrame:
    """Estimated distinct people and exact events per day, source, channel, device."""
    return customers.groupBy(DAY, *CUSTOMER_SOURCES_DIMS).agg(
        # The sketch ignores empty strings, so every id gets a one-character
        # prefix: '' then counts as a value while distinctness is unchanged.
        F.theta_sketch_estimate(
            F.theta_sketch_agg(F.concat(F.lit("#"), F.col("idcard")), THETA_LG_NOM_ENTRIES)
        ).cast("double").alias(
            "people_estimate"
        ),
        count_rows().alias("events"),
    )


def approx_distinct_devices_daily(log: DataFrame) -> DataFrame:
    """Estimated distinct devices and exact rows per day and code as written."""
    return log.groupBy(DAY, STATUS).agg(
        F.approx_count_distinct("device_num", HLL_RSD).cast("double").alias("devices_estimate"),
        count_rows().alias("rows"),
    )


def approx_click_delay_percentiles(log: DataFrame) -> DataFrame:
    """Per day of first exposure: sessions and approximate p50/p90/p99 of the
    delay from a session's first exposure to its first click."""
    rows = log.where(F.col(SESSION).isNotNull() & F.col(STATUS).isin(STAGE_EXPOSURE, STAGE_CLICK))
    is_exp = F.col(STATUS) == STAGE_EXPOSURE
    is_click = F.col(STATUS) == STAGE_CLICK
    per_session = rows.groupBy(SESSION).agg(
        F.min(F.when(is_exp, F.col("ct"))).alias("_first_exp"),
        F.min(F.when(is_click, F.col("ct"))).alias("_first_click"),
        F.min(F.when(is_exp, F.col(DAY))).alias("day"),
    ).where(F.col("_first_exp").isNotNull() & F.col("_first_click").isNotNull())
    delays = per_session.select("day", (F.col("_first_click") - F.col("_first_exp")).alias("delay_ms"))
    q = F.percentile_approx("delay_ms", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return delays.groupBy("day").agg(count_rows().alias("sessions"), q.alias("_q")).select(
        "day", "sessions",
        F.col("_q")[0].cast("bigint").alias("p50_ms"),
        F.col("_q")[1].cast("bigint").alias("p90_ms"),
        F.col("_q")[2].cast("bigint").alias("p99_ms"),
    )


def approx_heavy_sessions(log: DataFrame, report_share: float = 0.0045) -> DataFrame:
    """Sessions carrying at least ``report_share`` of their day's rows.

    Counts per (day, session) are exact (map-side partial aggregation keeps
    the shuffle at one row per session and partition), so the reported share
    is exact; the report threshold sits between the must-report and
    must-not-report levels of the heavy-hitter definition.
    """
    per = log.where(F.col(SESSION).isNotNull()).groupBy(DAY, SESSION).agg(count_rows().alias("_n"))
    totals = log.groupBy(DAY).agg(count_rows().alias("_total"))
    share = F.col("_n") / F.col("_total")
    return per.join(totals, DAY).select(DAY, SESSION, share.alias("share_estimate")).where(
        F.col("share_estimate") >= report_share
    )


def session_sample_key(session: str, seed: int):
    """A uniform number in [0, 1) fixed by the session id and ``seed``."""
    return F.pmod(F.xxhash64(F.col(session), F.lit(int(seed))), F.lit(1 << 53)).cast("double") / float(1 << 53)


def sample_sessions(log: DataFrame, rate: float = 0.01, seed: int = 7) -> DataFrame:
    """All rows of a repeatable random ``rate`` sample of sessions.

    A session is in or out as a whole, decided by a hash of its id and the
    seed, so the choice does not depend on the session's size and needs no
    shuffle.
    """
    return log.where(F.col(SESSION).isNotNull() & (session_sample_key(SESSION, seed) < F.lit(float(rate))))


def approx_top_channels_daily(log: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` channels per day by exposures."""
    counts = log.where((F.col(STATUS) == STAGE_EXPOSURE) & F.col("channels").isNotNull()).groupBy(
        DAY, "channels"
    ).agg(count_rows().alias("count_estimate"))
    w = Window.partitionBy(DAY).orderBy(F.col("count_estimate").desc(), F.col("channels").asc())
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top).select(
        DAY, "rank", "channels", "count_estimate"
    )
