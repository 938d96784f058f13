"""Operational and analytical reports over the log and the detail tables.

Each report is a lazy DataFrame transform.  Aggregations collapse hot keys
(such as the placeholder session) map-side before any shuffle; joins run on
pre-aggregated sides; windows only ever span small, bounded groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adfunnel.functions.age_band import age_band
from adfunnel.functions.days import date_to_day, day_to_date, event_date
from adfunnel.functions.idcard import idcard_form
from adfunnel.functions.payload import payload_form
from adfunnel.model import (
    CUSTOMER_SCHEMA,
    DAY,
    LOG_SCHEMA,
    SESSION,
    STAGE_CLICK,
    STAGE_CODES,
    STAGE_EXPOSURE,
    STAGE_REGISTER,
    STAGE_TARGET,
    STATUS,
)
from adfunnel.operators.metrics import count_distinct_non_null, count_rows, share_of_day
from adfunnel.operators.profile_join import profile_pair_counts
from adfunnel.operators.sessionize import visit_starts


def _count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def valid_stage_rows(log: DataFrame) -> DataFrame:
    """Rows whose code is exactly one of the seven stage codes."""
    return log.where(F.col(STATUS).isin(list(STAGE_CODES)))


def _stage_list(stage_codes: DataFrame) -> DataFrame:
    # The code list holds one row per valid code; restricting it to the seven
    # codes bounds the broadcast side at seven rows.
    return F.broadcast(stage_codes.where(F.col(STATUS).isin(list(STAGE_CODES))))


# ---------------------------------------------------------------- funnel

def funnel_stage_counts_daily(log: DataFrame, stage_codes: DataFrame) -> DataFrame:
    """Events and distinct sessions per day and valid stage, with the stage name."""
    counts = valid_stage_rows(log).groupBy(DAY, STATUS).agg(
        count_rows().alias("event_count"), count_distinct_non_null(SESSION).alias("session_count")
    )
    return counts.join(_stage_list(stage_codes).select(STATUS, "stage_name"), STATUS, "left").select(
        DAY, STATUS, "stage_name", "event_count", "session_count"
    )


def session_funnel_depth(log: DataFrame, stage_codes: DataFrame) -> DataFrame:
    """Per session: deepest funnel step, rows, first and last day, whether it clicked."""
    rows = valid_stage_rows(log).where(F.col(SESSION).isNotNull())
    steps = rows.select(SESSION, STATUS, DAY).join(_stage_list(stage_codes).select(STATUS, "funnel_step"), STATUS, "left")
    return steps.groupBy(SESSION).agg(
        F.max("funnel_step").cast("int").alias("deepest_step"),
        count_rows().alias("row_count"),
        F.min(DAY).alias("first_day"),
        F.max(DAY).alias("last_day"),
        F.max(F.col(STATUS) == STAGE_CLICK).alias("has_click"),
    )


def funnel_conversion_by_source(log: DataFrame) -> DataFrame:
    """Exposures, clicks and registrations per day and source, with rates."""
    rows = log.where(F.col(STATUS).isin(STAGE_EXPOSURE, STAGE_CLICK, STAGE_REGISTER))
    g = rows.groupBy(DAY, "sources").agg(
        _count_if(F.col(STATUS) == STAGE_EXPOSURE).alias("exposures"),
        _count_if(F.col(STATUS) == STAGE_CLICK).alias("clicks"),
        _count_if(F.col(STATUS) == STAGE_REGISTER).alias("registrations"),
    )
    return g.select(
        DAY, "sources", "exposures", "clicks", "registrations",
        F.try_divide(F.col("clicks").cast("double"), F.col("exposures").cast("double")).alias("click_rate"),
        F.try_divide(F.col("registrations").cast("double"), F.col("clicks").cast("double")).alias("register_rate"),
    )


def funnel_path_counts(log: DataFrame) -> DataFrame:
    """How many sessions (and rows) follow each path of distinct stage codes."""
    rows = valid_stage_rows(log).where(F.col(SESSION).isNotNull())
    per_code = rows.groupBy(SESSION, STATUS).agg(count_rows().alias("_n"))
    per_session = per_code.groupBy(SESSION).agg(
        F.array_join(F.array_sort(F.collect_list(STATUS)), ">").alias("path"),
        F.sum("_n").alias("_rows"),
    )
    return per_session.groupBy("path").agg(count_rows().alias("sessions"), F.sum("_rows").cast("bigint").alias("rows"))


# ---------------------------------------------------------------- profile joins

def ctr_by_age_band(log: DataFrame, customers: DataFrame) -> DataFrame:
    """Profile-joined exposures and clicks per day and age band, with click-through.

    Exposure and click rows come from one scan of the log and are paired with
    customers in one join (the stage code is an event dimension), so customer
    detail is collapsed once.
    """
    prof = customers.withColumn("age_range", age_band("age")).select(SESSION, "age_range")
    events = log.where(F.col(STATUS).isin(STAGE_EXPOSURE, STAGE_CLICK)).select(
        SESSION, DAY, F.col(STATUS).alias("_kind")
    )
    pairs = profile_pair_counts(events, prof, [DAY, "_kind"], ["age_range"], "_pairs")
    g = pairs.groupBy(DAY, "age_range").agg(
        F.sum(F.when(F.col("_kind") == STAGE_EXPOSURE, F.col("_pairs")).otherwise(0)).cast("bigint").alias(
            "exposure_pairs"
        ),
        F.sum(F.when(F.col("_kind") == STAGE_CLICK, F.col("_pairs")).otherwise(0)).cast("bigint").alias("click_pairs"),
    )
    return g.withColumn(
        "ctr", F.try_divide(F.col("click_pairs").cast("double"), F.col("exposure_pairs").cast("double"))
    )


def top_ads_by_clicks_daily(clicks: DataFrame, customers: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` ads per day by profile-joined clicks (ties by ad id)."""
    counts = profile_pair_counts(
        clicks.select(SESSION, DAY), customers.where(F.col("aid").isNotNull()).select(SESSION, "aid"),
        [DAY], ["aid"], "click_count",
    )
    w = Window.partitionBy(DAY).orderBy(F.col("click_count").desc(), F.col("aid").asc())
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top).select(
        DAY, F.col("rank").cast("int").alias("rank"), "aid", "click_count"
    )


def creative_clicks_daily(clicks: DataFrame, customers: DataFrame) -> DataFrame:
    """Profile-joined clicks per day, creative (matter) and ad."""
    return profile_pair_counts(
        clicks.select(SESSION, DAY), customers.select(SESSION, "matter_id", "aid"),
        [DAY], ["matter_id", "aid"], "click_count",
    ).select(DAY, "matter_id", "aid", "click_count")


def join_fanout_profile(exposures: DataFrame, customers: DataFrame) -> DataFrame:
    """Per day: exposures matching no, one or several customer rows, and the pairs.

    Exposures are collapsed to counts per (session, day).  Customer rows are
    collapsed per (session, day) and then per session into the total and a
    small map from day to count (one entry per day the session has customer
    rows), so a single join on the session gives each exposure group its
    matches and its same-day matches.  No raw rows are paired.
    """
    e = exposures.groupBy(SESSION, DAY).agg(count_rows().alias("_e"))
    c_day = customers.where(F.col(SESSION).isNotNull()).groupBy(SESSION, DAY).agg(count_rows().alias("_n"))
    c = c_day.groupBy(SESSION).agg(
        F.sum("_n").alias("_m"), F.map_from_entries(F.collect_list(F.struct(DAY, "_n"))).alias("_by_day")
    )
    j = e.join(c, SESSION, "left")
    m = F.coalesce(F.col("_m"), F.lit(0))
    same = F.coalesce(F.try_element_at(F.col("_by_day"), F.col(DAY)), F.lit(0))
    return j.groupBy(DAY).agg(
        F.sum("_e").cast("bigint").alias("exposures"),
        F.sum(F.when(m == 0, F.col("_e")).otherwise(0)).cast("bigint").alias("no_match"),
        F.sum(F.when(m == 1, F.col("_e")).otherwise(0)).cast("bigint").alias("one_match"),
        F.sum(F.when(m >= 2, F.col("_e")).otherwise(0)).cast("bigint").alias("many_match"),
        F.sum(F.col("_e") * m).cast("bigint").alias("pairs"),
        F.sum(F.col("_e") * (m - same)).cast("bigint").alias("other_day_pairs"),
    )


def orphan_events(log: DataFrame, customers: DataFrame) -> DataFrame:
    """Exposures, clicks and registrations per day and code whose session has no
    customer row on any day (a NULL session is always an orphan)."""
    ev = log.where(F.col(STATUS).isin(STAGE_EXPOSURE, STAGE_CLICK, STAGE_REGISTER))
    per = ev.groupBy(DAY, STATUS, SESSION).agg(count_rows().alias("_n"))
    known = customers.where(F.col(SESSION).isNotNull()).select(SESSION).distinct().withColumn("_known", F.lit(True))
    j = per.join(known, SESSION, "left")
    return j.groupBy(DAY, STATUS).agg(
        F.sum("_n").cast("bigint").alias("events"),
        F.sum(F.when(F.col("_known").isNull(), F.col("_n")).otherwise(0)).cast("bigint").alias("orphans"),
    )


# ---------------------------------------------------------------- customers

def daily_reach(customers: DataFrame) -> DataFrame:
    """Distinct people, distinct devices and events per day."""
    return customers.groupBy(DAY).agg(
        count_distinct_non_null("idcard").alias("people"),
        count_distinct_non_null("device_num").alias("devices"),
        count_rows().alias("events"),
    )


def new_people_per_day(customers: DataFrame) -> DataFrame:
    """People seen for the first time versus returning people, per day."""
    seen = customers.where(F.col("idcard").isNotNull()).select("idcard", DAY).distinct()
    first = F.min(DAY).over(Window.partitionBy("idcard"))
    flagged = seen.withColumn("_first", first)
    return flagged.groupBy(DAY).agg(
        _count_if(F.col(DAY) == F.col("_first")).alias("new_people"),
        _count_if(F.col(DAY) > F.col("_first")).alias("returning_people"),
    )


def device_type_share_daily(customers: DataFrame) -> DataFrame:
    """Customer events per day and device type, with the share of the day."""
    g = customers.groupBy(DAY, "device_type").agg(count_rows().alias("events"))
    return g.select(DAY, "device_type", "events", share_of_day("events").alias("share"))


def area_reach(customers: DataFrame) -> DataFrame:
    """Distinct people, events, first and last day per area code, all days."""
    return customers.groupBy("area_code").agg(
        count_distinct_non_null("idcard").alias("people"),
        count_rows().alias("events"),
        F.min(DAY).alias("first_day"),
        F.max(DAY).alias("last_day"),
    )


def idcard_quality_daily(customers: DataFrame) -> DataFrame:
    """Per day: rows by personal-id form, and rows without age or gender."""
    form = idcard_form("idcard")
    return customers.groupBy(DAY).agg(
        count_rows().alias("rows"),
        *[_count_if(form == f).alias(f"id_{f}") for f in ("null", "unknown", "empty", "18", "15", "other")],
        _count_if(F.col("age").isNull()).alias("age_null"),
        _count_if(F.col("gender").isNull()).alias("gender_null"),
    )


def customer_detail_dedup(customers: DataFrame) -> DataFrame:
    """One row per distinct customer detail row, with how many copies there were."""
    cols = CUSTOMER_SCHEMA.fieldNames()
    return customers.groupBy(*cols).agg(count_rows().alias("dup_count")).select(*cols, "dup_count")


def register_distinct_users(registrations: DataFrame) -> DataFrame:
    """Registration events and distinct registered users per day, device, source, channel."""
    return registrations.groupBy(DAY, "device_type", "sources", "channels").agg(
        count_rows().alias("register_count"),
        count_distinct_non_null("user_register").alias("distinct_users"),
    )


def age_bands_of(customers: DataFrame, function_name: str) -> DataFrame:
    """Each distinct age of customer detail with the band the SQL function gives it."""
    ages = customers.select("age").distinct()
    return ages.select(F.col("age").cast("int").alias("age"), F.call_function(function_name, F.col("age").cast("string")).alias("age_range"))


# ---------------------------------------------------------------- log quality

def late_rows_report(log: DataFrame) -> DataFrame:
    """Rows per day by how many days after the event (UTC+8) they were filed."""
    lag = F.datediff(day_to_date(DAY), event_date("ct")).cast("int")
    return log.groupBy(DAY, lag.alias("lag_days")).agg(count_rows().alias("row_count"))


def duplicate_rows_report(log: DataFrame) -> DataFrame:
    """Per day: rows, distinct rows over all nine columns, and the excess."""
    cols = LOG_SCHEMA.fieldNames()
    distinct = log.groupBy(*cols).agg(count_rows().alias("_n"))
    return distinct.groupBy(DAY).agg(
        F.sum("_n").cast("bigint").alias("row_count"), count_rows().alias("distinct_rows")
    ).withColumn("excess_rows", F.col("row_count") - F.col("distinct_rows"))


def payload_parse_errors(log: DataFrame) -> DataFrame:
    """Per day and code as written: missing, empty, unparseable and usable payloads."""
    form = payload_form("exts")
    return log.groupBy(DAY, STATUS).agg(
        *[_count_if(form == f).alias(f"exts_{f}") for f in ("null", "empty", "invalid", "ok")]
    )


def hot_sessions_report(log: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` sessions by rows, with their exposure and customer rows and days."""
    g = log.where(F.col(SESSION).isNotNull()).groupBy(SESSION).agg(
        count_rows().alias("row_count"),
        _count_if(F.col(STATUS) == STAGE_EXPOSURE).alias("exposure_rows"),
        _count_if(F.col(STATUS) == STAGE_TARGET).alias("customer_rows"),
        count_distinct_non_null(DAY).alias("days"),
    )
    order = [F.col("row_count").desc(), F.col(SESSION).asc()]
    topk = g.orderBy(*order).limit(top)
    return topk.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", SESSION, "row_count", "exposure_rows", "customer_rows", "days"
    )


def session_dimension_conflicts(log: DataFrame) -> DataFrame:
    """Sessions whose rows disagree on source or channel (NULL is one value)."""

    def values(c: str) -> Column:
        return count_distinct_non_null(c) + F.max(F.when(F.col(c).isNull(), 1).otherwise(0))

    g = log.where(F.col(SESSION).isNotNull()).groupBy(SESSION).agg(
        values("sources").cast("bigint").alias("source_values"),
        values("channels").cast("bigint").alias("channel_values"),
        count_rows().alias("row_count"),
    )
    return g.where((F.col("source_values") > 1) | (F.col("channel_values") > 1))


# ---------------------------------------------------------------- time series

def _log_day_grid(log: DataFrame, keys: DataFrame) -> DataFrame:
    """Every row of ``keys`` paired with every calendar day from the log's first
    to its last day, built by exploding a date sequence per key (no join).

    The two bounds are scalars computed by one small aggregate over the day
    column; they travel to the plan as literals.
    """
    lo, hi = log.agg(F.min(day_to_date(DAY)), F.max(day_to_date(DAY))).first()
    if lo is None:
        return keys.select(*keys.columns, F.lit(None).cast("date").alias("_date"), F.lit(None).cast("date").alias("_lo"),
                           F.lit(None).cast("string").alias(DAY)).where(F.lit(False))
    return keys.select(
        *keys.columns,
        F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("_date"),
        F.lit(lo).alias("_lo"),
    ).withColumn(DAY, date_to_day("_date"))


def daily_volume_anomalies(log: DataFrame, window_days: int = 7, threshold: float = 3.0) -> DataFrame:
    """Days whose exposures per source deviate by more than ``threshold``
    standard deviations from the previous ``window_days`` log days."""
    ex = log.where(F.col(STATUS) == STAGE_EXPOSURE)
    counts = ex.groupBy("sources", DAY).agg(count_rows().alias("_n"))
    grid = _log_day_grid(log, ex.select("sources").distinct())
    filled = grid.join(
        counts.withColumnRenamed("sources", "_src").withColumnRenamed(DAY, "_day"),
        (grid["sources"].eqNullSafe(F.col("_src"))) & (grid[DAY] == F.col("_day")),
        "left",
    ).select("sources", DAY, "_date", "_lo", F.coalesce("_n", F.lit(0)).cast("bigint").alias("exposures"))
    w = Window.partitionBy("sources").orderBy("_date").rowsBetween(-window_days, -1)
    full = F.date_sub("_date", window_days) >= F.col("_lo")
    mean = F.when(full, F.avg("exposures").over(w))
    std = F.when(full, F.stddev_pop("exposures").over(w))
    out = filled.select("sources", DAY, "exposures", mean.alias("mean7"), std.alias("std7"))
    z = F.when(F.col("std7").isNotNull() & (F.col("std7") != 0), (F.col("exposures") - F.col("mean7")) / F.col("std7"))
    return out.withColumn("z", z).withColumn("anomaly", F.coalesce(F.abs(F.col("z")) > threshold, F.lit(False)))


def channel_rolling_7day(log: DataFrame, window_days: int = 7) -> DataFrame:
    """Rolling exposures, clicks and click-through per channel over ``window_days``."""
    rows = log.where(F.col(STATUS).isin(STAGE_EXPOSURE, STAGE_CLICK) & F.col("channels").isNotNull())
    counts = rows.groupBy("channels", DAY).agg(
        _count_if(F.col(STATUS) == STAGE_EXPOSURE).alias("_e"), _count_if(F.col(STATUS) == STAGE_CLICK).alias("_k")
    )
    grid = _log_day_grid(log, rows.select("channels").distinct())
    filled = grid.join(counts, ["channels", DAY], "left")
    w = Window.partitionBy("channels").orderBy("_date").rowsBetween(-(window_days - 1), 0)
    out = filled.select(
        "channels", DAY,
        F.sum(F.coalesce("_e", F.lit(0))).over(w).cast("bigint").alias("exposures_7d"),
        F.sum(F.coalesce("_k", F.lit(0))).over(w).cast("bigint").alias("clicks_7d"),
    )
    return out.withColumn(
        "ctr_7d", F.try_divide(F.col("clicks_7d").cast("double"), F.col("exposures_7d").cast("double"))
    )


# ---------------------------------------------------------------- visits

VISIT_GAP_MS = 1_800_000


def device_visit_rows(log: DataFrame) -> DataFrame:
    """Rows that belong to a device's visits, collapsed to counts per
    (device, time, session): ``device_num, ct, release_session, n``."""
    rows = log.where(F.col("device_num").isNotNull() & F.col("ct").isNotNull())
    return rows.groupBy("device_num", "ct", SESSION).agg(count_rows().alias("n"))


def visits_of(weighted_rows: DataFrame, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """Visits from rows collapsed per (device, time, session) with counts ``n``."""
    tagged = visit_starts(weighted_rows, "device_num", "ct", gap_ms)
    return tagged.groupBy("device_num", "visit_start").agg(
        F.max("ct").alias("visit_end"),
        F.sum("n").cast("bigint").alias("row_count"),
        count_distinct_non_null(SESSION).alias("session_count"),
    ).select("device_num", "visit_start", "visit_end", "row_count", "session_count")


def device_visits(log: DataFrame, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """Visits per device: runs of rows whose consecutive event times differ by at
    most ``gap_ms``; start, end, rows and distinct sessions of each visit."""
    return visits_of(device_visit_rows(log), gap_ms)


def device_visits_daily(log: DataFrame, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """Per calendar day (UTC+8) of a visit's start: visits, devices with a
    visit, and the log rows those visits hold."""
    v = device_visits(log, gap_ms)
    return v.groupBy(date_to_day(event_date("visit_start")).alias("visit_day")).agg(
        count_rows().alias("visits"),
        count_distinct_non_null("device_num").alias("devices"),
        F.sum("row_count").cast("bigint").alias("rows"),
    )


def session_depth_by_day(log: DataFrame, stage_codes: DataFrame) -> DataFrame:
    """Sessions per first log day and deepest funnel step reached, to chart
    where each day's sessions leave the funnel."""
    depth = session_funnel_depth(log, stage_codes)
    return depth.groupBy("first_day", "deepest_step").agg(count_rows().alias("sessions"))
