"""Jobs that exercise single table-level operators over the whole input tables.

Each shows one building block on real data: a scan, a projection, a filter,
a stamp, a counting or sharing aggregate, a payload or id derivation, the
session-profile join, the files-per-day bound, and the shared-read marts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adfunnel.functions.age_band import age_band
from adfunnel.functions.idcard import age_from_idcard, gender_from_idcard
from adfunnel.functions.payload import with_payload_values
from adfunnel.jobs import inputs
from adfunnel.jobs.inputs import AGE_RANGE_SQL, CUSTOMER_DETAIL_SQL, LOG_CUSTOMER_DETAIL_SQL, payload_value_sql
from adfunnel.jobs.tables import write_and_read_back
from adfunnel.model import (
    CUSTOMER_PAYLOAD_KEYS,
    DAY,
    EVENT_SCHEMA,
    REGISTER_PAYLOAD_KEY,
    SESSION,
    STAGE_CLICK,
    STAGE_EXPOSURE,
    STAGE_REGISTER,
    STAGE_TARGET,
    STATUS,
)
from adfunnel.operators.filters import filter_day, filter_stage, stamp_day
from adfunnel.operators.metrics import (
    count_by_dims,
    count_distinct_non_null,
    count_non_null,
    count_total_per_day,
    max_per_group,
    share_of_day,
)
from adfunnel.operators.profile_join import profile_pair_counts
from adfunnel.plans import detail, marts
from adfunnel.plans.mart_schemas import CUSTOMER_CUBE_SCHEMA, CUSTOMER_SOURCES_SCHEMA
from adfunnel.plans.runs import table_day_counts
from adfunnel.session import new_run_dir
from adfunnel.sources.sinks import write_day_partitions
from adfunnel.sources.tables import scan_projected as project_exprs

# The log day the single-day operators are shown on.
SAMPLE_DAY = "20260309"
# Expressions of the payload-free event projection, in output order.
EVENT_PROJECTION = ["release_session", "release_status", "device_num", "device_type", "sources", "channels", "ct",
                    "bdp_day"]


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log, read with its declared schema."""
    return inputs.session_log(spark, data_dir)


def scan_projected(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw log through an ordered list of SQL expressions (payload dropped)."""
    return project_exprs(inputs.session_log(spark, data_dir), EVENT_PROJECTION)


def repartition_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure detail written so that each day has at most four files."""
    rows = detail.exposure_detail(inputs.session_log(spark, data_dir))
    return write_and_read_back(spark, rows, "dw_exposure", EVENT_SCHEMA, files_per_day=4)


def shared_scan_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both customer marts written from one persisted read of customer detail;
    returns the rows each holds per day."""
    run = new_run_dir(spark, "customer_marts")
    cust = inputs.customers(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_day_partitions(marts.customer_sources(cust), f"{run}/dm_customer_sources", CUSTOMER_SOURCES_SCHEMA)
        write_day_partitions(marts.customer_cube(cust), f"{run}/dm_customer_cube", CUSTOMER_CUBE_SCHEMA)
        days = [r[0] for r in cust.select(DAY).distinct().collect()]
    finally:
        cust.unpersist()
    counts = table_day_counts(spark, run, days, tables=("dm_customer_sources", "dm_customer_cube"))
    return counts.where(F.col("row_count") > 0)


def filter_day_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows of one day."""
    return filter_day(inputs.session_log(spark, data_dir), SAMPLE_DAY)


def filter_stage_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-customer (stage 01) log rows of one day."""
    return filter_stage(inputs.session_log(spark, data_dir), STAGE_TARGET, [SAMPLE_DAY])


def stamp_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One day's exposures per source, with the day appended as the last column."""
    day = filter_stage(inputs.session_log(spark, data_dir), STAGE_EXPOSURE, [SAMPLE_DAY])
    return stamp_day(count_by_dims(day, ["sources"], "exposures"), SAMPLE_DAY)


def join_session_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure, click and registration rows paired with customer rows of their
    session (any day), counted per event day and code."""
    log = inputs.session_log(spark, data_dir)
    events = log.where(F.col(STATUS).isin(STAGE_EXPOSURE, STAGE_CLICK, STAGE_REGISTER)).select(SESSION, DAY, STATUS)
    return profile_pair_counts(events, inputs.customers(spark, data_dir).select(SESSION), [DAY, STATUS], [], "pairs")


def count_by_dims_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows per day, code as written and device type."""
    return count_by_dims(inputs.session_log(spark, data_dir), [DAY, STATUS, "device_type"], "rows")


def count_non_null_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer rows with a personal id ('' counts) per day."""
    return inputs.customers(spark, data_dir).groupBy(DAY).agg(count_non_null("idcard").alias("with_id"))


def count_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct personal ids per day and source."""
    return inputs.customers(spark, data_dir).groupBy(DAY, "sources").agg(
        count_distinct_non_null("idcard").alias("users")
    )


def count_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposures per day."""
    return count_total_per_day(detail.exposure_detail(inputs.session_log(spark, data_dir)), "exposures")


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposures per day and source, with the share of the day."""
    c = count_by_dims(detail.exposure_detail(inputs.session_log(spark, data_dir)), [DAY, "sources"], "exposures")
    return c.withColumn("share", share_of_day("exposures"))


def max_per_group_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest log day and event time per source and channel."""
    return inputs.session_log(spark, data_dir).groupBy("sources", "channels").agg(
        max_per_group(DAY).alias("last_day"), max_per_group("ct").alias("last_ct")
    )


def flatten_json_attrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row with the nine known payload keys lifted into columns."""
    keys = [*CUSTOMER_PAYLOAD_KEYS, REGISTER_PAYLOAD_KEY]
    return with_payload_values(inputs.session_log(spark, data_dir), keys).select(SESSION, STATUS, *keys, DAY)


def derive_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct id of target-customer payloads with its derived age."""
    ids = detail.customer_detail(inputs.session_log(spark, data_dir)).select("idcard").distinct()
    return ids.select("idcard", age_from_idcard("idcard").alias("age"))


def derive_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct id of target-customer payloads with its derived gender."""
    ids = detail.customer_detail(inputs.session_log(spark, data_dir)).select("idcard").distinct()
    return ids.select("idcard", gender_from_idcard("idcard").alias("gender"))


def band_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct age of customer detail with its band (column expression)."""
    ages = inputs.customers(spark, data_dir).select("age").distinct()
    return ages.select("age", age_band("age").alias("age_range"))


# Reference SQL (DuckDB).
SCAN_TABLE_SQL = "SELECT * FROM session_log"
SCAN_PROJECTED_SQL = f"SELECT {', '.join(EVENT_PROJECTION)} FROM session_log"
REPARTITION_OUTPUT_SQL = (
    "SELECT release_session, release_status, device_num, device_type, sources, channels, ct, bdp_day "
    "FROM session_log WHERE release_status = '03'"
)
SHARED_SCAN_MARTS_SQL = f"""
SELECT 'dm_customer_sources' AS table_name, bdp_day, count(*) AS row_count FROM (
  SELECT DISTINCT sources, channels, device_type, bdp_day FROM ({CUSTOMER_DETAIL_SQL})) GROUP BY bdp_day
UNION ALL
SELECT 'dm_customer_cube', bdp_day, count(*) FROM (
  SELECT DISTINCT sources, channels, device_type, {AGE_RANGE_SQL} AS age_range, gender, area_code, bdp_day
  FROM ({CUSTOMER_DETAIL_SQL})) GROUP BY bdp_day
"""
FILTER_DAY_SQL = f"SELECT * FROM session_log WHERE bdp_day = '{SAMPLE_DAY}'"
FILTER_STAGE_SQL = f"SELECT * FROM session_log WHERE bdp_day = '{SAMPLE_DAY}' AND release_status = '01'"
STAMP_DAY_SQL = (
    f"SELECT sources, count(*) AS exposures, '{SAMPLE_DAY}' AS bdp_day FROM session_log "
    f"WHERE bdp_day = '{SAMPLE_DAY}' AND release_status = '03' GROUP BY sources"
)
JOIN_SESSION_PROFILE_SQL = f"""
SELECT l.bdp_day, l.release_status, count(*) AS pairs
FROM session_log l JOIN ({CUSTOMER_DETAIL_SQL}) d ON d.release_session = l.release_session
WHERE l.release_status IN ('03', '04', '06') GROUP BY l.bdp_day, l.release_status
"""
COUNT_BY_DIMS_SQL = "SELECT bdp_day, release_status, device_type, count(*) AS rows FROM session_log GROUP BY ALL"
COUNT_NON_NULL_SQL = f"SELECT bdp_day, count(idcard) AS with_id FROM ({CUSTOMER_DETAIL_SQL}) GROUP BY bdp_day"
COUNT_DISTINCT_USERS_SQL = (
    f"SELECT bdp_day, sources, count(DISTINCT idcard) AS users FROM ({CUSTOMER_DETAIL_SQL}) GROUP BY ALL"
)
COUNT_TOTAL_SQL = "SELECT bdp_day, count(*) AS exposures FROM session_log WHERE release_status = '03' GROUP BY ALL"
SHARE_OF_TOTAL_SQL = """
SELECT bdp_day, sources, count(*) AS exposures, count(*) / sum(count(*)) OVER (PARTITION BY bdp_day) AS share
FROM session_log WHERE release_status = '03' GROUP BY bdp_day, sources
"""
MAX_PER_GROUP_SQL = "SELECT sources, channels, max(bdp_day) AS last_day, max(ct) AS last_ct FROM session_log GROUP BY ALL"
FLATTEN_JSON_ATTRS_SQL = (
    "SELECT release_session, release_status, "
    + ", ".join(f"{payload_value_sql(k)} AS {k}" for k in [*CUSTOMER_PAYLOAD_KEYS, REGISTER_PAYLOAD_KEY])
    + ", bdp_day FROM session_log"
)
DERIVE_AGE_SQL = f"SELECT DISTINCT idcard, age FROM ({LOG_CUSTOMER_DETAIL_SQL})"
DERIVE_GENDER_SQL = f"SELECT DISTINCT idcard, gender FROM ({LOG_CUSTOMER_DETAIL_SQL})"
BAND_AGE_SQL = f"SELECT DISTINCT age, {AGE_RANGE_SQL} AS age_range FROM ({CUSTOMER_DETAIL_SQL})"

