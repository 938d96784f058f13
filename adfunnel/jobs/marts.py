"""Mart jobs: daily aggregates of the detail tables, each written per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adfunnel.jobs import inputs
from adfunnel.jobs.inputs import AGE_RANGE_SQL, CUSTOMER_DETAIL_SQL
from adfunnel.jobs.tables import write_and_read_back
from adfunnel.plans import detail, marts
from adfunnel.plans.mart_schemas import (
    CLICK_CUBE_SCHEMA,
    CUSTOMER_CUBE_SCHEMA,
    CUSTOMER_SOURCES_SCHEMA,
    EXPOSURE_CUBE_SCHEMA,
    EXPOSURE_SOURCES_SCHEMA,
    REGISTER_USERS_SCHEMA,
)


def dm_customer_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily distinct people and target-customer events per source, channel and
    device type, over customer detail of all log days plus history."""
    df = marts.customer_sources(inputs.customers(spark, data_dir))
    return write_and_read_back(spark, df, "dm_customer_sources", CUSTOMER_SOURCES_SCHEMA)


def dm_customer_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily target-customer counts per source, channel, device, age band,
    gender and area."""
    df = marts.customer_cube(inputs.customers(spark, data_dir))
    return write_and_read_back(spark, df, "dm_customer_cube", CUSTOMER_CUBE_SCHEMA)


def dm_exposure_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily exposures and their share of the day per source, channel and device."""
    df = marts.exposure_sources(detail.exposure_detail(inputs.session_log(spark, data_dir)))
    return write_and_read_back(spark, df, "dm_exposure_sources", EXPOSURE_SOURCES_SCHEMA)


def dm_exposure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily exposures joined to the customer rows of their session, per six
    dimensions, with the share of the day's exposures."""
    log = inputs.session_log(spark, data_dir)
    df = marts.exposure_cube(detail.exposure_detail(log), inputs.customers(spark, data_dir))
    return write_and_read_back(spark, df, "dm_exposure_cube", EXPOSURE_CUBE_SCHEMA)


def dm_register_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily registration events per device type, source and channel."""
    df = marts.register_users(detail.register_detail(inputs.session_log(spark, data_dir)))
    return write_and_read_back(spark, df, "dm_register_users", REGISTER_USERS_SCHEMA)


def dm_click_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily clicks joined to the customer rows of their session, per source,
    channel, age band and ad."""
    log = inputs.session_log(spark, data_dir)
    df = marts.click_cube(detail.click_detail(log), inputs.customers(spark, data_dir))
    return write_and_read_back(spark, df, "dm_click_cube", CLICK_CUBE_SCHEMA)


# Reference SQL (DuckDB) for the marts, over views session_log and customer_history.
CUSTOMER_SOURCES_SQL = f"""
SELECT sources, channels, device_type, count(DISTINCT idcard) AS user_count, count(*) AS total_count, bdp_day
FROM ({CUSTOMER_DETAIL_SQL}) d GROUP BY sources, channels, device_type, bdp_day
"""

CUSTOMER_CUBE_SQL = f"""
SELECT sources, channels, device_type, age_range, gender, area_code,
       count(age_range) AS age_range_count, count(*) AS total_count, bdp_day
FROM (SELECT *, {AGE_RANGE_SQL} AS age_range FROM ({CUSTOMER_DETAIL_SQL}) d0) d
GROUP BY sources, channels, device_type, age_range, gender, area_code, bdp_day
"""

EXPOSURE_SOURCES_SQL = """
SELECT sources, channels, device_type, exposure_count,
       exposure_count / sum(exposure_count) OVER (PARTITION BY bdp_day) AS exposure_share, bdp_day
FROM (SELECT sources, channels, device_type, bdp_day, count(*) AS exposure_count
      FROM session_log WHERE release_status = '03' GROUP BY ALL) g
"""

EXPOSURE_CUBE_SQL = f"""
WITH e AS (SELECT * FROM session_log WHERE release_status = '03'),
     d AS (SELECT *, {AGE_RANGE_SQL} AS age_range FROM ({CUSTOMER_DETAIL_SQL}) d0),
     t AS (SELECT bdp_day, count(*) AS n FROM e GROUP BY bdp_day)
SELECT e.sources, e.channels, e.device_type, d.age_range, d.gender, d.area_code,
       count(*) AS exposure_count, count(*) / any_value(t.n) AS exposure_share, e.bdp_day
FROM e JOIN d ON e.release_session = d.release_session JOIN t ON t.bdp_day = e.bdp_day
GROUP BY e.sources, e.channels, e.device_type, d.age_range, d.gender, d.area_code, e.bdp_day
"""

REGISTER_USERS_SQL = """
SELECT device_type, sources, channels, count(*) AS register_count, bdp_day
FROM session_log WHERE release_status = '06' GROUP BY device_type, sources, channels, bdp_day
"""

CLICK_CUBE_SQL = f"""
WITH k AS (SELECT * FROM session_log WHERE release_status = '04'),
     d AS (SELECT *, {AGE_RANGE_SQL} AS age_range FROM ({CUSTOMER_DETAIL_SQL}) d0)
SELECT k.sources, k.channels, d.age_range, d.aid, count(*) AS click_count, k.bdp_day
FROM k JOIN d ON k.release_session = d.release_session
GROUP BY k.sources, k.channels, d.age_range, d.aid, k.bdp_day
"""
