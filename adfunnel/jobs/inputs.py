"""Loading the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adfunnel.plans.detail import all_customer_detail
from adfunnel.sources.tables import read_customer_history, read_session_log, read_stage_codes, table_path


def session_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw session log of ``data_dir``."""
    return read_session_log(spark, table_path(data_dir, "session_log"))


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer detail written before the log starts."""
    return read_customer_history(spark, table_path(data_dir, "customer_history"))


def stage_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stage code list."""
    return read_stage_codes(spark, table_path(data_dir, "stage_codes"))


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer detail of all log days plus history: the profile side of joins."""
    return all_customer_detail(session_log(spark, data_dir), customer_history(spark, data_dir))


# Reference SQL (DuckDB dialect, over views named after the input tables) for
# the inputs the jobs derive.  Tests compare the jobs with queries built on it.

# A payload is usable when it is exactly one JSON object.
VALID_PAYLOAD_SQL = "coalesce(json_type(CASE WHEN json_valid(exts) THEN exts END) = 'OBJECT', false)"


def payload_value_sql(key: str) -> str:
    """SQL for the value of top-level ``key`` of a usable payload."""
    number = f"""regexp_extract(exts, '"{key}"\\s*:\\s*(-?[0-9][0-9.eE+-]*)', 1)"""
    kind = f"json_type(CASE WHEN {VALID_PAYLOAD_SQL} THEN exts END, '$.{key}')"
    text = f"json_extract_string(CASE WHEN {VALID_PAYLOAD_SQL} THEN exts END, '$.{key}')"
    return f"(CASE WHEN {kind} IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT') THEN {number} ELSE {text} END)"


# Customer detail built from the log (stage 01 rows), as-of year 2026.
LOG_CUSTOMER_DETAIL_SQL = f"""
SELECT release_session, release_status, device_num, device_type, sources, channels,
       idcard,
       CASE WHEN regexp_matches(idcard, '[0-9]{{10}}')
            THEN 2026 - CAST(regexp_extract(idcard, '([0-9]{{6}})([0-9]{{4}})', 2) AS INTEGER) END AS age,
       CASE WHEN regexp_matches(idcard, '[0-9]{{17}}')
            THEN CAST(regexp_extract(idcard, '([0-9]{{16}})([0-9])', 2) AS INTEGER) % 2 END AS gender,
       area_code, longitude, latitude, matter_id, model_code, model_version, aid, ct, bdp_day
FROM (
  SELECT *,
         {payload_value_sql('idcard')} AS idcard,
         {payload_value_sql('area_code')} AS area_code,
         {payload_value_sql('longitude')} AS longitude,
         {payload_value_sql('latitude')} AS latitude,
         {payload_value_sql('matter_id')} AS matter_id,
         {payload_value_sql('model_code')} AS model_code,
         {payload_value_sql('model_version')} AS model_version,
         {payload_value_sql('aid')} AS aid
  FROM session_log WHERE release_status = '01'
) s
"""

# Customer detail of all log days plus history.
CUSTOMER_DETAIL_SQL = f"""
SELECT * FROM ({LOG_CUSTOMER_DETAIL_SQL}) l
UNION ALL
SELECT release_session, release_status, device_num, device_type, sources, channels, idcard, age, gender,
       area_code, longitude, latitude, matter_id, model_code, model_version, aid, ct, bdp_day
FROM customer_history
"""

# Age band of a column ``age`` in SQL.
AGE_RANGE_SQL = (
    "CASE WHEN age BETWEEN 1 AND 17 THEN '1' WHEN age BETWEEN 18 AND 25 THEN '2' "
    "WHEN age BETWEEN 26 AND 35 THEN '3' WHEN age BETWEEN 36 AND 45 THEN '4' "
    "WHEN age BETWEEN 46 AND 100 THEN '5' ELSE '' END"
)
