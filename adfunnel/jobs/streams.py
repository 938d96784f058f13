"""Streaming jobs over a data folder: the log is read as a stream, processed
to the end of what is available, and the result table is returned.  Each
job keeps its checkpoint and tables in a fresh run folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adfunnel.jobs import detail, inputs, loads, marts, reports
from adfunnel.session import new_run_dir
from adfunnel.sources.tables import table_path
from adfunnel.streaming import jobs as s


def _run(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str, str]:
    run = new_run_dir(spark, name)
    return table_path(data_dir, "session_log"), f"{run}/{name}", f"{run}/_checkpoint"


def stream_dw_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer detail appended as log rows arrive."""
    return s.stream_customer_detail(spark, *_run(spark, data_dir, "dw_customer"))


def stream_register_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration detail appended as log rows arrive."""
    return s.stream_register_detail(spark, *_run(spark, data_dir, "dw_register"))


def stream_dedup_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log with re-sent copies dropped as rows arrive."""
    return s.stream_dedup_log(spark, *_run(spark, data_dir, "session_log_dedup"))


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arriving rows validated; failing rows with their reason."""
    return s.stream_quarantine(spark, *_run(spark, data_dir, "validated_log"))


def stream_stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running daily event counts per funnel stage."""
    return s.stream_stage_counts(spark, *_run(spark, data_dir, "stage_counts"))


def stream_exposure_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running daily exposures and shares per source, channel and device."""
    return s.stream_exposure_sources(spark, *_run(spark, data_dir, "exposure_sources"))


def stream_hourly_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposures per event-time hour, late rows included."""
    return s.stream_hourly_exposures(spark, *_run(spark, data_dir, "hourly_exposures"))


def stream_hourly_exposures_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time hourly exposures closed after a lateness allowance."""
    return s.stream_hourly_exposures_watermark(spark, *_run(spark, data_dir, "hourly_exposures_closed"))


def stream_session_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-session funnel state kept as rows arrive."""
    log_path, out, ck = _run(spark, data_dir, "session_state")
    return s.stream_session_state(spark, log_path, inputs.stage_codes(spark, data_dir), out, ck)


def stream_customer_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running daily distinct people and events per source, channel and device."""
    return s.stream_customer_sources(spark, *_run(spark, data_dir, "customer_sources"))


def stream_exposure_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running exposure cube over streamed exposures and customer rows plus history."""
    log_path, out, ck = _run(spark, data_dir, "exposure_cube")
    return s.stream_exposure_cube(spark, log_path, inputs.customer_history(spark, data_dir), out, ck)


def stream_click_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running click cube over streamed clicks and customer rows plus history."""
    log_path, out, ck = _run(spark, data_dir, "click_cube")
    return s.stream_click_cube(spark, log_path, inputs.customer_history(spark, data_dir), out, ck)


# Reference SQL (DuckDB) for the final state of each stream over the whole log.
STREAM_DW_CUSTOMER_SQL = detail.CUSTOMER_DETAIL_SQL
STREAM_REGISTER_DETAIL_SQL = detail.REGISTER_DETAIL_SQL
STREAM_DEDUP_LOG_SQL = "SELECT DISTINCT * FROM session_log"
STREAM_QUARANTINE_SQL = loads.QUARANTINE_SQL
STREAM_STAGE_COUNTS_SQL = """
SELECT bdp_day, release_status, count(*) AS event_count FROM session_log
WHERE release_status IN ('00','01','02','03','04','05','06') GROUP BY ALL
"""
STREAM_EXPOSURE_SOURCES_SQL = marts.EXPOSURE_SOURCES_SQL
STREAM_HOURLY_EXPOSURES_SQL = """
SELECT (ct // 3600000) * 3600000 AS window_start, count(*) AS exposures FROM session_log
WHERE release_status = '03' AND ct IS NOT NULL GROUP BY ALL
"""
STREAM_SESSION_STATE_SQL = reports.SESSION_FUNNEL_DEPTH_SQL
STREAM_CUSTOMER_SOURCES_SQL = f"""
SELECT sources, channels, device_type, count(DISTINCT idcard) AS user_count, count(*) AS total_count, bdp_day
FROM ({detail.CUSTOMER_DETAIL_SQL}) d GROUP BY sources, channels, device_type, bdp_day
"""
STREAM_EXPOSURE_CUBE_SQL = marts.EXPOSURE_CUBE_SQL
STREAM_CLICK_CUBE_SQL = marts.CLICK_CUBE_SQL


def stream_device_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device visits (runs of rows at most thirty minutes apart) kept as rows arrive."""
    return s.stream_device_visits(spark, *_run(spark, data_dir, "device_visits"))


STREAM_DEVICE_VISITS_SQL = reports.DEVICE_VISITS_SQL
