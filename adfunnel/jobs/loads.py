"""Loading, validating and compacting the raw log and detail tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adfunnel.jobs import inputs
from adfunnel.model import CUSTOMER_SCHEMA, LOG_SCHEMA
from adfunnel.plans import detail, validate
from adfunnel.session import new_run_dir
from adfunnel.sources.sinks import DEFAULT_FILES_PER_DAY, align_to_schema, write_day_partitions
from adfunnel.sources.tables import read_table

QUARANTINE_SCHEMA = T.StructType(list(LOG_SCHEMA.fields) + [T.StructField("reason", T.StringType())])


def session_log_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load raw log files with the declared schema into a day-partitioned log
    table and return the table as read back (``bdp_day`` stays a string)."""
    target = f"{new_run_dir(spark, 'session_log')}/session_log"
    write_day_partitions(inputs.session_log(spark, data_dir), target, LOG_SCHEMA, "overwrite")
    return read_table(spark, target, LOG_SCHEMA)


def write_validated(checked: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write passing rows to the day-partitioned clean log and failing rows,
    with their reason, to the quarantine table.

    The quarantine is not partitioned by day: a row can be quarantined
    precisely because its day is not a valid partition value.
    """
    write_day_partitions(validate.clean(checked), clean_path, LOG_SCHEMA, "overwrite")
    align_to_schema(validate.quarantined(checked), QUARANTINE_SCHEMA).write.mode("overwrite").parquet(quarantine_path)


def session_log_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every raw log row; write clean rows to the log table and failing
    rows with the first failing check to a quarantine table, which is returned."""
    run = new_run_dir(spark, "validate")
    # Two scans (clean rows, then the rare failing rows) rather than caching
    # the whole log between the two writes.
    checked = validate.with_reason(inputs.session_log(spark, data_dir))
    write_validated(checked, f"{run}/session_log", f"{run}/quarantine")
    return read_table(spark, f"{run}/quarantine", QUARANTINE_SCHEMA)


def compact_day_files(spark: SparkSession, data_dir: str, files_per_day: int = DEFAULT_FILES_PER_DAY) -> DataFrame:
    """Write customer detail with at most ``files_per_day`` evenly filled files
    per day and return the table as read back."""
    target = f"{new_run_dir(spark, 'dw_customer')}/dw_customer"
    df = detail.customer_detail(inputs.session_log(spark, data_dir))
    write_day_partitions(df, target, CUSTOMER_SCHEMA, "overwrite", files_per_day)
    return read_table(spark, target, CUSTOMER_SCHEMA)


# Reference SQL (DuckDB) for the validation reasons.
VALIDATE_SQL = """
SELECT *, CASE
  WHEN release_session IS NULL THEN 'no_session'
  WHEN release_status IS NULL OR release_status NOT IN ('00','01','02','03','04','05','06') THEN 'bad_status'
  WHEN NOT regexp_full_match(bdp_day, '[0-9]{8}') OR try_strptime(bdp_day, '%Y%m%d') IS NULL THEN 'bad_day'
  WHEN exts IS NOT NULL AND NOT coalesce(json_type(CASE WHEN json_valid(exts) THEN exts END) = 'OBJECT', false)
    THEN 'bad_payload'
END AS reason
FROM session_log
"""
QUARANTINE_SQL = f"SELECT * FROM ({VALIDATE_SQL}) WHERE reason IS NOT NULL"
LOG_SQL = "SELECT * FROM session_log"
