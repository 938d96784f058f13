"""Detail-table jobs: split the raw log into one table per funnel stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adfunnel.jobs import inputs
from adfunnel.jobs.inputs import LOG_CUSTOMER_DETAIL_SQL, payload_value_sql
from adfunnel.jobs.tables import write_and_read_back
from adfunnel.model import CUSTOMER_SCHEMA, EVENT_SCHEMA, REGISTER_SCHEMA, STAGE_REGISTER
from adfunnel.plans import detail


def dw_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-customer detail of every log day: stage-01 rows with payload
    attributes, age and gender, written partitioned by day."""
    df = detail.customer_detail(inputs.session_log(spark, data_dir))
    return write_and_read_back(spark, df, "dw_customer", CUSTOMER_SCHEMA)


def dw_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure detail: stage-03 rows without the payload, written per day."""
    df = detail.exposure_detail(inputs.session_log(spark, data_dir))
    return write_and_read_back(spark, df, "dw_exposure", EVENT_SCHEMA)


def dw_exposure_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exposure detail filtered on code 06, as historical exposure tables were
    built, kept to reproduce their output."""
    df = detail.exposure_detail(inputs.session_log(spark, data_dir), code=STAGE_REGISTER)
    return write_and_read_back(spark, df, "dw_exposure_as_coded", EVENT_SCHEMA)


def dw_click(spark: SparkSession, data_dir: str) -> DataFrame:
    """Click detail: stage-04 rows without the payload, written per day."""
    df = detail.click_detail(inputs.session_log(spark, data_dir))
    return write_and_read_back(spark, df, "dw_click", EVENT_SCHEMA)


def dw_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registration detail: stage-06 rows with the registered user id, written per day."""
    df = detail.register_detail(inputs.session_log(spark, data_dir))
    return write_and_read_back(spark, df, "dw_register", REGISTER_SCHEMA)


# Reference SQL (DuckDB) for the detail tables.
CUSTOMER_DETAIL_SQL = LOG_CUSTOMER_DETAIL_SQL


def stage_rows_sql(code: str) -> str:
    """Rows of one stage without the payload."""
    return (
        "SELECT release_session, release_status, device_num, device_type, sources, channels, ct, bdp_day "
        f"FROM session_log WHERE release_status = '{code}'"
    )


EXPOSURE_DETAIL_SQL = stage_rows_sql("03")
EXPOSURE_AS_CODED_SQL = stage_rows_sql("06")
CLICK_DETAIL_SQL = stage_rows_sql("04")
REGISTER_DETAIL_SQL = (
    f"SELECT {payload_value_sql('user_register')} AS user_register, release_session, release_status, "
    "device_num, device_type, sources, channels, ct, bdp_day FROM session_log WHERE release_status = '06'"
)
