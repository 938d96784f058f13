"""Scans with declared schemas.

Inputs are read with their declared ``StructType`` so nothing is inferred:
in particular ``bdp_day`` stays a string even when a table is read back from
``bdp_day=...`` partition folders (inference would turn it into an integer).
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from adfunnel.model import CUSTOMER_SCHEMA, LOG_SCHEMA, STAGE_CODES_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables.

    A table is either ``<name>.parquet`` (one file or a folder) or a folder
    ``<name>``; the ``.parquet`` form wins when both exist.
    """
    base = data_dir.rstrip("/")
    plain = f"{base}/{name}"
    if "://" not in base and not os.path.exists(f"{plain}.parquet") and os.path.exists(plain):
        return plain
    return f"{plain}.parquet"


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a Parquet table (file or partitioned folder), with ``schema`` if given.

    With a schema, partition columns (such as ``bdp_day``) take their declared
    type instead of an inferred one.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_session_log(spark: SparkSession, path: str) -> DataFrame:
    """The raw session log with its declared nine columns."""
    return read_table(spark, path, LOG_SCHEMA)


def read_customer_history(spark: SparkSession, path: str) -> DataFrame:
    """Previously written customer detail (same columns as ``dw_customer``)."""
    return read_table(spark, path, CUSTOMER_SCHEMA)


def read_stage_codes(spark: SparkSession, path: str) -> DataFrame:
    """The stage code list: code, short name and funnel step."""
    return read_table(spark, path, STAGE_CODES_SCHEMA)


def scan_projected(df: DataFrame, exprs: Sequence[str]) -> DataFrame:
    """Project a table through an ordered list of SQL expressions with aliases.

    Catalyst prunes the scan to the columns the expressions use.
    """
    return df.selectExpr(*exprs)
