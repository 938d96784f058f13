"""Files and tables that jobs keep in the folder shared by all executors."""

from __future__ import annotations

import re

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from adfunnel.session import new_run_dir

__all__ = ["new_run_dir", "open_input", "open_output", "stage", "table"]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage, so a lost executor does not repeat earlier steps, and
    gives the planner the real size of the table: small ones are broadcast, and
    large ones meet in a shuffle join whose hot keys adaptive execution splits.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Spark writes local URIs as ``file:/x``; Arrow wants ``file:///x``."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def open_output(uri: str):
    """A new binary file in the shared folder (local, HDFS or an object store)."""
    files, path = _file_system(uri)
    files.create_dir(path.rsplit("/", 1)[0], recursive=True)
    return files.open_output_stream(path, compression=None)


def open_input(uri: str):
    """A seekable binary file of the shared folder."""
    files, path = _file_system(uri)
    return files.open_input_file(path)
