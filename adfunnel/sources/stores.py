"""Where a warehouse keeps its tables: a folder of Parquet tables, or a namespace of the session's catalog.

Both read and replace day-partitioned tables by name, with columns matched by
name, so that the same run can maintain either.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.model import DAY
from adfunnel.sources.sinks import align_to_schema, table_exists, write_day_partitions
from adfunnel.sources.tables import read_table

OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


class Tables(Protocol):
    """Named tables that a run reads and writes."""

    spark: SparkSession

    def exists(self, name: str) -> bool: ...

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """The table's columns of ``schema``, matched by name."""

    def replace_days(self, df: DataFrame, name: str, schema: T.StructType, days: Sequence[str], laid_out: bool = False) -> None:
        """Make ``df`` the table's rows of ``days``; days without rows are emptied, and other days stay.

        Rows that are ``laid_out``, in few tasks a day, are not moved before they are written.
        """

    def append(self, df: DataFrame, name: str) -> None:
        """Add rows to a table without days, which is created at first."""


class FolderTables:
    """Tables in one folder, each a Parquet folder of its name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def exists(self, name: str) -> bool:
        return table_exists(self.spark, self.path(name))

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        return read_table(self.spark, self.path(name), schema)

    def replace_days(self, df: DataFrame, name: str, schema: T.StructType, days: Sequence[str], laid_out: bool = False) -> None:
        write_day_partitions(df, self.path(name), schema, "overwrite", days=days, laid_out=laid_out)

    def append(self, df: DataFrame, name: str) -> None:
        df.write.mode("append").parquet(self.path(name))


@contextmanager
def replacing_days(spark: SparkSession) -> Iterator[None]:
    """Inserts that overwrite a partitioned table replace only the partitions they write.

    Inserts by table name obey the session's setting alone, so it is changed
    and put back.  Inserts into other tables should not run at the same time.
    """
    before = spark.conf.get(OVERWRITE_MODE)
    spark.conf.set(OVERWRITE_MODE, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(OVERWRITE_MODE, before)


class NamedTables:
    """Tables of one namespace of the catalog; those that exist keep their own column order and storage.

    ``buckets`` names tables that are stored in buckets, each with its column and
    number.  A join or count by that column then reads the table where it lies,
    without shuffling it, if there are at least as many buckets as
    ``spark.sql.shuffle.partitions``.
    """

    def __init__(self, spark: SparkSession, namespace: str, buckets: Mapping[str, tuple[str, int]] | None = None):
        self.spark, self.namespace, self.buckets = spark, namespace, dict(buckets or {})

    def name(self, name: str) -> str:
        return ".".join(f"`{part}`" for part in [*self.namespace.split("."), name])

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self.name(name))

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        return align_to_schema(self.spark.table(self.name(name)), schema)

    def replace_days(self, df: DataFrame, name: str, schema: T.StructType, days: Sequence[str], laid_out: bool = False) -> None:
        table = self.name(name)
        column, n = self.buckets.get(name, (DAY, 0))
        if not self.exists(name):
            clustered = f"CLUSTERED BY (`{column}`) INTO {n} BUCKETS" if n else ""
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            self.spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY (`{DAY}`) {clustered}")
        stored = self.spark.table(table)
        rows = align_to_schema(df, schema).select(stored.columns)
        # Shuffled like the buckets, each is written as one file a day.
        rows = rows.repartition(n, column) if n else rows if laid_out else rows.hint("rebalance", DAY)
        # Both lists have one entry a day at most.
        held = {r[0] for r in stored.where(F.col(DAY).isin(list(days))).select(DAY).distinct().collect()} if days else set()
        written = Observation()
        if held:
            rows = rows.observe(written, F.collect_set(DAY).alias("days"))
        with replacing_days(self.spark):
            rows.write.insertInto(table, overwrite=True)
        if held:
            held -= set(written.get["days"])
        nulls = ", ".join(f"CAST(NULL AS {schema[c].dataType.simpleString()}) AS `{c}`" for c in stored.columns if c != DAY)
        for day in sorted(held):
            self.spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (`{DAY}` = '{day}') SELECT {nulls} WHERE false")

    def append(self, df: DataFrame, name: str) -> None:
        df.write.mode("append").saveAsTable(self.name(name))
