"""Releases of a set of tables: built beside each other, and published all at once.

Each release of a table is a partition of one catalog table,
``<name>_releases``.  Readers use the view ``<name>``, which shows the release
that the table ``releases`` names last.  So one appended row publishes every
table, a query that joins several of them sees one release throughout, and an
earlier release can be published again.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql import types as T

from adfunnel.model import DAY
from adfunnel.sources.stores import FolderTables, NamedTables


class ReleaseTables(FolderTables):
    """The tables of one release, which no reader sees until it is published."""

    def __init__(self, spark: SparkSession, folder: str, release: str):
        super().__init__(spark, folder)
        self.release = release

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}/release={self.release}"


class Releases:
    """Published tables of an existing ``namespace`` whose files are under ``folder``."""

    def __init__(self, spark: SparkSession, namespace: str, folder: str, schemas: Mapping[str, T.StructType]):
        self.spark, self.folder, self.schemas = spark, folder.rstrip("/"), schemas
        self.readers = NamedTables(spark, namespace)

    def begin(self) -> ReleaseTables:
        """A new, empty release to build in."""
        return ReleaseTables(self.spark, self.folder, uuid.uuid4().hex)

    def publish(self, build: ReleaseTables) -> None:
        """Show readers this release of every table.

        A run that stops before the last step leaves them with the one they
        had.  Other sessions that have read the tables before see the new
        release after ``REFRESH TABLE releases``.
        """
        published = self.readers.name("releases")
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {published} (release string, at_ns bigint) USING parquet")
        for name, schema in self.schemas.items():
            self._register(name, schema, build)
        row = self.spark.createDataFrame([(build.release, time.time_ns())], "release string, at_ns bigint")
        row.coalesce(1).write.insertInto(published)

    def _register(self, name: str, schema: T.StructType, build: ReleaseTables) -> None:
        table = self.readers.name(f"{name}_releases")
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({columns}, release string) USING parquet "
            f"PARTITIONED BY (release, `{DAY}`) LOCATION '{self.folder}/{name}'"
        )
        days = sorted(r[0] for r in build.read(name, schema).select(DAY).distinct().collect())
        if days:
            parts = " ".join(f"PARTITION (release = '{build.release}', `{DAY}` = '{day}')" for day in days)
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {parts}")
        names = ", ".join(f"`{c}`" for c in schema.names)
        self.spark.sql(
            f"CREATE VIEW IF NOT EXISTS {self.readers.name(name)} AS SELECT {names} FROM {table} "
            f"WHERE release = (SELECT max_by(release, at_ns) FROM {self.readers.name('releases')})"
        )
