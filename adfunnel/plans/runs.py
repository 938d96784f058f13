"""Building all detail tables and marts for a set of log days.

One run reads the log once per detail table (each read pruned by Parquet to
the requested day partitions and one stage code), writes the four detail
tables, then computes the six marts from what was written and writes them.
Every write replaces exactly the processed days.  Progress is journaled per
table, so a run stopped part-way and started again with the same arguments
skips finished tables and ends with the same tables as an uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.model import (
    ALL_TABLES,
    CUSTOMER_SCHEMA,
    DAY,
    DEFAULT_AS_OF_YEAR,
    EVENT_SCHEMA,
    REGISTER_SCHEMA,
)
from adfunnel.operators.filters import filter_days
from adfunnel.plans import detail, marts
from adfunnel.plans.mart_schemas import MART_SCHEMAS
from adfunnel.sources.sinks import day_row_counts, table_exists, write_day_partitions
from adfunnel.sources.tables import read_table

PROFILE_INDEX_SCHEMA = T.StructType(
    [
        T.StructField("release_session", T.StringType()),
        T.StructField("age_range", T.StringType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("area_code", T.StringType()),
        T.StructField("aid", T.StringType()),
        T.StructField("n", T.LongType()),
        T.StructField(DAY, T.StringType()),
    ]
)

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "profile_index": PROFILE_INDEX_SCHEMA,
    "dw_customer": CUSTOMER_SCHEMA,
    "dw_exposure": EVENT_SCHEMA,
    "dw_click": EVENT_SCHEMA,
    "dw_register": REGISTER_SCHEMA,
    **MART_SCHEMAS,
}

# Cubes, whose rows are made where their day is written.
LAID_OUT = ("dm_exposure_cube", "dm_click_cube")

_DAY_RE = re.compile(r"^[0-9]{8}$")


def parse_day(day: str) -> dt.date:
    """The date of a ``yyyyMMdd`` string; raises ValueError when malformed."""
    if not isinstance(day, str) or not _DAY_RE.match(day):
        raise ValueError(f"not a yyyyMMdd day: {day!r}")
    return dt.datetime.strptime(day, "%Y%m%d").date()


def day_range(begin: str, end: str, include_end: bool = False) -> list[str]:
    """Days from ``begin`` up to but excluding ``end``; just ``begin`` when equal.

    ``include_end`` also processes ``end``.  A reversed range or a malformed
    day raises ValueError.
    """
    b, e = parse_day(begin), parse_day(end)
    if e < b:
        raise ValueError(f"reversed day range {begin} > {end}")
    if e == b:
        return [begin]
    n = (e - b).days + (1 if include_end else 0)
    return [(b + dt.timedelta(days=i)).strftime("%Y%m%d") for i in range(n)]


class RunJournal:
    """Journal of finished steps per run key, one small Parquet file per step.

    Every step is written to its own folder, so steps finishing at the same
    time never share a commit directory.  A run key whose latest generation
    holds a ``complete`` step starts a new generation when run again;
    otherwise the latest generation's finished steps are skipped.
    """

    SCHEMA = "run_key string, gen int, step string, at_ms bigint"

    def __init__(self, spark: SparkSession, path: str, run_key: str):
        self.spark, self.root = spark, f"{path}/{run_key}"
        self.run_key = run_key
        self.gen, self.done = 0, set()
        self._lock = threading.Lock()
        if table_exists(spark, f"{self.root}/*/*"):
            rows = spark.read.schema(self.SCHEMA).parquet(f"{self.root}/*/*").select("gen", "step").collect()
            if rows:
                last = max(r.gen for r in rows)
                steps = {r.step for r in rows if r.gen == last}
                if "complete" in steps:
                    self.gen = last + 1
                else:
                    self.gen, self.done = last, steps

    def record(self, step: str) -> None:
        row = [(self.run_key, self.gen, step, int(time.time() * 1000))]
        self.spark.createDataFrame(row, self.SCHEMA).coalesce(1).write.mode("overwrite").parquet(
            f"{self.root}/g{self.gen}/{step}"
        )
        with self._lock:
            self.done.add(step)


def _days_of(df: DataFrame) -> set[str]:
    # One row per day: the list is bounded by the number of days.
    return {r[0] for r in df.select(DAY).distinct().collect()}


def day_versions(*tables: DataFrame) -> dict[str, str]:
    """A version per day, which changes when a file that holds rows of the day does.

    ``tables`` are plain reads of files.  Only their day column is read, and
    the result has one entry per day.
    """
    file = F.xxhash64("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = None
    for table in tables:
        own = table.select(DAY, file.alias("file")).distinct()
        files = own if files is None else files.unionByName(own)
    versions = files.groupBy(DAY).agg(F.hex(F.xxhash64(F.sort_array(F.collect_set("file")))).alias("version"))
    return {r[DAY]: r.version for r in versions.collect()}


INDEXED_VERSIONS_SCHEMA = f"{DAY} string, version string, at_ms bigint"


def _indexed_versions(spark: SparkSession, path: str) -> dict[str, str]:
    if not table_exists(spark, path):
        return {}
    stored = spark.read.schema(INDEXED_VERSIONS_SCHEMA).parquet(path)
    return {r[DAY]: r.version for r in stored.groupBy(DAY).agg(F.max_by("version", "at_ms").alias("version")).collect()}


def fill_profile_index(
    spark: SparkSession,
    path: str,
    customers: DataFrame,
    skip_days: Sequence[str] = (),
    versions: dict[str, str] | None = None,
) -> list[str]:
    """Index the days of ``customers`` that the stored profile index lacks.

    With the ``versions`` of the days' input, days whose input has changed
    since they were indexed are indexed again.  Other days (and ``skip_days``,
    which the caller has just indexed) are left alone, so once every day is
    indexed this reads only the day column of ``customers``.  Returns the days
    it indexed.
    """
    have = _days_of(read_table(spark, path, PROFILE_INDEX_SCHEMA)) if table_exists(spark, path) else set()
    stale = set()
    if versions is not None:
        indexed = _indexed_versions(spark, f"{path}_versions")
        stale = {d for d in have if d not in versions or versions[d] != indexed.get(d)}
    missing = sorted((_days_of(customers) - have | stale) - set(skip_days))
    if missing:
        write_day_partitions(marts.profile_index(filter_days(customers, missing)), path, PROFILE_INDEX_SCHEMA,
                             "overwrite", days=missing)
    if versions is not None:
        # Recorded last: a run that stops before this indexes the days again.
        now = int(time.time() * 1000)
        rows = [(d, versions[d], now) for d in sorted({*missing, *skip_days}) if versions.get(d, indexed.get(d)) != indexed.get(d)]
        if rows:
            spark.createDataFrame(rows, INDEXED_VERSIONS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}_versions")
    return missing


def build_days(
    spark: SparkSession,
    log: DataFrame,
    history: DataFrame | None,
    warehouse: str,
    days: Sequence[str],
    profile_source: DataFrame | None = None,
    as_of_year: int = DEFAULT_AS_OF_YEAR,
    files_per_day: int | None = None,
    run_key: str | None = None,
    after_table: Callable[[str], None] | None = None,
    max_parallel_tables: int = 4,
    versions: dict[str, str] | None = None,
) -> DataFrame:
    """Build the four detail tables and six marts under ``warehouse`` for ``days``.

    Exposures and clicks are matched against the stored profile index, which
    holds customer rows collapsed per (session, profile dimensions, day) for
    every day.  The run re-indexes its own days from the customer detail it
    just wrote; any other day of ``profile_source`` (by default the stored
    ``dw_customer`` table plus ``history``) missing from the index is indexed
    once.  A daily run therefore reads one day of log and the compact index,
    never the whole customer history.

    ``versions`` (see ``day_versions``) says what the input held on each day.
    With it, a restart skips finished tables only if the input is unchanged,
    and days of the index whose input has changed are indexed again.

    The four detail tables, then the six marts, are written by up to
    ``max_parallel_tables`` concurrent Spark jobs.  Detail tables are
    rebalanced into files sized by adaptive execution unless
    ``files_per_day`` sets a hard bound per day.  Returns ``table_name,
    bdp_day, row_count`` for every table and processed day, read from the
    written tables.
    """
    days = sorted(set(days))
    if not days:
        raise ValueError("no days to process")
    key = run_key or f"{days[0]}-{days[-1]}-{len(days)}"
    if versions is not None:
        key += "-" + hashlib.sha256(repr(sorted(versions.items())).encode()).hexdigest()[:16]
    journal = RunJournal(spark, f"{warehouse}/_run_journal", key)
    path = {t: f"{warehouse}/{t}" for t in TABLE_SCHEMAS}
    day_log = filter_days(log, days)

    def write(table: str, df_factory: Callable[[], DataFrame], spread: bool) -> None:
        if table in journal.done:
            return
        df = df_factory()
        write_day_partitions(df, path[table], TABLE_SCHEMAS[table], "overwrite",
                             files_per_day if spread else None, days, laid_out=table in LAID_OUT)
        journal.record(table)
        if after_table is not None:
            after_table(table)

    def run_all(steps: list[tuple[str, Callable[[], DataFrame], bool]]) -> None:
        # Independent tables run as concurrent Spark jobs; the first failure
        # is raised once the others have finished.
        with ThreadPoolExecutor(max_workers=max(1, int(max_parallel_tables))) as pool:
            futures = [pool.submit(write, *step) for step in steps]
            errors = [f.exception() for f in futures]
        for err in errors:
            if err is not None:
                raise err

    run_all([
        ("dw_customer", lambda: detail.customer_detail(day_log, None, as_of_year), True),
        ("dw_exposure", lambda: detail.exposure_detail(day_log), True),
        ("dw_click", lambda: detail.click_detail(day_log), True),
        ("dw_register", lambda: detail.register_detail(day_log), True),
    ])

    def stored(table: str) -> DataFrame:
        return filter_days(read_table(spark, path[table], TABLE_SCHEMAS[table]), days)

    # Index the processed days from what was just written, then any other day
    # the joins must see.
    write("profile_index", lambda: marts.profile_index(stored("dw_customer")), False)
    if profile_source is None:
        profile_source = read_table(spark, path["dw_customer"], CUSTOMER_SCHEMA)
        if history is not None:
            profile_source = profile_source.unionByName(history.select(*CUSTOMER_SCHEMA.fieldNames()))
    fill_profile_index(spark, path["profile_index"], profile_source, days, versions)
    index = read_table(spark, path["profile_index"], PROFILE_INDEX_SCHEMA)

    # Both customer marts come from one read of the processed days' customers.
    day_customers = stored("dw_customer").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        run_all([
            ("dm_customer_sources", lambda: marts.customer_sources(day_customers), False),
            ("dm_customer_cube", lambda: marts.customer_cube(day_customers), False),
            ("dm_exposure_sources", lambda: marts.exposure_sources(stored("dw_exposure")), False),
            ("dm_exposure_cube", lambda: marts.exposure_cube(stored("dw_exposure"), index, "n"), False),
            ("dm_register_users", lambda: marts.register_users(stored("dw_register")), False),
            ("dm_click_cube", lambda: marts.click_cube(stored("dw_click"), index, "n"), False),
        ])
    finally:
        day_customers.unpersist()
    journal.record("complete")
    return table_day_counts(spark, warehouse, days)


def table_day_counts(
    spark: SparkSession, warehouse: str, days: Sequence[str], tables: Sequence[str] = ALL_TABLES
) -> DataFrame:
    """Rows each table holds per day in ``days`` (0 when none)."""
    out = None
    for t in tables:
        c = day_row_counts(spark, f"{warehouse}/{t}", TABLE_SCHEMAS[t], days).select(
            F.lit(t).alias("table_name"), DAY, "row_count"
        )
        out = c if out is None else out.unionByName(c)
    return out
