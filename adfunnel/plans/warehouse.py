"""A warehouse that follows its log: only table days whose input has changed are built again.

Each table day is stored with a version of the log rows it was built from.  A
refresh compares these with the log as it is now.  Cubes also join customer
rows of other days.  So customer rows are compared with those indexed before,
an index says on which days the sessions that gained or lost some were seen,
and the cubes of these days are marked as out of date before the index moves
on.  A refresh that stops part-way therefore leaves marks for what it has not
reached, and the next one goes on from there.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.functions.payload import payload_form, with_payload_values
from adfunnel.model import (
    ALL_TABLES,
    CUSTOMER_SCHEMA,
    DAY,
    DEFAULT_AS_OF_YEAR,
    DETAIL_TABLES,
    EVENT_SCHEMA,
    LOG_SCHEMA,
    SESSION,
    STAGE_CLICK,
    STAGE_EXPOSURE,
    STAGE_REGISTER,
    STAGE_TARGET,
    STATUS,
)
from adfunnel.operators.filters import filter_days
from adfunnel.plans import detail, marts
from adfunnel.plans.runs import LAID_OUT, TABLE_SCHEMAS, day_versions
from adfunnel.sources.stores import Tables

HISTORY = "history"
CUSTOMERS = (STAGE_TARGET, HISTORY)

# The log stages (and history) that a day of each table is built from.
INPUTS = {
    "dw_customer": (STAGE_TARGET,),
    "dw_exposure": (STAGE_EXPOSURE,),
    "dw_click": (STAGE_CLICK,),
    "dw_register": (STAGE_REGISTER,),
    "session_days": (STAGE_EXPOSURE, STAGE_CLICK),
    "profile_index": CUSTOMERS,
    "dm_customer_sources": CUSTOMERS,
    "dm_customer_cube": CUSTOMERS,
    "dm_exposure_sources": (STAGE_EXPOSURE,),
    "dm_exposure_cube": (STAGE_EXPOSURE,),
    "dm_register_users": (STAGE_REGISTER,),
    "dm_click_cube": (STAGE_CLICK,),
}
# Cubes that join customer rows of all days, with the stage of their events.
JOINED = {"dm_exposure_cube": STAGE_EXPOSURE, "dm_click_cube": STAGE_CLICK}

# The days on which each session has exposures or clicks.
SESSION_DAYS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in (SESSION, STATUS, DAY)])
VERSIONS, VERSIONS_SCHEMA = "input_versions", T.StructType(
    [T.StructField(c, T.StringType()) for c in ("table_name", "day", "version")] + [T.StructField("at_ns", T.LongType())]
)

# Put before the version of a cube day whose customer rows have changed.
STALE = "stale "

# The most people to erase whose ids are sent to all tasks, so that the log stays where it lies while they are looked up.
SENT_PEOPLE = 1_000_000

# The measure that counts a mart's events.
EVENT_COUNTS = {
    "dm_customer_sources": "total_count",
    "dm_customer_cube": "total_count",
    "dm_exposure_sources": "exposure_count",
    "dm_exposure_cube": "exposure_count",
    "dm_register_users": "register_count",
    "dm_click_cube": "click_count",
}


def content_versions(log: DataFrame, history: DataFrame) -> dict[tuple[str, str], str]:
    """A version of each stage's rows per day, and of the day's history; row order does not matter.

    Returns one entry per stage and day.
    """

    def versions(rows: DataFrame, stage) -> DataFrame:
        total = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
        version = F.concat_ws(":", F.count("*").cast("string"), total.cast("string"))
        return rows.groupBy(stage.alias("stage"), DAY).agg(version.alias("version"))

    stages = log.where(F.col(STATUS).isin(STAGE_TARGET, STAGE_EXPOSURE, STAGE_CLICK, STAGE_REGISTER))
    found = versions(stages, F.col(STATUS)).unionAll(versions(history, F.lit(HISTORY)))
    return {(r.stage, r[DAY]): r.version for r in found.collect()}


class Versions:
    """What each table day was last built from, kept beside the tables."""

    def __init__(self, tables: Tables):
        self.tables, self.stored = tables, {}
        if tables.exists(VERSIONS):
            rows = tables.read(VERSIONS, VERSIONS_SCHEMA).groupBy("table_name", "day").agg(F.max_by("version", "at_ns").alias("version"))
            self.stored = {(r.table_name, r.day): r.version for r in rows.collect()}

    def put(self, table: str, versions: dict[str, str]) -> None:
        if versions:
            rows = [(table, day, version, time.time_ns()) for day, version in versions.items()]
            self.tables.append(self.tables.spark.createDataFrame(rows, VERSIONS_SCHEMA).coalesce(1), VERSIONS)
            self.stored.update({(table, day): version for day, version in versions.items()})


def _touched_days(tables: Tables, index: DataFrame, days: Sequence[str]) -> dict[str, list[str]]:
    """Per cube, the days with events of sessions whose customer rows differ between ``index`` and the stored one on ``days``."""
    stored = filter_days(tables.read("profile_index", TABLE_SCHEMAS["profile_index"]), days)
    both = stored.withColumn("n", -F.col("n")).unionByName(index)
    dims = [SESSION, *marts.PROFILE_INDEX_DIMS]
    changed = both.groupBy(*dims).agg(F.sum("n").alias("n")).where("n <> 0").select(SESSION).distinct()
    seen = tables.read("session_days", SESSION_DAYS_SCHEMA).join(changed, SESSION, "left_semi").select(STATUS, DAY).distinct()
    rows = seen.collect()
    return {cube: [r[DAY] for r in rows if r[STATUS] == code] for cube, code in JOINED.items()}


def session_profiles(tables: Tables, events: DataFrame) -> DataFrame:
    """The profile index of the events' sessions.

    Stored in buckets by session, the index is read in place, and only these
    rows of it move on.
    """
    index = tables.read("profile_index", TABLE_SCHEMAS["profile_index"])
    return index.join(events.select(SESSION).distinct(), SESSION, "left_semi")


def refresh(
    tables: Tables,
    log: DataFrame,
    history: DataFrame,
    days: Iterable[str] | None = None,
    as_of_year: int = DEFAULT_AS_OF_YEAR,
) -> dict[str, list[str]]:
    """Bring all ten tables up to date with ``log`` and ``history``; returns the days that were rewritten per table.

    ``days`` names those whose input may have changed since the last refresh
    (all by default), so that no others are read to find out.  A named day that
    the log no longer holds is emptied; other days that it lacks stay as they
    are.  Detail tables are written before the marts that read them.
    """
    given = None if days is None else sorted(set(days))
    content = content_versions(filter_days(log, given), filter_days(history, given))
    log_days = {r[0] for r in filter_days(log, given).select(DAY).distinct().collect()}
    index_days = log_days | {day for _, day in content}
    versions = Versions(tables)
    rewritten: dict[str, list[str]] = {}

    def now(table: str, day: str) -> str:
        return "/".join(content.get((part, day), "-") for part in INPUTS[table])

    def build(table: str, rows: Callable[[list[str]], DataFrame], schema: T.StructType) -> None:
        own = (index_days if table == "profile_index" else log_days) | {d for d in given or () if (table, d) in versions.stored}
        stale = {d for d in own if versions.stored.get((table, d)) != now(table, d)}
        # Cubes can be out of date on days whose own events have not changed.
        marked = {d: v.removeprefix(STALE) for (t, d), v in versions.stored.items() if t == table and v.startswith(STALE)}
        rewritten[table] = sorted(stale | marked.keys())
        if rewritten[table]:
            tables.replace_days(rows(rewritten[table]), table, schema, rewritten[table], laid_out=table in LAID_OUT)
            versions.put(table, marked | {d: now(table, d) for d in stale})

    def stored(table: str, days: Sequence[str]) -> DataFrame:
        return filter_days(tables.read(table, TABLE_SCHEMAS[table]), days)

    def customers(days: Sequence[str]) -> DataFrame:
        return stored("dw_customer", days).unionByName(filter_days(history.select(*CUSTOMER_SCHEMA.fieldNames()), days))

    def session_days(days: list[str]) -> DataFrame:
        events = stored("dw_exposure", days).unionByName(stored("dw_click", days))
        return events.where(F.col(SESSION).isNotNull()).select(*SESSION_DAYS_SCHEMA.fieldNames()).distinct()

    def profile_index(days: list[str]) -> DataFrame:
        index = marts.profile_index(customers(days))
        if tables.exists("profile_index"):
            for cube, touched in _touched_days(tables, index, days).items():
                marks = {d: STALE + versions.stored[cube, d].removeprefix(STALE) for d in touched if (cube, d) in versions.stored}
                versions.put(cube, marks)
        return index

    def cube(mart: Callable[..., DataFrame], table: str, days: list[str]) -> DataFrame:
        events = stored(table, days)
        return mart(events, session_profiles(tables, events), "n")

    builders = {
        "dw_customer": lambda d: detail.customer_detail(log, d, as_of_year),
        "dw_exposure": lambda d: detail.exposure_detail(log, d),
        "dw_click": lambda d: detail.click_detail(log, d),
        "dw_register": lambda d: detail.register_detail(log, d),
        "session_days": session_days,
        "profile_index": profile_index,
        "dm_customer_sources": lambda d: marts.customer_sources(customers(d)),
        "dm_customer_cube": lambda d: marts.customer_cube(customers(d)),
        "dm_exposure_sources": lambda d: marts.exposure_sources(stored("dw_exposure", d)),
        "dm_exposure_cube": lambda d: cube(marts.exposure_cube, "dw_exposure", d),
        "dm_register_users": lambda d: marts.register_users(stored("dw_register", d)),
        "dm_click_cube": lambda d: cube(marts.click_cube, "dw_click", d),
    }
    for table, rows in builders.items():
        build(table, rows, TABLE_SCHEMAS.get(table, SESSION_DAYS_SCHEMA))
    return rewritten


def follow_files(tables: Tables, log: DataFrame, history: DataFrame) -> dict[str, list[str]]:
    """Refresh with a log and history read from files; only days in new or changed files are compared."""
    files = day_versions(log, history)
    versions = Versions(tables)
    changed = {d: v for d, v in files.items() if versions.stored.get(("files", d)) != v}
    changed |= {d: "" for (t, d), v in versions.stored.items() if t == "files" and v and d not in files}
    rewritten = refresh(tables, log, history, changed)
    # Noted last: a refresh that stops compares these days again.
    Versions(tables).put("files", changed)
    return rewritten


def erase_people(tables: Tables, people: DataFrame) -> dict[str, list[str]]:
    """Erase the rows of ``people`` from the stored log and history, then refresh what was built from them.

    ``people`` has the ``idcard`` values to erase; they match exactly, whatever
    a row's stage.  A null names nobody.  Only days with such rows are
    rewritten, so a second erasure changes nothing.  Rows whose payload cannot
    be read may still hold an id: they stay, and are listed in the table
    ``unreadable_payloads``.  Returns the days rewritten per table.
    """
    people = people.where("idcard IS NOT NULL").select("idcard").distinct()
    if people.count() <= SENT_PEOPLE:
        people = F.broadcast(people)
    log, history = tables.read("session_log", LOG_SCHEMA), tables.read("customer_history", CUSTOMER_SCHEMA)
    rewritten = {}
    for name, rows, schema in (
        ("session_log", with_payload_values(log, ["idcard"]), LOG_SCHEMA),
        ("customer_history", history, CUSTOMER_SCHEMA),
    ):
        days = sorted(r[0] for r in rows.join(people, "idcard", "left_semi").select(DAY).distinct().collect())
        if days:
            tables.replace_days(filter_days(rows, days).join(people, "idcard", "left_anti"), name, schema, days)
        rewritten[name] = days

    log, history = tables.read("session_log", LOG_SCHEMA), tables.read("customer_history", CUSTOMER_SCHEMA)
    unreadable = log.where(payload_form("exts") == "invalid")
    # The days that these rows have are replaced without being named, which would take another read of all payloads.
    tables.replace_days(unreadable, "unreadable_payloads", LOG_SCHEMA, [])
    changed = {*rewritten["session_log"], *rewritten["customer_history"]}
    return rewritten | (refresh(tables, log, history, changed) if changed else {})


def table_totals(tables: Tables, names: Sequence[str] = ALL_TABLES) -> DataFrame:
    """``row_count`` and ``event_total`` per table and day: the events that a mart's rows count, or a detail table's rows."""
    totals = []
    for name in names:
        events = F.count("*") if name in DETAIL_TABLES else F.coalesce(F.sum(EVENT_COUNTS[name]), F.lit(0))
        rows = tables.read(name, TABLE_SCHEMAS[name]).groupBy(DAY).agg(F.count("*").alias("row_count"), events.alias("event_total"))
        totals.append(rows.select(F.lit(name).alias("table_name"), DAY, "row_count", "event_total"))
    return reduce(DataFrame.unionAll, totals)
