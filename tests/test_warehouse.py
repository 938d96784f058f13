"""Kept warehouses: tables by path and by name, refreshes that redo only what changed, and erasure."""

import json
import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.model import ALL_TABLES, CUSTOMER_SCHEMA, EVENT_SCHEMA, LOG_SCHEMA, SESSION
from adfunnel.plans import warehouse
from adfunnel.plans.runs import TABLE_SCHEMAS
from adfunnel.plans.sql_functions import register_mart_functions
from adfunnel.sources.stores import FolderTables, NamedTables

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType()), T.StructField("bdp_day", T.StringType())])


@pytest.fixture(autouse=True)
def few_partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def new_tables(spark, kind, folder):
    if kind == "folder":
        return FolderTables(spark, str(folder))
    namespace = f"kept_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {namespace} LOCATION '{folder}'")
    return NamedTables(spark, namespace, {"t": ("k", 4), "profile_index": (SESSION, 4)} if kind == "buckets" else None)


def rows_of(tables, name, schema):
    return sorted(map(tuple, tables.read(name, schema).collect()), key=str)


@pytest.mark.parametrize("kind", ["folder", "names", "buckets"])
def test_days_are_replaced_by_name(spark, tmp_path, kind):
    tables = new_tables(spark, kind, tmp_path)
    tables.replace_days(spark.createDataFrame([("a", 1, "20260101"), ("b", 2, "20260102"), ("c", 3, "20260103")], SCHEMA), "t", SCHEMA, [])
    # Columns in another order; one of the named days has no rows any more.
    new = spark.createDataFrame([("20260102", 9, "z")], "bdp_day string, n long, k string")
    for _ in range(2):
        tables.replace_days(new, "t", SCHEMA, ["20260102", "20260103"])
        assert rows_of(tables, "t", SCHEMA) == [("a", 1, "20260101"), ("z", 9, "20260102")]
    # A table may be rewritten from its own rows.
    tables.replace_days(tables.read("t", SCHEMA).where("k = 'z'").withColumn("n", F.col("n") + 1), "t", SCHEMA, ["20260102"])
    assert rows_of(tables, "t", SCHEMA) == [("a", 1, "20260101"), ("z", 10, "20260102")]


def log_row(session, code, day, idcard=None):
    payload = json.dumps({"idcard": idcard, "area_code": "1", "aid": "7"}) if idcard else "{}"
    return (session, code, "1", "1", "feed", "c1", payload, 1, day)


# A made-up log: three sessions over three days.
LOG = [
    log_row("s1", "01", "20260301", "990001199401010011"), log_row("s1", "03", "20260301"), log_row("s1", "04", "20260302"),
    log_row("s2", "01", "20260302", "990001198001010022"), log_row("s2", "03", "20260302"), log_row("s2", "03", "20260303"),
    log_row("s3", "03", "20260301"), log_row("s3", "06", "20260303"),
]
HISTORY = [("s3", "01", "1", "1", "feed", "c1", "990001197001010033", 56, 1, "1", None, None, None, None, None, "7", 1, "20260201")]


def contents(tables):
    return {name: rows_of(tables, name, TABLE_SCHEMAS[name]) for name in ALL_TABLES}


def fresh(spark, folder, log, history):
    tables = FolderTables(spark, str(folder))
    warehouse.refresh(tables, log, history)
    return contents(tables)


def test_only_changed_days_are_built_again(spark, tmp_path):
    tables = new_tables(spark, "folder", tmp_path / "kept")
    log, history = spark.createDataFrame(LOG, LOG_SCHEMA), spark.createDataFrame(HISTORY, CUSTOMER_SCHEMA)
    warehouse.refresh(tables, log, history)
    assert not any(warehouse.refresh(tables, log, history).values())

    # A late customer row of s2 refreshes the cubes of the days with its exposures alone.
    late = log.unionAll(spark.createDataFrame([log_row("s2", "01", "20260301", "990001200101010044")], LOG_SCHEMA))
    rewritten = {t: days for t, days in warehouse.refresh(tables, late, history).items() if days}
    customer_tables = ("dw_customer", "profile_index", "dm_customer_sources", "dm_customer_cube")
    assert rewritten == {t: ["20260301"] for t in customer_tables} | {"dm_exposure_cube": ["20260302", "20260303"]}
    assert contents(tables) == fresh(spark, tmp_path / "fresh", late, history)


def test_a_stopped_refresh_is_finished_by_the_next(spark, tmp_path, monkeypatch):
    tables = FolderTables(spark, str(tmp_path / "kept"))
    log, history = spark.createDataFrame(LOG, LOG_SCHEMA), spark.createDataFrame(HISTORY, CUSTOMER_SCHEMA)
    warehouse.refresh(tables, log.where("release_session <> 's1' OR release_status <> '01'"), history)

    def stop(exposures, *_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(warehouse.marts, "exposure_cube", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            warehouse.refresh(tables, log, history)
    rewritten = warehouse.refresh(tables, log, history)
    assert (rewritten["dw_customer"], rewritten["dm_exposure_cube"], rewritten["dm_click_cube"]) == ([], ["20260301"], ["20260302"])
    assert contents(tables) == fresh(spark, tmp_path / "fresh", log, history)


def test_erased_people_are_gone_from_all_tables(spark, tmp_path):
    tables = new_tables(spark, "names", tmp_path / "kept")
    # One payload is cut off, as if it had been damaged on its way.
    broken = [("s4", "01", "1", "1", "feed", "c1", '{"idcard":"9900011994', 1, "20260302"), log_row("s2", "05", "20260303", "990001199401010011")]
    log, history = spark.createDataFrame(LOG + broken, LOG_SCHEMA), spark.createDataFrame(HISTORY, CUSTOMER_SCHEMA)
    tables.replace_days(log, "session_log", LOG_SCHEMA, [])
    tables.replace_days(history, "customer_history", CUSTOMER_SCHEMA, [])
    warehouse.refresh(tables, log, history)
    # The second is the only person of the history, and the third nearly matches someone.
    people = spark.createDataFrame([("990001199401010011",), ("990001197001010033",), ("990001198001010022 ",), (None,)], "idcard string")
    rewritten = warehouse.erase_people(tables, people)
    assert (rewritten["session_log"], rewritten["customer_history"]) == (["20260301", "20260303"], ["20260201"])
    left = log.where(~F.col("exts").contains("990001199401010011"))
    assert rows_of(tables, "session_log", LOG_SCHEMA) == sorted(map(tuple, left.collect()), key=str)
    assert rows_of(tables, "customer_history", CUSTOMER_SCHEMA) == []
    assert contents(tables) == fresh(spark, tmp_path / "fresh", left, history.limit(0))
    assert [r.release_session for r in tables.read("unreadable_payloads", LOG_SCHEMA).collect()] == ["s4"]
    assert not any(warehouse.erase_people(tables, people).values())


def test_the_log_is_not_moved_to_look_up_erased_people(spark, tmp_path, monkeypatch):
    tables, plans = FolderTables(spark, str(tmp_path / "kept")), {}
    tables.replace_days(spark.createDataFrame(LOG, LOG_SCHEMA), "session_log", LOG_SCHEMA, [])
    tables.replace_days(spark.createDataFrame(HISTORY, CUSTOMER_SCHEMA), "customer_history", CUSTOMER_SCHEMA, [])
    monkeypatch.setattr(tables, "replace_days", lambda df, name, *_: plans.update({name: df._jdf.queryExecution().executedPlan().toString()}))
    monkeypatch.setattr(warehouse, "refresh", lambda *_: {})
    setting = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(setting, "-1")
    try:
        warehouse.erase_people(tables, spark.createDataFrame([("990001199401010011",)], "idcard string"))
    finally:
        spark.conf.unset(setting)
    assert "BroadcastHashJoin" in plans["session_log"] and "SortMergeJoin" not in plans["session_log"]


def test_an_index_in_buckets_is_not_shuffled(spark, tmp_path):
    tables = new_tables(spark, "buckets", tmp_path / "kept")
    log, history = spark.createDataFrame(LOG, LOG_SCHEMA), spark.createDataFrame(HISTORY, CUSTOMER_SCHEMA)
    warehouse.refresh(tables, log, history)
    assert contents(tables) == fresh(spark, tmp_path / "fresh", log, history)
    setting = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(setting, "-1")
    try:
        found = warehouse.session_profiles(tables, tables.read("dw_exposure", EVENT_SCHEMA).where("bdp_day = '20260302'"))
        assert [r[SESSION] for r in found.collect()] == ["s2"]
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset(setting)
    # The index is the first table of the plan, under the join.
    plan = plan.split("Initial Plan")[-1]
    index, events = plan.split("profile_index", 1)
    assert "SortMergeJoin" in index and "Exchange" not in index and "Exchange" in events


def test_sql_functions_read_only_their_days(spark, tmp_path):
    tables = new_tables(spark, "names", tmp_path)
    warehouse.refresh(tables, spark.createDataFrame(LOG, LOG_SCHEMA), spark.createDataFrame(HISTORY, CUSTOMER_SCHEMA))
    for function in register_mart_functions(tables):
        mart = function.removesuffix("_days")
        schema = TABLE_SCHEMAS[mart]
        stored = rows_of(tables, mart, schema)
        for first, last in (("20260302", None), ("20260301", "20260302"), ("20260303", "20260301")):
            rows = spark.sql(f"SELECT * FROM {function}('{first}'{f", '{last}'" if last else ''})")
            assert rows.schema.names == schema.names
            assert sorted(map(tuple, rows.collect()), key=str) == [r for r in stored if first <= r[-1] <= (last or first)]
    plan = spark.sql("SELECT * FROM dm_exposure_sources_days('20260302')")._jdf.queryExecution().executedPlan().toString()
    assert "20260302" in plan.split("PartitionFilters:", 1)[1].split("]")[0]
