"""Changes between two builds of the marts, and releases that are published all at once or not at all."""

import uuid

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adfunnel.model import ALL_TABLES, CUSTOMER_SCHEMA, LOG_SCHEMA
from adfunnel.plans.changes import apply_changes, apply_mart_changes, changes_schema, mart_changes_report, store_mart_changes, table_changes
from adfunnel.plans.mart_schemas import MART_SCHEMAS
from adfunnel.plans.publishing import PUBLISHED_SCHEMAS, publish_checked
from adfunnel.plans.runs import TABLE_SCHEMAS
from adfunnel.plans.warehouse import refresh
from adfunnel.sources.releases import Releases
from adfunnel.sources.stores import FolderTables

from tests.test_warehouse import HISTORY, LOG, few_partitions, log_row, rows_of

SCHEMA = T.StructType([T.StructField(c, t) for c, t in (("k", T.StringType()), ("n", T.LongType()), ("share", T.DoubleType()), ("bdp_day", T.StringType()))])
OLD = [(None, 1, 0.5, "d1"), ("", 1, 0.5, "d1"), ("same", 3, None, "d1"), ("less", 4, 0.1, "d2"), ("kept", 5, 0.2, "d3")]
NEW = [(None, 2, 0.5, "d1"), ("same", 3, None, "d1"), ("less", 4, None, "d2"), ("more", None, None, "d4"), ("kept", 5, 0.2, "d3")]
CHANGES = [
    (None, 2, 0.5, "d1", "changed"), ("", None, None, "d1", "removed"), ("less", 4, None, "d2", "changed"), ("more", None, None, "d4", "added"),
]


def test_changes_turn_the_old_table_into_the_new(spark, tmp_path):
    tables = FolderTables(spark, str(tmp_path))
    old, new = spark.createDataFrame(OLD, SCHEMA), spark.createDataFrame(NEW, SCHEMA)
    tables.replace_days(old, "t", SCHEMA, [])
    changes = table_changes(tables.read("t", SCHEMA), new, ["k", "bdp_day"])
    assert sorted(map(tuple, changes.collect()), key=str) == sorted(CHANGES, key=str)
    changes.write.parquet(str(tmp_path / "changes"))
    stored = spark.read.parquet(str(tmp_path / "changes"))
    for _ in range(2):
        assert apply_changes(tables, "t", SCHEMA, stored, ["k", "bdp_day"]) == ["d1", "d2", "d4"]
        assert rows_of(tables, "t", SCHEMA) == sorted(NEW, key=str)
    assert table_changes(new, new, ["k", "bdp_day"]).count() == 0
    assert table_changes(old.limit(0), new, ["k", "bdp_day"]).select("change").distinct().collect() == [("added",)]


def test_mart_copies_follow_a_new_build(spark, tmp_path):
    old, new, changes = (FolderTables(spark, str(tmp_path / name)) for name in ("old", "new", "changes"))
    log, history = spark.createDataFrame(LOG, LOG_SCHEMA), spark.createDataFrame(HISTORY, CUSTOMER_SCHEMA)
    refresh(old, log.where("bdp_day < '20260303'"), history)
    refresh(new, log.where("bdp_day > '20260301'"), history)
    store_mart_changes(old, new, changes)
    assert mart_changes_report(changes).groupBy("table_name").count().count() == len(MART_SCHEMAS)
    apply_mart_changes(old, changes)
    for name, schema in MART_SCHEMAS.items():
        assert rows_of(old, name, schema) == rows_of(new, name, schema)
        assert changes.read(name, changes_schema(name)).where("bdp_day = '20260301' AND change <> 'removed'").count() == 0


@pytest.fixture
def releases(spark, tmp_path):
    namespace = f"readers_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {namespace} LOCATION '{tmp_path}/catalog'")
    return Releases(spark, namespace, str(tmp_path / "tables"), PUBLISHED_SCHEMAS)


def contents(tables):
    return {name: rows_of(tables, name, TABLE_SCHEMAS[name]) for name in ALL_TABLES}


def test_readers_get_all_tables_of_a_checked_release_or_none(spark, releases):
    log, history = spark.createDataFrame(LOG, LOG_SCHEMA), spark.createDataFrame(HISTORY, CUSTOMER_SCHEMA)
    # The history also has a row on a day of the log.
    history = history.unionAll(history.withColumn("bdp_day", F.lit("20260302")))
    first = releases.begin()
    refresh(first, log.where("bdp_day < '20260303'"), history)
    assert publish_checked(releases, first, history) == []
    before = contents(releases.readers)
    assert before == contents(first)

    second = releases.begin()
    refresh(second, log, history)
    cube = TABLE_SCHEMAS["dm_customer_cube"]
    whole = second.read("dm_customer_cube", cube).where("bdp_day = '20260302'").toPandas()
    second.replace_days(spark.createDataFrame([], cube), "dm_customer_cube", cube, ["20260302"])
    assert publish_checked(releases, second, history) == [("dm_customer_cube", "20260302", 0, 2)]
    assert contents(releases.readers) == before

    second.replace_days(spark.createDataFrame(whole, cube), "dm_customer_cube", cube, ["20260302"])
    assert publish_checked(releases, second, history) == []
    assert contents(releases.readers) == contents(second) != before
    # An earlier release can be published again.
    releases.publish(first)
    assert contents(releases.readers) == before


def test_a_stopped_publication_changes_nothing_for_readers(spark, releases, monkeypatch):
    log, history = spark.createDataFrame(LOG, LOG_SCHEMA), spark.createDataFrame(HISTORY, CUSTOMER_SCHEMA)
    first, second = releases.begin(), releases.begin()
    refresh(first, log, history)
    releases.publish(first)
    before = contents(releases.readers)
    refresh(second, log.unionAll(spark.createDataFrame([log_row("s1", "03", "20260304")], LOG_SCHEMA)), history)

    register = releases._register

    def stop(name, *rest):
        if name == "dm_exposure_cube":
            raise RuntimeError("stopped")
        register(name, *rest)

    with monkeypatch.context() as patched:
        patched.setattr(releases, "_register", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            releases.publish(second)
    assert contents(releases.readers) == before
    releases.publish(second)
    assert contents(releases.readers) == contents(second) != before
