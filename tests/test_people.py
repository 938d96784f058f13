"""Exports of personal data; all people and rows are made up for the test."""

import os

from pyspark.sql import functions as F

from adfunnel.model import CUSTOMER_SCHEMA, LOG_SCHEMA
from adfunnel.plans.people import export_people, person_rows


def log_row(session, idcard, n):
    exts = None if idcard is None else f'{{"idcard":"{idcard}"}}'
    return (session, "03", "1", "1", "feed", "c1", exts, n, "20260301")


def customer_row(session, idcard, n):
    values = {"release_session": session, "release_status": "01", "idcard": idcard, "ct": n, "bdp_day": "20260201"}
    return tuple(values.get(name) for name in CUSTOMER_SCHEMA.names)


def test_people_get_their_own_rows_alone(spark, tmp_path):
    log = [
        log_row("own", "ann", 1), log_row("own", None, 2), log_row("own", None, 2), log_row("own", "unknown", 3),
        log_row("shared", "ann", 4), log_row("shared", "bob", 5), log_row("shared", None, 6),
        # Only the history shows that this session is shared.
        log_row("later", "ann", 7), log_row("later", "", 8),
        log_row(None, "ann", 9), log_row(None, None, 10), log_row("own ", None, 11), log_row("bobs", "bob", 12), log_row("bobs", None, 13),
        log_row("eves", "eve", 14), log_row("ann", None, 15),
    ]
    history = [customer_row("later", "bob", 20), customer_row("own", None, 21), customer_row("x", "ann ", 22)]
    people = spark.createDataFrame([("ann",), ("ann",), ("bob",), ("nobody",), ("unknown",), ("",), (None,)], "idcard string")
    folder = str(tmp_path / "export")
    rows = export_people(spark.createDataFrame(log, LOG_SCHEMA), spark.createDataFrame(history, CUSTOMER_SCHEMA), people, folder)
    found = sorted((r.person, r.ct) for r in rows.collect())
    assert found == [("ann", n) for n in (1, 2, 2, 3, 4, 7, 9, 21)] + [("bob", n) for n in (5, 12, 13, 20)]
    assert sorted(f for f in os.listdir(folder) if "=" in f) == ["person=ann", "person=bob"]
    assert [r.ct for r in spark.read.parquet(f"{folder}/person=bob").orderBy("ct").collect()] == [5, 12, 13, 20]


def test_no_requests_give_an_empty_export(spark, tmp_path):
    log, history = spark.createDataFrame([log_row("s", "ann", 1)], LOG_SCHEMA), spark.createDataFrame([], CUSTOMER_SCHEMA)
    assert export_people(log, history, spark.createDataFrame([], "idcard string"), str(tmp_path / "export")).count() == 0


def test_rows_of_a_large_session_are_dealt_to_several_tasks(spark):
    log = [log_row("own", "ann", 0)] + [log_row("own", None, n) for n in range(1, 200)]
    people = spark.createDataFrame([("ann",)], "idcard string")
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        rows = person_rows(spark.createDataFrame(log, LOG_SCHEMA), spark.createDataFrame([], CUSTOMER_SCHEMA), people)
        counts = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert sum(counts) == 200 and max(counts) < 150
