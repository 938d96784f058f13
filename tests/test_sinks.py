"""Day-partitioned writes: reruns are idempotent, other days survive, emptied
days are cleared, append adds, and columns are matched by name."""

from pyspark.sql import types as T

from adfunnel.sources.sinks import day_row_counts, write_day_partitions
from adfunnel.sources.tables import read_table

SCHEMA = T.StructType([T.StructField("k", T.StringType()), T.StructField("n", T.LongType()),
                       T.StructField("bdp_day", T.StringType())])


def _rows(spark, path):
    return sorted(tuple(r) for r in read_table(spark, path, SCHEMA).collect())


def test_overwrite_replaces_only_written_days(spark, tmp_path):
    p = str(tmp_path / "t")
    base = spark.createDataFrame([("a", 1, "20260101"), ("b", 2, "20260102"), ("c", 3, "20260103")], SCHEMA)
    write_day_partitions(base, p, SCHEMA)
    # Incoming columns in another order: matched by name.
    new = spark.createDataFrame([("20260102", 9, "z")], "bdp_day string, n long, k string")
    write_day_partitions(new, p, SCHEMA)
    assert _rows(spark, p) == [("a", 1, "20260101"), ("c", 3, "20260103"), ("z", 9, "20260102")]
    write_day_partitions(new, p, SCHEMA)
    assert _rows(spark, p) == [("a", 1, "20260101"), ("c", 3, "20260103"), ("z", 9, "20260102")]


def test_append_adds_rows(spark, tmp_path):
    p = str(tmp_path / "t")
    base = spark.createDataFrame([("a", 1, "20260101")], SCHEMA)
    write_day_partitions(base, p, SCHEMA)
    write_day_partitions(base, p, SCHEMA, mode="append")
    assert _rows(spark, p) == [("a", 1, "20260101"), ("a", 1, "20260101")]


def test_emptied_day_is_cleared(spark, tmp_path):
    p = str(tmp_path / "t")
    base = spark.createDataFrame([("a", 1, "20260101"), ("b", 2, "20260102")], SCHEMA)
    write_day_partitions(base, p, SCHEMA)
    only_first = spark.createDataFrame([("x", 5, "20260101")], SCHEMA)
    write_day_partitions(only_first, p, SCHEMA, days=["20260101", "20260102"])
    assert _rows(spark, p) == [("x", 5, "20260101")]
    counts = sorted(tuple(r) for r in day_row_counts(spark, p, SCHEMA, ["20260101", "20260102"]).collect())
    assert counts == [("20260101", 1), ("20260102", 0)]
