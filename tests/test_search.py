"""Searches of sorted tables with Bloom filters read few rows."""

from pyspark.sql import functions as F

from adfunnel.sources.search import write_searchable


def rows_read(df):
    """Rows that came out of the scan, after ``df`` was run."""
    df._jdf.collectToPython()
    plan = df._jdf.queryExecution().executedPlan()
    while plan.children().size():
        plan = plan.children().apply(0)
    return plan.metrics().apply("numOutputRows").value()


def test_single_values_are_found_without_reading_the_rest(spark, tmp_path):
    n, path = 400_000, str(tmp_path / "t")
    # Made-up rows: a third has one session, and others come four to a session, each session with its own person.
    session = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.sha2((F.col("id") / 4).cast("long").cast("string"), 256))
    rows = spark.range(n).select(session.alias("session"), F.sha2(F.concat(F.lit("p"), (F.col("id") / 4).cast("long")), 256).alias("person"), "id")
    write_searchable(rows, path, "session", ["person"], row_group_bytes=1 << 20)
    stored = spark.read.parquet(path)
    assert stored.count() == n
    wanted = rows.where("id = 1001").first()
    for column in ("session", "person"):
        found = stored.where(F.col(column) == wanted[column])
        assert sorted(r.id for r in found.collect()) == sorted(r.id for r in rows.where(F.col(column) == wanted[column]).collect())
        assert 0 < rows_read(stored.where(F.col(column) == wanted[column])) < n / 5
    assert rows_read(stored.where("person = 'nobody'")) < n / 10
    hot = stored.where("session = 'hot'").groupBy(F.input_file_name()).count().collect()
    assert len(hot) > 1
