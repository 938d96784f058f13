"""Laws the marts obey, whatever the data."""

from pyspark.sql import functions as F

from adfunnel.jobs import inputs
from adfunnel.plans import detail, marts
from adfunnel.plans.runs import build_days, table_day_counts
from tests.helpers import data_dir


def test_mart_laws(spark):
    d = data_dir("sf0.01")
    log, cust = inputs.session_log(spark, d), inputs.customers(spark, d)
    src = marts.customer_sources(cust)
    assert src.where(F.col("user_count") > F.col("total_count")).count() == 0
    per_day_src = {r[0]: r[1] for r in src.groupBy("bdp_day").agg(F.sum("total_count")).collect()}
    per_day_cube = {r[0]: r[1] for r in marts.customer_cube(cust).groupBy("bdp_day").agg(F.sum("total_count")).collect()}
    assert per_day_src == per_day_cube
    rows_per_day = {r[0]: r[1] for r in cust.groupBy("bdp_day").count().collect()}
    assert per_day_src == rows_per_day
    shares = marts.exposure_sources(detail.exposure_detail(log)).groupBy("bdp_day").agg(F.sum("exposure_share"))
    assert all(abs(r[1] - 1.0) < 1e-9 for r in shares.collect())
    cube = marts.customer_cube(cust)
    assert cube.where(F.col("age_range_count") != F.col("total_count")).count() == 0


def test_multi_day_run_equals_single_day_runs(spark, tmp_path):
    d = data_dir("odd")
    log, hist, cust = inputs.session_log(spark, d), inputs.customer_history(spark, d), inputs.customers(spark, d)
    days = ["20260305", "20260306", "20260307"]
    multi = str(tmp_path / "multi")
    build_days(spark, log, hist, multi, days, profile_source=cust)
    single = str(tmp_path / "single")
    for day in days:
        build_days(spark, log, hist, single, [day], profile_source=cust)
    a = sorted(tuple(r) for r in table_day_counts(spark, multi, days).collect())
    b = sorted(tuple(r) for r in table_day_counts(spark, single, days).collect())
    assert a == b
    for t in ("dm_exposure_cube", "dm_customer_sources"):
        x = spark.read.parquet(f"{multi}/{t}")
        y = spark.read.parquet(f"{single}/{t}")
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0
