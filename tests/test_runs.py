"""Daily runs, backfills and restarts: every table equals its own job, restricted
to the processed days, and other days are untouched."""

import pytest
from pyspark.sql import functions as F

from adfunnel.jobs import runs
from adfunnel.jobs.marts import CLICK_CUBE_SQL, EXPOSURE_CUBE_SQL
from adfunnel.plans.runs import day_range
from tests.helpers import assert_same_rows, data_dir, duck


def test_day_range_rules():
    assert day_range("20190909", "20190909") == ["20190909"]
    assert day_range("20190908", "20190910") == ["20190908", "20190909"]
    assert day_range("20200228", "20200301") == ["20200228", "20200229"]
    assert day_range("20190908", "20190910", include_end=True) == ["20190908", "20190909", "20190910"]
    with pytest.raises(ValueError):
        day_range("20190910", "20190909")
    with pytest.raises(ValueError):
        day_range("2019-09-09", "20190910")
    with pytest.raises(ValueError):
        day_range("20190230", "20190310")


def _expected_counts(con, days):
    from adfunnel.jobs import detail, marts

    sqls = {
        "dw_customer": detail.CUSTOMER_DETAIL_SQL, "dw_exposure": detail.EXPOSURE_DETAIL_SQL,
        "dw_click": detail.CLICK_DETAIL_SQL, "dw_register": detail.REGISTER_DETAIL_SQL,
        "dm_customer_sources": marts.CUSTOMER_SOURCES_SQL.replace("FROM (", "FROM (SELECT * FROM (", 1).replace(
            ") d GROUP BY", ") x WHERE bdp_day IN (SELECT bdp_day FROM session_log)) d GROUP BY", 1),
        "dm_customer_cube": marts.CUSTOMER_CUBE_SQL, "dm_exposure_sources": marts.EXPOSURE_SOURCES_SQL,
        "dm_exposure_cube": EXPOSURE_CUBE_SQL, "dm_register_users": marts.REGISTER_USERS_SQL,
        "dm_click_cube": CLICK_CUBE_SQL,
    }
    rows = []
    for t, sql in sqls.items():
        counts = dict(con.sql(f"SELECT bdp_day, count(*) FROM ({sql}) GROUP BY bdp_day").fetchall())
        rows += [(t, d, counts.get(d, 0)) for d in days]
    import pandas as pd
    return pd.DataFrame(rows, columns=["table_name", "bdp_day", "row_count"])


def test_backfill_counts(spark):
    d = data_dir("sf0.01")
    got = runs.backfill_days(spark, d)
    want = _expected_counts(duck(d), day_range("20260305", "20260310"))
    assert_same_rows(got, want)


def test_resume_equals_uninterrupted(spark):
    d = data_dir("odd")
    a = runs.backfill_days(spark, d)
    b = runs.resume_backfill_after_stop(spark, d)
    assert sorted(a.collect()) == sorted(b.collect())


def test_daily_run_counts(spark):
    d = data_dir("odd")
    got = runs.daily_run(spark, d)
    want = _expected_counts(duck(d), ["20260309"])
    assert_same_rows(got, want)
    assert got.where(F.col("bdp_day") != "20260309").count() == 0


def test_completed_run_starts_a_new_generation(spark, tmp_path):
    from adfunnel.jobs import inputs
    from adfunnel.plans.runs import RunJournal, build_days

    d = data_dir("odd")
    wh = str(tmp_path / "wh")
    log, hist = inputs.session_log(spark, d), inputs.customer_history(spark, d)
    build_days(spark, log, hist, wh, ["20260309"], profile_source=inputs.customers(spark, d), run_key="k")
    journal = RunJournal(spark, f"{wh}/_run_journal", "k")
    assert journal.gen == 1 and not journal.done
    again = build_days(spark, log, hist, wh, ["20260309"], profile_source=inputs.customers(spark, d), run_key="k")
    assert again.where(F.col("row_count") > 0).count() > 0


def test_index_path_equals_direct_cubes(spark):
    from adfunnel.jobs import inputs
    from adfunnel.plans import detail, marts

    d = data_dir("odd")
    log, cust = inputs.session_log(spark, d), inputs.customers(spark, d)
    idx = marts.profile_index(cust)
    ex, cl = detail.exposure_detail(log), detail.click_detail(log)
    for direct, indexed in (
        (marts.exposure_cube(ex, cust), marts.exposure_cube(ex, idx, "n")),
        (marts.click_cube(cl, cust), marts.click_cube(cl, idx, "n")),
    ):
        assert sorted(map(str, direct.collect())) == sorted(map(str, indexed.collect()))


def test_second_run_in_a_kept_warehouse_indexes_nothing_new(spark, tmp_path):
    from adfunnel.jobs import inputs
    from adfunnel.plans.runs import build_days, fill_profile_index

    d = data_dir("odd")
    wh = str(tmp_path / "wh")
    log, hist, cust = inputs.session_log(spark, d), inputs.customer_history(spark, d), inputs.customers(spark, d)
    build_days(spark, log, hist, wh, ["20260309"], profile_source=cust)
    assert fill_profile_index(spark, f"{wh}/profile_index", cust) == []
    got = build_days(spark, log, hist, wh, ["20260310"], profile_source=cust)
    want = _expected_counts(duck(d), ["20260310"])
    assert_same_rows(got, want)


def test_rerun_of_same_days_keeps_counts(spark, tmp_path):
    from adfunnel.jobs import inputs
    from adfunnel.plans.runs import build_days

    d = data_dir("odd")
    wh = str(tmp_path / "wh")
    log, hist, cust = inputs.session_log(spark, d), inputs.customer_history(spark, d), inputs.customers(spark, d)
    first = sorted(tuple(r) for r in build_days(spark, log, hist, wh, ["20260309", "20260310"], profile_source=cust).collect())
    # Rerun with the same days (a new run key, so nothing is skipped).
    again = build_days(spark, log, hist, wh, ["20260309", "20260310"], profile_source=cust, run_key="rerun")
    assert sorted(tuple(r) for r in again.collect()) == first
    # A rerun where one day's log is empty clears that day from every table.
    emptied = build_days(spark, log.where(F.col("bdp_day") != "20260310"), hist, wh, ["20260309", "20260310"],
                         profile_source=cust, run_key="emptied")
    got = {(r.table_name, r.bdp_day): r.row_count for r in emptied.collect()}
    assert all(n == 0 for (t, dd), n in got.items() if dd == "20260310")
    # Tables that do not join customer rows of other days keep 20260309 as it was.
    joined = {"dm_exposure_cube", "dm_click_cube"}
    for t, dd, n in first:
        if dd == "20260309" and t not in joined:
            assert got[(t, dd)] == n, t


@pytest.mark.parametrize("stop_after", [3, None], ids=["stopped", "finished"])
def test_kept_warehouse_follows_a_changed_log(spark, tmp_path, stop_after):
    d, changing, day = data_dir("odd"), str(tmp_path / "data"), "20260309"
    log = runs.inputs.session_log(spark, d)
    runs.inputs.customer_history(spark, d).write.parquet(f"{changing}/customer_history.parquet")
    # At first, the log lacks customer rows of other days and part of the day's own rows.
    early = log.where((F.col("release_status") != "01") & (F.col("ct") % 2 == 0))
    early.write.parquet(f"{changing}/session_log.parquet")
    finished = []

    def stop(table):
        finished.append(table)
        if len(finished) == stop_after:
            raise runs.StopRequested(table)

    kept = str(tmp_path / "kept")
    try:
        runs.run_days(spark, changing, kept, [day], after_table=stop)
    except runs.StopRequested:
        pass
    log.write.mode("overwrite").parquet(f"{changing}/session_log.parquet")
    got = runs.daily_run(spark, changing, day, kept)
    fresh = str(tmp_path / "fresh")
    assert sorted(got.collect()) == sorted(runs.daily_run(spark, d, day, fresh).collect())
    for table in ("dm_exposure_cube", "dm_click_cube"):
        rows = [spark.read.parquet(f"{w}/{table}") for w in (kept, fresh)]
        assert rows[0].exceptAll(rows[1]).isEmpty() and rows[1].exceptAll(rows[0]).isEmpty()
