"""The command line runs a job and saves its result."""

from adfunnel.__main__ import job_table, main
from tests.helpers import data_dir


def test_job_table_lists_jobs():
    jobs = job_table()
    for name in ("dw_customer", "dm_exposure_cube", "daily_run", "backfill_days", "stream_exposure_cube",
                 "funnel_stage_counts_daily", "scan_table"):
        assert name in jobs


def test_main_writes_result(spark, tmp_path):
    from adfunnel.session import RECOMMENDED_CONF

    before = {k: spark.conf.get(k, None) for k in RECOMMENDED_CONF}
    out = str(tmp_path / "out")
    try:
        main(["funnel_stage_counts_daily", data_dir("sf0.001"), "--out", out])
        assert spark.read.parquet(out).count() > 0
    finally:
        # The command line applies the recommended settings; restore the test session's.
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
