"""Log loading, validation and compaction."""

import glob
import os

from pyspark.sql import functions as F

from adfunnel.jobs import detail, loads
from tests.helpers import assert_same_rows, data_dir, duck


def test_load_round_trip_keeps_day_as_string(spark):
    d = data_dir("odd")
    got = loads.session_log_load(spark, d)
    assert dict(got.dtypes)["bdp_day"] == "string"
    assert_same_rows(got, duck(d).sql(loads.LOG_SQL).df())


def test_validate_matches_reference(spark):
    for scale in ("sf0.01", "odd"):
        d = data_dir(scale)
        assert_same_rows(loads.session_log_validate(spark, d), duck(d).sql(loads.QUARANTINE_SQL).df())


def test_compact_day_files_bounds_files(spark):
    d = data_dir("sf0.01")
    got = loads.compact_day_files(spark, d)
    assert_same_rows(got, duck(d).sql(detail.CUSTOMER_DETAIL_SQL).df())
    root = got.inputFiles()[0].split("/bdp_day=")[0].replace("file:", "")
    day_dirs = glob.glob(os.path.join(root, "bdp_day=*"))
    assert day_dirs
    for day_dir in day_dirs:
        files = [f for f in os.listdir(day_dir) if f.endswith(".parquet")]
        assert 1 <= len(files) <= 4, day_dir
    assert got.select(F.col("bdp_day")).distinct().count() == len(day_dirs)
