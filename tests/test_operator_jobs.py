"""Single-operator jobs against reference SQL."""

import pytest
from pyspark.sql import functions as F

from adfunnel.jobs import operators as o
from tests.helpers import assert_same_rows, data_dir, duck

CASES = [
    (o.scan_table, o.SCAN_TABLE_SQL), (o.scan_projected, o.SCAN_PROJECTED_SQL),
    (o.repartition_output, o.REPARTITION_OUTPUT_SQL), (o.shared_scan_marts, o.SHARED_SCAN_MARTS_SQL),
    (o.filter_day_rows, o.FILTER_DAY_SQL), (o.filter_stage_rows, o.FILTER_STAGE_SQL),
    (o.stamp_day_counts, o.STAMP_DAY_SQL), (o.join_session_profile, o.JOIN_SESSION_PROFILE_SQL),
    (o.count_by_dims_rows, o.COUNT_BY_DIMS_SQL), (o.count_non_null_ids, o.COUNT_NON_NULL_SQL),
    (o.count_distinct_users, o.COUNT_DISTINCT_USERS_SQL), (o.count_total, o.COUNT_TOTAL_SQL),
    (o.share_of_total, o.SHARE_OF_TOTAL_SQL), (o.max_per_group_days, o.MAX_PER_GROUP_SQL),
    (o.flatten_json_attrs, o.FLATTEN_JSON_ATTRS_SQL), (o.derive_age, o.DERIVE_AGE_SQL),
    (o.derive_gender, o.DERIVE_GENDER_SQL), (o.band_age, o.BAND_AGE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_operator_job_matches_reference_sql(spark, job, sql):
    d = data_dir("odd")
    assert_same_rows(job(spark, d), duck(d).sql(sql).df())


def test_each_day_is_written_as_at_most_four_files(spark):
    # Small shuffle partitions would be written together.
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        stored = o.repartition_output(spark, data_dir("sf0.01"))
    finally:
        spark.conf.unset(setting)
    files = stored.select("bdp_day", F.input_file_name()).distinct().groupBy("bdp_day").count().collect()
    assert {r["count"] for r in files} <= {1, 2, 3, 4} and max(r["count"] for r in files) > 1
