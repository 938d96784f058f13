"""Reports against DuckDB reference SQL over the same tables."""

import pytest

from adfunnel.jobs import reports as r
from tests.helpers import assert_same_rows, data_dir, duck

CASES = [
    (r.funnel_stage_counts_daily, r.FUNNEL_STAGE_COUNTS_SQL),
    (r.session_funnel_depth, r.SESSION_FUNNEL_DEPTH_SQL),
    (r.funnel_conversion_by_source, r.FUNNEL_CONVERSION_SQL),
    (r.funnel_path_counts, r.FUNNEL_PATH_SQL),
    (r.ctr_by_age_band, r.CTR_BY_AGE_BAND_SQL),
    (r.top_ads_by_clicks_daily, r.TOP_ADS_SQL),
    (r.creative_clicks_daily, r.CREATIVE_CLICKS_SQL),
    (r.join_fanout_profile, r.JOIN_FANOUT_SQL),
    (r.orphan_events, r.ORPHAN_EVENTS_SQL),
    (r.daily_reach, r.DAILY_REACH_SQL),
    (r.new_people_per_day, r.NEW_PEOPLE_SQL),
    (r.device_type_share_daily, r.DEVICE_TYPE_SHARE_SQL),
    (r.area_reach, r.AREA_REACH_SQL),
    (r.idcard_quality_daily, r.IDCARD_QUALITY_SQL),
    (r.customer_detail_dedup, r.CUSTOMER_DEDUP_SQL),
    (r.register_distinct_users, r.REGISTER_DISTINCT_USERS_SQL),
    (r.age_band_sql_function, r.AGE_BAND_FUNCTION_SQL),
    (r.late_rows_report, r.LATE_ROWS_SQL),
    (r.duplicate_rows_report, r.DUPLICATE_ROWS_SQL),
    (r.payload_parse_errors, r.PAYLOAD_PARSE_ERRORS_SQL),
    (r.hot_sessions_report, r.HOT_SESSIONS_SQL),
    (r.session_dimension_conflicts, r.SESSION_DIMENSION_CONFLICTS_SQL),
    (r.daily_volume_anomalies, r.DAILY_VOLUME_ANOMALIES_SQL),
    (r.channel_rolling_7day, r.CHANNEL_ROLLING_SQL),
    (r.last_touch_attribution, r.LAST_TOUCH_SQL),
    (r.device_visits, r.DEVICE_VISITS_SQL),
    (r.device_visits_daily, r.DEVICE_VISITS_DAILY_SQL),
    (r.session_depth_by_day, r.SESSION_DEPTH_BY_DAY_SQL),
    (r.approx_top_channels_daily, r.APPROX_TOP_CHANNELS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, job, sql, scale):
    d = data_dir(scale)
    assert_same_rows(job(spark, d), duck(d).sql(sql).df())
