"""Audience jobs: subtotals of people, their return between periods, and whom to reach again."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from adfunnel.jobs import inputs
from adfunnel.jobs.inputs import AGE_RANGE_SQL, CUSTOMER_DETAIL_SQL
from adfunnel.jobs.tables import write_and_read_back
from adfunnel.plans import audience

# The eight weeks that the log and the history cover.
WEEKS = [
    ("20260201", "20260207"), ("20260208", "20260214"), ("20260215", "20260221"), ("20260222", "20260228"),
    ("20260301", "20260307"), ("20260308", "20260314"), ("20260315", "20260321"), ("20260322", "20260328"),
]


def customer_cube_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily reach of target customers at every level of detail."""
    return audience.customer_cube_subtotals(inputs.customers(spark, data_dir))


def audience_return(spark: SparkSession, data_dir: str, periods: Sequence[tuple[str, str]] = WEEKS) -> DataFrame:
    """People that sources reach in one period and again in another, from stored daily summaries."""
    summaries = audience.day_summaries(inputs.customers(spark, data_dir))
    return audience.audience_return(write_and_read_back(spark, summaries, "audience_days", audience.SUMMARY_SCHEMA), periods)


def retargeting_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """People who clicked an ad but never registered, with the devices to reach them on."""
    return audience.retargeting_audience(inputs.session_log(spark, data_dir), inputs.customers(spark, data_dir))


# Reference SQL (DuckDB).
CUBE_SUBTOTALS_SQL = f"""
WITH d AS (SELECT *, {AGE_RANGE_SQL} AS age_range FROM ({CUSTOMER_DETAIL_SQL}) d0)
SELECT bdp_day,
       concat_ws(',', CASE WHEN grouping(sources) = 0 THEN 'sources' END, CASE WHEN grouping(channels) = 0 THEN 'channels' END,
                 CASE WHEN grouping(device_type) = 0 THEN 'device_type' END, CASE WHEN grouping(age_range) = 0 THEN 'age_range' END,
                 CASE WHEN grouping(gender) = 0 THEN 'gender' END) AS level,
       sources, channels, device_type, age_range, gender, count(DISTINCT idcard) AS user_count, count(*) AS total_count
FROM d GROUP BY bdp_day, CUBE (sources, channels, device_type, age_range, gender)
"""

RETARGETING_SQL = f"""
WITH o AS (SELECT release_session, min(idcard) AS idcard FROM ({CUSTOMER_DETAIL_SQL})
           WHERE idcard NOT IN ('', 'unknown') AND release_session IS NOT NULL
           GROUP BY release_session HAVING count(DISTINCT idcard) = 1),
r AS (SELECT DISTINCT idcard FROM session_log JOIN o USING (release_session) WHERE release_status = '06')
SELECT idcard, device_num, count(*) AS clicks, max(bdp_day) AS last_click_day
FROM session_log JOIN o USING (release_session)
WHERE release_status = '04' AND device_num <> '000000000000000' AND idcard NOT IN (FROM r)
GROUP BY idcard, device_num
"""

# Exact counts; the job's are estimates.
AUDIENCE_RETURN_EXACT_SQL = f"""
WITH p AS (SELECT DISTINCT sources, idcard, strftime(strptime('20260201', '%Y%m%d')
             + to_days(CAST(7 * (date_diff('day', strptime('20260201', '%Y%m%d'), strptime(bdp_day, '%Y%m%d')) // 7) AS INTEGER)), '%Y%m%d') AS week
           FROM ({CUSTOMER_DETAIL_SQL}) WHERE idcard NOT IN ('', 'unknown')),
n AS (SELECT sources, week, count(*) AS people FROM p GROUP BY ALL),
b AS (SELECT a.sources, a.week AS first_begin, c.week AS second_begin, count(*) AS people_both
      FROM p a JOIN p c ON a.idcard = c.idcard AND a.sources IS NOT DISTINCT FROM c.sources AND a.week < c.week GROUP BY ALL)
SELECT f.sources, f.week AS first_begin, s.week AS second_begin, f.people AS people_first, s.people AS people_second,
       coalesce(b.people_both, 0) AS people_both, f.people + s.people - coalesce(b.people_both, 0) AS people_either
FROM n f JOIN n s ON f.sources IS NOT DISTINCT FROM s.sources AND f.week < s.week
LEFT JOIN b ON b.sources IS NOT DISTINCT FROM f.sources AND b.first_begin = f.week AND b.second_begin = s.week
"""
