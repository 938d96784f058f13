"""Report jobs over the raw log and customer detail (read-only; nothing is written)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adfunnel.functions.age_band import register_age_band_function
from adfunnel.jobs import inputs
from adfunnel.jobs.inputs import AGE_RANGE_SQL, CUSTOMER_DETAIL_SQL, payload_value_sql
from adfunnel.plans import approx, attribution, detail, reports


def _log(spark, data_dir):
    return inputs.session_log(spark, data_dir)


def funnel_stage_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily events and distinct sessions per funnel stage, with the stage name."""
    return reports.funnel_stage_counts_daily(_log(spark, data_dir), inputs.stage_codes(spark, data_dir))


def session_funnel_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: deepest funnel step, rows, first and last day, whether it clicked."""
    return reports.session_funnel_depth(_log(spark, data_dir), inputs.stage_codes(spark, data_dir))


def funnel_conversion_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily exposures, clicks, registrations and rates per traffic source."""
    return reports.funnel_conversion_by_source(_log(spark, data_dir))


def funnel_path_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and rows per path of distinct stage codes, e.g. 01>02>03."""
    return reports.funnel_path_counts(_log(spark, data_dir))


def ctr_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily profile-joined exposures and clicks per age band, with click-through."""
    return reports.ctr_by_age_band(_log(spark, data_dir), inputs.customers(spark, data_dir))


def top_ads_by_clicks_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten ads per day with the most profile-joined clicks."""
    return reports.top_ads_by_clicks_daily(detail.click_detail(_log(spark, data_dir)), inputs.customers(spark, data_dir))


def creative_clicks_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily profile-joined clicks per creative and ad."""
    return reports.creative_clicks_daily(detail.click_detail(_log(spark, data_dir)), inputs.customers(spark, data_dir))


def join_fanout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts of exposures matching no, one or several customer rows."""
    return reports.join_fanout_profile(detail.exposure_detail(_log(spark, data_dir)), inputs.customers(spark, data_dir))


def orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily exposures, clicks and registrations whose session has no customer row."""
    return reports.orphan_events(_log(spark, data_dir), inputs.customers(spark, data_dir))


def daily_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily distinct people, distinct devices and events of target customers."""
    return reports.daily_reach(inputs.customers(spark, data_dir))


def new_people_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily new versus returning target customers."""
    return reports.new_people_per_day(inputs.customers(spark, data_dir))


def device_type_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of target-customer events by device type."""
    return reports.device_type_share_daily(inputs.customers(spark, data_dir))


def area_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct people and events per area code across all days."""
    return reports.area_reach(inputs.customers(spark, data_dir))


def idcard_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily personal-id forms and rows without derivable age or gender."""
    return reports.idcard_quality_daily(inputs.customers(spark, data_dir))


def customer_detail_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer detail with re-sent copies collapsed, and the copy count."""
    return reports.customer_detail_dedup(inputs.customers(spark, data_dir))


def register_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily registration events and distinct registered users per device, source, channel."""
    return reports.register_distinct_users(detail.register_detail(_log(spark, data_dir)))


def age_band_sql_function(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registers the SQL age-band function and applies it to every distinct age."""
    name = register_age_band_function(spark, "age_band")
    return reports.age_bands_of(inputs.customers(spark, data_dir), name)


def late_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows by how many days after their event time they were filed."""
    return reports.late_rows_report(_log(spark, data_dir))


def duplicate_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows, distinct rows and re-sent copies."""
    return reports.duplicate_rows_report(_log(spark, data_dir))


def payload_parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily missing, empty, unparseable and usable payloads per code."""
    return reports.payload_parse_errors(_log(spark, data_dir))


def hot_sessions_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty sessions with the most log rows."""
    return reports.hot_sessions_report(_log(spark, data_dir))


def session_dimension_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions whose rows disagree on source or channel."""
    return reports.session_dimension_conflicts(_log(spark, data_dir))


def daily_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose exposures per source deviate strongly from the previous seven days."""
    return reports.daily_volume_anomalies(_log(spark, data_dir))


def channel_rolling_7day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day rolling exposures, clicks and click-through per channel."""
    return reports.channel_rolling_7day(_log(spark, data_dir))


def device_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per device: runs of log rows at most thirty minutes apart in event time."""
    return reports.device_visits(_log(spark, data_dir))


def device_visits_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, devices with a visit and their rows per day of visit start."""
    return reports.device_visits_daily(_log(spark, data_dir))


def session_depth_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per first log day and deepest funnel step reached."""
    return reports.session_depth_by_day(_log(spark, data_dir), inputs.stage_codes(spark, data_dir))


def last_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each click with the source and channel of its session's latest earlier exposure."""
    return attribution.last_touch_attribution(_log(spark, data_dir))


def approx_reach_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily estimated distinct people per source, channel and device type."""
    return approx.approx_reach_by_source(inputs.customers(spark, data_dir))


def approx_distinct_devices_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily estimated distinct devices per code."""
    return approx.approx_distinct_devices_daily(_log(spark, data_dir))


def approx_click_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily approximate percentiles of first-exposure-to-first-click delay."""
    return approx.approx_click_delay_percentiles(_log(spark, data_dir))


def approx_heavy_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, sessions carrying a large share of the day's rows."""
    return approx.approx_heavy_sessions(_log(spark, data_dir))


def sample_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All log rows of a repeatable 1% sample of sessions."""
    return approx.sample_sessions(_log(spark, data_dir), 0.01, 7)


def approx_top_channels_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily top five channels by exposures."""
    return approx.approx_top_channels_daily(_log(spark, data_dir))


# Reference SQL (DuckDB) for the reports whose result is exact.
VALID_CODES_SQL = "release_status IN ('00','01','02','03','04','05','06')"

FUNNEL_STAGE_COUNTS_SQL = f"""
SELECT l.bdp_day, l.release_status, s.stage_name, count(*) AS event_count,
       count(DISTINCT l.release_session) AS session_count
FROM session_log l LEFT JOIN stage_codes s ON s.release_status = l.release_status
WHERE l.{VALID_CODES_SQL} GROUP BY l.bdp_day, l.release_status, s.stage_name
"""

SESSION_FUNNEL_DEPTH_SQL = f"""
SELECT l.release_session, CAST(max(s.funnel_step) AS INTEGER) AS deepest_step, count(*) AS row_count,
       min(l.bdp_day) AS first_day, max(l.bdp_day) AS last_day, bool_or(l.release_status = '04') AS has_click
FROM session_log l LEFT JOIN stage_codes s ON s.release_status = l.release_status
WHERE l.{VALID_CODES_SQL} AND l.release_session IS NOT NULL GROUP BY l.release_session
"""

FUNNEL_CONVERSION_SQL = """
SELECT bdp_day, sources, count(*) FILTER (WHERE release_status = '03') AS exposures,
       count(*) FILTER (WHERE release_status = '04') AS clicks,
       count(*) FILTER (WHERE release_status = '06') AS registrations,
       CASE WHEN exposures > 0 THEN clicks / exposures END AS click_rate,
       CASE WHEN clicks > 0 THEN registrations / clicks END AS register_rate
FROM session_log WHERE release_status IN ('03','04','06') GROUP BY bdp_day, sources
"""

FUNNEL_PATH_SQL = f"""
SELECT path, count(*) AS sessions, sum(n) AS rows FROM (
  SELECT release_session, string_agg(DISTINCT release_status, '>' ORDER BY release_status) AS path, count(*) AS n
  FROM session_log WHERE {VALID_CODES_SQL} AND release_session IS NOT NULL GROUP BY release_session
) GROUP BY path
"""

_D = f"({CUSTOMER_DETAIL_SQL})"

CTR_BY_AGE_BAND_SQL = f"""
WITH d AS (SELECT release_session, {AGE_RANGE_SQL} AS age_range FROM {_D} d0),
e AS (SELECT l.bdp_day, d.age_range, count(*) AS n FROM session_log l JOIN d USING (release_session)
      WHERE l.release_status = '03' GROUP BY ALL),
k AS (SELECT l.bdp_day, d.age_range, count(*) AS n FROM session_log l JOIN d USING (release_session)
      WHERE l.release_status = '04' GROUP BY ALL)
SELECT coalesce(e.bdp_day, k.bdp_day) AS bdp_day, coalesce(e.age_range, k.age_range) AS age_range,
       coalesce(e.n, 0) AS exposure_pairs, coalesce(k.n, 0) AS click_pairs,
       CASE WHEN coalesce(e.n, 0) > 0 THEN coalesce(k.n, 0) / e.n END AS ctr
FROM e FULL JOIN k ON e.bdp_day = k.bdp_day AND e.age_range = k.age_range
"""

TOP_ADS_SQL = f"""
SELECT bdp_day, CAST(rank AS INTEGER) AS rank, aid, click_count FROM (
  SELECT bdp_day, aid, click_count,
         row_number() OVER (PARTITION BY bdp_day ORDER BY click_count DESC, aid) AS rank
  FROM (SELECT l.bdp_day, d.aid, count(*) AS click_count FROM session_log l JOIN {_D} d USING (release_session)
        WHERE l.release_status = '04' AND d.aid IS NOT NULL GROUP BY ALL)
) WHERE rank <= 10
"""

CREATIVE_CLICKS_SQL = f"""
SELECT l.bdp_day, d.matter_id, d.aid, count(*) AS click_count
FROM session_log l JOIN {_D} d USING (release_session) WHERE l.release_status = '04' GROUP BY ALL
"""

JOIN_FANOUT_SQL = f"""
WITH d AS (SELECT release_session, bdp_day FROM {_D} d0 WHERE release_session IS NOT NULL),
e AS (SELECT l.bdp_day, (SELECT count(*) FROM d WHERE d.release_session = l.release_session) AS m,
             (SELECT count(*) FROM d WHERE d.release_session = l.release_session AND d.bdp_day = l.bdp_day) AS same
      FROM session_log l WHERE l.release_status = '03')
SELECT bdp_day, count(*) AS exposures, count(*) FILTER (WHERE m = 0) AS no_match,
       count(*) FILTER (WHERE m = 1) AS one_match, count(*) FILTER (WHERE m >= 2) AS many_match,
       sum(m) AS pairs, sum(m - same) AS other_day_pairs
FROM e GROUP BY bdp_day
"""

ORPHAN_EVENTS_SQL = f"""
SELECT bdp_day, release_status, count(*) AS events,
       count(*) FILTER (WHERE release_session IS NULL OR release_session NOT IN
         (SELECT release_session FROM {_D} d WHERE release_session IS NOT NULL)) AS orphans
FROM session_log WHERE release_status IN ('03','04','06') GROUP BY ALL
"""

DAILY_REACH_SQL = f"""
SELECT bdp_day, count(DISTINCT idcard) AS people, count(DISTINCT device_num) AS devices, count(*) AS events
FROM {_D} d GROUP BY bdp_day
"""

NEW_PEOPLE_SQL = f"""
WITH p AS (SELECT DISTINCT idcard, bdp_day FROM {_D} d WHERE idcard IS NOT NULL),
f AS (SELECT idcard, min(bdp_day) AS first_day FROM p GROUP BY idcard)
SELECT p.bdp_day, count(*) FILTER (WHERE p.bdp_day = f.first_day) AS new_people,
       count(*) FILTER (WHERE p.bdp_day > f.first_day) AS returning_people
FROM p JOIN f USING (idcard) GROUP BY p.bdp_day
"""

DEVICE_TYPE_SHARE_SQL = f"""
SELECT bdp_day, device_type, count(*) AS events, count(*) / sum(count(*)) OVER (PARTITION BY bdp_day) AS share
FROM {_D} d GROUP BY bdp_day, device_type
"""

AREA_REACH_SQL = f"""
SELECT area_code, count(DISTINCT idcard) AS people, count(*) AS events, min(bdp_day) AS first_day,
       max(bdp_day) AS last_day FROM {_D} d GROUP BY area_code
"""

IDCARD_QUALITY_SQL = f"""
SELECT bdp_day, count(*) AS rows, count(*) FILTER (WHERE idcard IS NULL) AS id_null,
       count(*) FILTER (WHERE idcard = 'unknown') AS id_unknown, count(*) FILTER (WHERE idcard = '') AS id_empty,
       count(*) FILTER (WHERE regexp_full_match(idcard, '[0-9]{{17}}[0-9Xx]')) AS id_18,
       count(*) FILTER (WHERE regexp_full_match(idcard, '[0-9]{{15}}')) AS id_15,
       count(*) FILTER (WHERE idcard IS NOT NULL AND idcard NOT IN ('unknown', '')
                        AND NOT regexp_full_match(idcard, '[0-9]{{17}}[0-9Xx]')
                        AND NOT regexp_full_match(idcard, '[0-9]{{15}}')) AS id_other,
       count(*) FILTER (WHERE age IS NULL) AS age_null, count(*) FILTER (WHERE gender IS NULL) AS gender_null
FROM {_D} d GROUP BY bdp_day
"""

CUSTOMER_DEDUP_SQL = f"""
SELECT release_session, release_status, device_num, device_type, sources, channels, idcard, age, gender,
       area_code, longitude, latitude, matter_id, model_code, model_version, aid, ct, bdp_day, count(*) AS dup_count
FROM {_D} d GROUP BY ALL
"""

REGISTER_DISTINCT_USERS_SQL = f"""
SELECT bdp_day, device_type, sources, channels, count(*) AS register_count,
       count(DISTINCT {payload_value_sql('user_register')}) AS distinct_users
FROM session_log WHERE release_status = '06' GROUP BY bdp_day, device_type, sources, channels
"""

AGE_BAND_FUNCTION_SQL = f"""
SELECT DISTINCT age, {AGE_RANGE_SQL} AS age_range FROM {_D} d
"""

LATE_ROWS_SQL = """
SELECT bdp_day, CAST(strptime(bdp_day, '%Y%m%d')::DATE
       - CAST(to_timestamp((ct + 28800000) // 1000)::TIMESTAMP AS DATE) AS INTEGER) AS lag_days,
       count(*) AS row_count
FROM session_log GROUP BY ALL
"""

DUPLICATE_ROWS_SQL = """
SELECT bdp_day, sum(n) AS row_count, count(*) AS distinct_rows, sum(n) - count(*) AS excess_rows FROM (
  SELECT release_session, release_status, device_num, device_type, sources, channels, exts, ct, bdp_day,
         count(*) AS n FROM session_log GROUP BY ALL) GROUP BY bdp_day
"""

PAYLOAD_PARSE_ERRORS_SQL = """
SELECT bdp_day, release_status, count(*) FILTER (WHERE exts IS NULL) AS exts_null,
       count(*) FILTER (WHERE exts = '') AS exts_empty,
       count(*) FILTER (WHERE exts <> '' AND NOT coalesce(json_type(CASE WHEN json_valid(exts) THEN exts END) = 'OBJECT', false)) AS exts_invalid,
       count(*) FILTER (WHERE coalesce(json_type(CASE WHEN json_valid(exts) THEN exts END) = 'OBJECT', false)) AS exts_ok
FROM session_log GROUP BY bdp_day, release_status
"""

HOT_SESSIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY row_count DESC, release_session) AS INTEGER) AS rank, * FROM (
  SELECT release_session, count(*) AS row_count, count(*) FILTER (WHERE release_status = '03') AS exposure_rows,
         count(*) FILTER (WHERE release_status = '01') AS customer_rows, count(DISTINCT bdp_day) AS days
  FROM session_log WHERE release_session IS NOT NULL GROUP BY release_session)
ORDER BY row_count DESC, release_session LIMIT 20
"""

SESSION_DIMENSION_CONFLICTS_SQL = """
SELECT * FROM (
  SELECT release_session,
         count(DISTINCT sources) + max(CASE WHEN sources IS NULL THEN 1 ELSE 0 END) AS source_values,
         count(DISTINCT channels) + max(CASE WHEN channels IS NULL THEN 1 ELSE 0 END) AS channel_values,
         count(*) AS row_count
  FROM session_log WHERE release_session IS NOT NULL GROUP BY release_session)
WHERE source_values > 1 OR channel_values > 1
"""

_DAYS_SQL = """
(SELECT strftime(d, '%Y%m%d') AS bdp_day, d FROM (SELECT unnest(generate_series(
   (SELECT min(strptime(bdp_day, '%Y%m%d')) FROM session_log),
   (SELECT max(strptime(bdp_day, '%Y%m%d')) FROM session_log), INTERVAL 1 DAY)) AS d))
"""

DAILY_VOLUME_ANOMALIES_SQL = f"""
WITH days AS {_DAYS_SQL},
src AS (SELECT DISTINCT sources FROM session_log WHERE release_status = '03'),
c AS (SELECT sources, bdp_day, count(*) AS n FROM session_log WHERE release_status = '03' GROUP BY ALL),
g AS (SELECT s.sources, days.bdp_day, days.d, coalesce(c.n, 0) AS exposures
      FROM src s CROSS JOIN days LEFT JOIN c ON c.sources IS NOT DISTINCT FROM s.sources AND c.bdp_day = days.bdp_day),
w AS (SELECT *, count(*) OVER win AS k, avg(exposures) OVER win AS m, stddev_pop(exposures) OVER win AS s
      FROM g WINDOW win AS (PARTITION BY sources ORDER BY d ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING))
SELECT sources, bdp_day, exposures, CASE WHEN k = 7 THEN m END AS mean7, CASE WHEN k = 7 THEN s END AS std7,
       CASE WHEN k = 7 AND s <> 0 THEN (exposures - m) / s END AS z,
       coalesce(abs(CASE WHEN k = 7 AND s <> 0 THEN (exposures - m) / s END) > 3, false) AS anomaly
FROM w
"""

CHANNEL_ROLLING_SQL = f"""
WITH days AS {_DAYS_SQL},
ch AS (SELECT DISTINCT channels FROM session_log WHERE release_status IN ('03','04') AND channels IS NOT NULL),
c AS (SELECT channels, bdp_day, count(*) FILTER (WHERE release_status = '03') AS e,
             count(*) FILTER (WHERE release_status = '04') AS k
      FROM session_log WHERE release_status IN ('03','04') AND channels IS NOT NULL GROUP BY ALL),
g AS (SELECT ch.channels, days.bdp_day, days.d, coalesce(c.e, 0) AS e, coalesce(c.k, 0) AS k
      FROM ch CROSS JOIN days LEFT JOIN c ON c.channels = ch.channels AND c.bdp_day = days.bdp_day)
SELECT channels, bdp_day, sum(e) OVER win AS exposures_7d, sum(k) OVER win AS clicks_7d,
       CASE WHEN sum(e) OVER win > 0 THEN sum(k) OVER win / sum(e) OVER win END AS ctr_7d
FROM g WINDOW win AS (PARTITION BY channels ORDER BY d ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

LAST_TOUCH_SQL = """
WITH k AS (SELECT release_session, ct, bdp_day FROM session_log
           WHERE release_status = '04' AND release_session IS NOT NULL AND ct IS NOT NULL),
x AS (SELECT release_session, ct, sources, channels FROM session_log
      WHERE release_status = '03' AND ct IS NOT NULL AND release_session IS NOT NULL),
m AS (SELECT k.release_session, k.ct, k.bdp_day, k.rid, x.sources, x.channels, x.ct AS xct,
             row_number() OVER (PARTITION BY k.rid ORDER BY x.ct DESC, x.sources ASC NULLS FIRST,
                                x.channels ASC NULLS FIRST) AS r
      FROM (SELECT *, row_number() OVER () AS rid FROM k) k
      LEFT JOIN x ON x.release_session = k.release_session AND x.ct <= k.ct)
SELECT release_session, ct, bdp_day, sources AS exp_sources, channels AS exp_channels, xct AS exp_ct
FROM m WHERE r = 1
"""

DEVICE_VISITS_SQL = """
WITH r AS (SELECT device_num, ct, release_session FROM session_log WHERE device_num IS NOT NULL AND ct IS NOT NULL),
g AS (SELECT *, CASE WHEN lag(ct) OVER w IS NULL OR ct - lag(ct) OVER w > 1800000 THEN 1 ELSE 0 END AS s
      FROM r WINDOW w AS (PARTITION BY device_num ORDER BY ct)),
v AS (SELECT *, sum(s) OVER (PARTITION BY device_num ORDER BY ct ROWS UNBOUNDED PRECEDING) AS vid FROM g)
SELECT device_num, min(ct) AS visit_start, max(ct) AS visit_end, count(*) AS row_count,
       count(DISTINCT release_session) AS session_count
FROM v GROUP BY device_num, vid
"""

DEVICE_VISITS_DAILY_SQL = f"""
SELECT strftime(CAST(to_timestamp((visit_start + 28800000) // 1000) AS DATE), '%Y%m%d') AS visit_day,
       count(*) AS visits, count(DISTINCT device_num) AS devices, sum(row_count) AS rows
FROM ({DEVICE_VISITS_SQL}) GROUP BY ALL
"""

SESSION_DEPTH_BY_DAY_SQL = f"""
SELECT first_day, deepest_step, count(*) AS sessions FROM ({SESSION_FUNNEL_DEPTH_SQL}) GROUP BY ALL
"""

APPROX_TOP_CHANNELS_SQL = """
SELECT bdp_day, CAST(rank AS INTEGER) AS rank, channels, count_estimate FROM (
  SELECT bdp_day, channels, count(*) AS count_estimate,
         row_number() OVER (PARTITION BY bdp_day ORDER BY count(*) DESC, channels) AS rank
  FROM session_log WHERE release_status = '03' AND channels IS NOT NULL GROUP BY bdp_day, channels)
WHERE rank <= 5
"""
