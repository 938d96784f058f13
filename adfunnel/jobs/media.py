"""Media buying jobs: bid costs, audience overlap and exposure frequency (read-only)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adfunnel.jobs import inputs
from adfunnel.jobs.inputs import CUSTOMER_DETAIL_SQL, payload_value_sql
from adfunnel.plans import media


def bid_costs_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily value of won bids per source and channel, with the cost per click and per registration."""
    return media.bid_costs_daily(inputs.session_log(spark, data_dir))


def source_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """People that each pair of traffic sources has in common."""
    return media.source_audience_overlap(inputs.customers(spark, data_dir))


def exposure_frequency_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance of a click by the number of ads a device saw in a day."""
    return media.exposure_frequency_response(inputs.session_log(spark, data_dir))


# Reference SQL (DuckDB dialect) for the jobs above.

BID_COSTS_SQL = f"""
WITH r AS (SELECT DISTINCT release_session, release_status, device_num, device_type, sources, channels, exts, ct, bdp_day
           FROM session_log WHERE release_status IN ('02', '04', '06')),
x AS (SELECT DISTINCT release_session FROM session_log WHERE release_status = '03' AND release_session IS NOT NULL),
b AS (SELECT *, release_status = '02' AND release_session IN (FROM x) IS TRUE AS won,
             {payload_value_sql('bid_price')} AS price FROM r),
p AS (SELECT * REPLACE (CASE WHEN regexp_full_match(price, '[0-9]+([.][0-9]+)?') THEN CAST(price AS DECIMAL(28, 12)) END AS price) FROM b),
g AS (SELECT bdp_day, sources, channels,
             count(*) FILTER (release_status = '02') AS bids,
             count(*) FILTER (won) AS won_bids,
             count(*) FILTER (won AND price IS NULL) AS unpriced_bids,
             CAST(coalesce(sum(price) FILTER (won), 0) AS DOUBLE) AS won_value,
             count(*) FILTER (release_status = '04') AS clicks,
             count(*) FILTER (release_status = '06') AS registrations
      FROM p GROUP BY bdp_day, sources, channels)
SELECT *, won_value / nullif(clicks, 0) AS cost_per_click, won_value / nullif(registrations, 0) AS cost_per_registration
FROM g
"""

AUDIENCE_OVERLAP_SQL = f"""
WITH r AS (SELECT DISTINCT sources, idcard FROM ({CUSTOMER_DETAIL_SQL})
           WHERE idcard NOT IN ('', 'unknown') AND sources IS NOT NULL),
n AS (SELECT sources, count(*) AS people FROM r GROUP BY sources),
s AS (SELECT a.sources AS source_a, b.sources AS source_b, count(*) AS shared_people
      FROM r a JOIN r b ON a.idcard = b.idcard AND a.sources < b.sources GROUP BY ALL)
SELECT source_a, source_b, na.people AS people_a, nb.people AS people_b, shared_people
FROM s JOIN n na ON na.sources = source_a JOIN n nb ON nb.sources = source_b
"""

FREQUENCY_RESPONSE_SQL = """
WITH d AS (SELECT device_num, bdp_day, count(*) FILTER (release_status = '03') AS exposures,
                  count(*) FILTER (release_status = '04') AS clicks
           FROM session_log WHERE release_status IN ('03', '04') AND device_num <> '000000000000000'
           GROUP BY device_num, bdp_day)
SELECT exposures, count(*) AS device_days, count(*) FILTER (clicks > 0) AS clicking_device_days,
       sum(clicks) AS clicks, count(*) FILTER (clicks > 0) / count(*) AS click_chance
FROM d GROUP BY exposures
"""
