"""Approximate reports stay within their stated error against exact answers."""

import math

from pyspark.sql import functions as F

from adfunnel.jobs import reports
from adfunnel.jobs.marts import CUSTOMER_SOURCES_SQL
from tests.helpers import data_dir, duck


def _key(*vals):
    return tuple("\0NULL" if v is None else v for v in vals)


def test_reach_estimates(spark):
    d = data_dir("sf0.01")
    exact = {_key(r[5], r[0], r[1], r[2]): (r[3], r[4]) for r in duck(d).sql(CUSTOMER_SOURCES_SQL).fetchall()}
    got = reports.approx_reach_by_source(spark, d).collect()
    assert len(got) == len(exact)
    for r in got:
        users, events = exact[_key(r.bdp_day, r.sources, r.channels, r.device_type)]
        assert r.events == events
        if users <= 20:
            assert r.people_estimate == users
        else:
            assert abs(r.people_estimate - users) <= 0.05 * users


def test_distinct_devices_estimates(spark):
    d = data_dir("sf0.1")
    exact = {_key(r[0], r[1]): (r[2], r[3]) for r in duck(d).sql(
        "SELECT bdp_day, release_status, count(DISTINCT device_num), count(*) FROM session_log GROUP BY ALL").fetchall()}
    got = reports.approx_distinct_devices_daily(spark, d).collect()
    assert len(got) == len(exact)
    for r in got:
        devices, rows = exact[_key(r.bdp_day, r.release_status)]
        assert r.rows == rows
        assert abs(r.devices_estimate - devices) <= 0.05 * devices


def test_click_delay_percentiles_rank_error(spark):
    d = data_dir("sf0.1")
    delays = duck(d).sql("""
        SELECT day, list(delay ORDER BY delay) FROM (
          SELECT min(bdp_day) FILTER (WHERE release_status = '03') AS day,
                 min(ct) FILTER (WHERE release_status = '04') - min(ct) FILTER (WHERE release_status = '03') AS delay
          FROM session_log WHERE release_session IS NOT NULL AND release_status IN ('03', '04')
          GROUP BY release_session)
        WHERE delay IS NOT NULL GROUP BY day""").fetchall()
    exact = dict(delays)
    got = reports.approx_click_delay_percentiles(spark, d).collect()
    assert len(got) == len(exact)
    for r in got:
        values = exact[r.day]
        n = len(values)
        assert r.sessions == n
        for q, v in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            target = q * n
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r.day, q, v)


def test_heavy_sessions_bounds(spark):
    d = data_dir("sf0.1")
    shares = duck(d).sql("""
        SELECT s.bdp_day, s.release_session, s.n / t.n AS share FROM
          (SELECT bdp_day, release_session, count(*) AS n FROM session_log
           WHERE release_session IS NOT NULL GROUP BY ALL) s
          JOIN (SELECT bdp_day, count(*) AS n FROM session_log GROUP BY ALL) t USING (bdp_day)""").fetchall()
    true = {(a, b): c for a, b, c in shares}
    got = {(r.bdp_day, r.release_session): r.share_estimate for r in reports.approx_heavy_sessions(spark, d).collect()}
    for k, s in true.items():
        if s >= 0.005:
            assert k in got
    for k, est in got.items():
        assert true[k] >= 0.004
        assert abs(est - true[k]) <= 0.001


def test_sample_sessions_whole_and_repeatable(spark):
    d = data_dir("sf0.1")
    a = reports.sample_sessions(spark, d)
    b = reports.sample_sessions(spark, d)
    assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))
    assert a.where(F.col("release_session").isNull()).count() == 0
    chosen = a.select("release_session").distinct()
    from adfunnel.jobs import inputs

    log = inputs.session_log(spark, d)
    whole = log.join(chosen, "release_session", "left_semi")
    assert whole.count() == a.count()
    n = log.where(F.col("release_session").isNotNull()).select("release_session").distinct().count()
    k = chosen.count()
    if n >= 10_000:
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n)
