"""Media buying reports against DuckDB reference SQL, and on small made-up rows."""

import pytest
from pyspark.sql import functions as F

from adfunnel.jobs import media as jobs
from adfunnel.model import LOG_SCHEMA
from adfunnel.plans import media
from tests.helpers import assert_same_rows, data_dir, duck

CASES = [
    (jobs.bid_costs_daily, jobs.BID_COSTS_SQL),
    (jobs.source_audience_overlap, jobs.AUDIENCE_OVERLAP_SQL),
    (jobs.exposure_frequency_response, jobs.FREQUENCY_RESPONSE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    d = data_dir(scale)
    assert_same_rows(job(spark, d), duck(d).sql(sql).df())


def _row(session, status, exts=None, ct=1):
    return (session, status, "d1", "1", "feed", "c", exts, ct, "20260301")


def test_costs_count_copies_once_and_need_plain_prices(spark):
    # Made-up bids: a re-sent copy, a price with an exponent and a lost bid.
    rows = [
        _row("s1", "02", '{"bid_price":"2.5"}'), _row("s1", "02", '{"bid_price":"2.5"}'),
        _row("s1", "02", '{"bid_price":1e3}'), _row("s2", "02", '{"bid_price":7}'),
        _row(None, "02", '{"bid_price":7}'), _row("s1", "03"), _row(None, "03"), _row("s1", "04"), _row("s1", "04", ct=2),
    ]
    got = media.bid_costs_daily(spark.createDataFrame(rows, LOG_SCHEMA)).collect()
    assert [tuple(r)[3:] for r in got] == [(4, 2, 1, 2.5, 2, 0, 1.25, None)]


def test_prices_with_many_digits_count(spark):
    # Made-up prices, of which the last has too many leading zeros to matter.
    prices = ["12345678901234567890", "0.00000000000000000025", "0" * 40 + "1.50" + "0" * 40]
    for price in prices:
        rows = [_row("s", "02", f'{{"bid_price":"{price}"}}'), _row("s", "03")]
        got = media.bid_costs_daily(spark.createDataFrame(rows, LOG_SCHEMA)).first()
        assert (got.won_bids, got.unpriced_bids, got.won_value) == (1, 0, float(price))


def test_exposures_add_up(spark):
    log = jobs.inputs.session_log(spark, data_dir("odd"))
    total = media.exposure_frequency_response(log).agg(F.sum(F.col("exposures") * F.col("device_days"))).first()[0]
    assert total == log.where("release_status = '03' AND device_num <> '000000000000000'").count()
