"""Audience jobs against DuckDB reference SQL; estimates within their error."""

import pytest

from adfunnel.jobs import audience as jobs
from adfunnel.jobs import inputs
from adfunnel.plans import audience
from tests.helpers import assert_same_rows, data_dir, duck

CASES = [(jobs.customer_cube_subtotals, jobs.CUBE_SUBTOTALS_SQL), (jobs.retargeting_audience, jobs.RETARGETING_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, scale):
    d = data_dir(scale)
    assert_same_rows(job(spark, d), duck(d).sql(sql).df())


@pytest.mark.parametrize("scale", ["sf0.1", "odd"])
def test_returning_people_are_within_five_percent(spark, scale):
    d = data_dir(scale)
    exact = {r[:3]: r[3:] for r in duck(d).sql(jobs.AUDIENCE_RETURN_EXACT_SQL).fetchall()}
    found = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.audience_return(spark, d).collect()}
    assert found.keys() == exact.keys()
    for key, (first, second, both, either) in exact.items():
        got = found[key]
        assert abs(got[2] - both) <= 0.05 * either, key
        assert all(abs(g - e) <= 0.05 * e for g, e in zip((got[0], got[1], got[3]), (first, second, either))), key


def test_summaries_of_days_do_not_depend_on_other_days(spark):
    customers = inputs.customer_history(spark, data_dir("odd"))
    day = customers.where("bdp_day = '20260203'")
    alone, among = audience.day_summaries(day), audience.day_summaries(customers).where("bdp_day = '20260203'")
    assert sorted(map(str, alone.collect())) == sorted(map(str, among.collect()))


def test_subtotals_count_people_once_at_every_level(spark):
    # Made-up people: one with two combinations of values, one with repeated rows, and rows without an id.
    rows = [("ann", "s1", "c1"), ("ann", "s1", "c2"), ("bob", "s1", "c1"), ("bob", "s1", "c1"), (None, "s1", None), (None, None, "c1")]
    customers = spark.createDataFrame([(*r, "1", 30, 1, "d1") for r in rows], "idcard string, sources string, channels string, device_type string, age int, gender int, bdp_day string")
    totals = audience.customer_cube_subtotals(customers)
    found = {(r.level, r.sources, r.channels): (r.user_count, r.total_count) for r in totals.collect()}
    assert found["", None, None] == (2, 6)
    assert (found["sources", "s1", None], found["sources", None, None]) == ((2, 5), (0, 1))
    assert (found["channels", None, "c1"], found["channels", None, "c2"], found["channels", None, None]) == ((2, 4), (1, 1), (0, 1))
    # Expand would repeat every person's rows once per level before they are moved.
    assert "Expand" not in totals._jdf.queryExecution().executedPlan().toString()
