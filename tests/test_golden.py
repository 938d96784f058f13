"""A sixteen-row log with hand-checked marts (made-up sessions and ids)."""

import pytest

from adfunnel.model import LOG_SCHEMA
from adfunnel.plans import detail, marts

P1 = '{"idcard":"990001199401010011","area_code":"990001","aid":"a1"}'
P2 = '{"idcard":"99000219930101002X","area_code":"990002","aid":"a2"}'
P3 = '{"idcard":"990001900101003","area_code":"990001","aid":"a1"}'
R = '{"user_register":"u1"}'
D, D0 = "20190909", "20190908"

ROWS = [
    ("s1", "01", "1", "A", "x", P1, D), ("s2", "01", "1", "A", "x", P1, D), ("s3", "01", "1", "A", "x", P2, D),
    ("s3", "01", "1", "A", "x", P2, D0), ("s4", "01", "2", "B", "y", P3, D), ("s5", "01", "2", "B", "y", "not json", D),
    ("s1", "03", "1", "A", "x", "{}", D), ("s3", "03", "2", "B", "y", "{}", D), ("s3", "03", "2", "B", "y", "{}", D),
    ("s9", "03", "1", None, "x", "{}", D), ("s1", "04", "1", "A", "x", "{}", D), ("s3", "04", "2", "B", "y", "{}", D),
    (None, "04", "1", "A", "x", None, D), ("s1", "06", "1", "A", "x", R, D), ("s1", "06", "1", "A", "x", R, D),
    ("s1", "02", "1", "A", "x", "{}", D),
]


@pytest.fixture(scope="module")
def log(spark):
    data = [(s, st, f"d{n}", dt, src, ch, e, n, day) for n, (s, st, dt, src, ch, e, day) in enumerate(ROWS, 1)]
    return spark.createDataFrame(data, LOG_SCHEMA)


def _rows(df):
    return sorted((tuple(r) for r in df.drop("bdp_day").collect()), key=str)


def test_golden_marts(log):
    cust_all = detail.customer_detail(log, None, 2019)
    cust_day = detail.customer_detail(log, [D], 2019)
    assert _rows(marts.customer_sources(cust_day)) == sorted([("A", "x", "1", 2, 3), ("B", "y", "2", 1, 2)], key=str)
    assert _rows(marts.customer_cube(cust_day)) == sorted([
        ("A", "x", "1", "2", 1, "990001", 2, 2), ("A", "x", "1", "3", 0, "990002", 1, 1),
        ("B", "y", "2", "", None, "990001", 1, 1), ("B", "y", "2", "", None, None, 1, 1)], key=str)
    assert _rows(marts.exposure_sources(detail.exposure_detail(log, [D]))) == sorted([
        ("A", "x", "1", 1, 0.25), ("B", "y", "2", 2, 0.5), (None, "x", "1", 1, 0.25)], key=str)
    cube = marts.exposure_cube(detail.exposure_detail(log, [D]), cust_all)
    assert _rows(cube) == sorted([("A", "x", "1", "2", 1, "990001", 1, 0.25),
                                  ("B", "y", "2", "3", 0, "990002", 4, 1.0)], key=str)
    assert _rows(marts.register_users(detail.register_detail(log, [D]))) == [("1", "A", "x", 2)]
    assert _rows(marts.click_cube(detail.click_detail(log, [D]), cust_all)) == sorted([
        ("A", "x", "2", "a1", 1), ("B", "y", "3", "a2", 2)], key=str)


def test_golden_cube_with_split_sessions(log):
    from adfunnel.operators.profile_join import profile_pair_counts

    cust = marts.with_age_range(detail.customer_detail(log, None, 2019))
    ex = detail.exposure_detail(log, [D])
    dims = ["sources", "channels", "device_type", "bdp_day"]
    plain = profile_pair_counts(ex.select("release_session", *dims), cust.select("release_session", "age_range"),
                                dims, ["age_range"], "n")
    salted = profile_pair_counts(ex.select("release_session", *dims), cust.select("release_session", "age_range"),
                                 dims, ["age_range"], "n", part_rows=1)
    assert sorted(map(str, plain.collect())) == sorted(map(str, salted.collect()))
