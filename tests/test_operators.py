"""Bucketed as-of lookup and gap sessionization agree with brute force, also
when buckets are tiny so almost every answer crosses buckets."""

import random


from adfunnel.jobs.streams import STREAM_DEVICE_VISITS_SQL
from adfunnel.jobs import inputs
from adfunnel.operators.asof import asof_latest
from adfunnel.operators.sessionize import visit_starts
from adfunnel.plans.reports import device_visits
from tests.helpers import assert_same_rows, data_dir, duck


def _made_up_rows(n, keys, seed):
    # Made-up keys and times, with one hot key and repeated times.
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        k = "hot" if rnd.random() < 0.4 else rnd.choice(keys)
        out.append((k, rnd.randrange(0, 200)))
    return out


def test_asof_matches_brute_force(spark):
    refs = {}
    for k, t in _made_up_rows(300, ["a", "b", "c", None], 1):
        refs.setdefault((k, t), f"{k}{t}")
    probes = _made_up_rows(200, ["a", "b", "d", None], 2)
    ref_df = spark.createDataFrame([(k, t, v) for (k, t), v in refs.items()], "k string, t long, v string")
    probe_df = spark.createDataFrame(probes, "k string, t long")
    for bucket in (1, 7, 1000):
        got = sorted(
            ((r.k, r.t, None if r.match is None else r.match.t) for r in
             asof_latest(probe_df, ref_df, "k", "t", ["v"], bucket).collect()), key=str)
        want = []
        for k, t in probes:
            cands = [rt for (rk, rt) in refs if rk == k and k is not None and rt <= t]
            want.append((k, t, max(cands) if cands else None))
        assert got == sorted(want, key=str), bucket


def test_sessionize_matches_brute_force(spark):
    rows = _made_up_rows(400, ["a", "b", None], 3)
    df = spark.createDataFrame(rows, "k string, t long")
    for bucket in (1, 5, 10_000):
        got = sorted(((r.k, r.t, r.visit_start) for r in visit_starts(df, "k", "t", 6, bucket).collect()), key=str)
        want = []
        for k in {k for k, _ in rows}:
            ts = sorted(t for kk, t in rows if kk == k)
            start = None
            prev = None
            for t in ts:
                if prev is None or t - prev > 6:
                    start = t
                prev = t
                want.append((k, t, start if k is not None else None))
        assert got == sorted(want, key=str), bucket


def test_device_visits_match_reference(spark):
    for scale in ("sf0.01", "odd"):
        d = data_dir(scale)
        assert_same_rows(device_visits(inputs.session_log(spark, d)), duck(d).sql(STREAM_DEVICE_VISITS_SQL).df())


def test_split_sessions_give_the_same_pairs(spark):
    from adfunnel.operators.profile_join import profile_pair_counts
    from adfunnel.plans import detail, marts

    d = data_dir("sf0.01")
    ex = detail.exposure_detail(inputs.session_log(spark, d)).select("release_session", "sources", "bdp_day")
    prof = marts.with_age_range(inputs.customers(spark, d)).select("release_session", "age_range", "area_code")
    args = (ex, prof, ["sources", "bdp_day"], ["age_range", "area_code"], "n")
    plain = profile_pair_counts(*args, part_rows=10**12)
    salted = profile_pair_counts(*args, part_rows=5)
    assert plain.exceptAll(salted).count() == 0 and salted.exceptAll(plain).count() == 0


def test_splitting_a_session_repeats_few_rows(spark):
    from pyspark.sql import functions as F

    from adfunnel.operators.profile_join import PART_ROWS, pair_up, profile_pair_counts, split_sessions

    # Made-up sessions: few events with many customer groups, the reverse, and a plain one.
    sizes = {"wide": (2, 5000), "tall": (3000, 3), "both": (700, 900), "plain": (2, 2)}
    made = [spark.createDataFrame([(s, i) for s, n in sizes.items() for i in range(n[k])], f"release_session string, {d} int") for k, d in enumerate("ab")]
    e, c = (df.groupBy(*df.columns).agg(F.count("*").alias(n)) for df, n in zip(made, ("_e", "_c")))
    for part_rows in (1, 100, PART_ROWS):
        for r in split_sessions(e, c, part_rows).collect():
            few, many = sorted(sizes[r.release_session])
            assert r._parts <= many and r._parts <= few * many / part_rows + 1
            assert r._spread_events == (sizes[r.release_session][0] == many)
        assert pair_up(e, c, ["a"], ["b"], part_rows).count() == sum(a * b for a, b in sizes.values())
    pairs = profile_pair_counts(*made, ["a"], ["b"], "n", part_rows=100)
    assert pairs.agg(F.sum("n")).first()[0] == sum(a * b for a, b in sizes.values())


def test_cubes_make_the_pairs_of_large_sessions_where_they_are_counted(spark):
    from pyspark.sql import functions as F

    from adfunnel.operators.profile_join import profile_cube_counts, profile_pair_counts

    # Made-up sessions: two large ones with common values, a plain one, and one without an id.
    sizes = {"one": (300, 40), "two": (50, 60), "plain": (2, 2), None: (5, 5)}
    events, customers = (
        spark.createDataFrame([(s, i or None, "d1") for s, n in sizes.items() for i in range(n[k])], f"release_session string, {d} int, {day} string")
        for k, (d, day) in enumerate((("a", "bdp_day"), ("b", "unused")))
    )
    args = (events.unionAll(events), customers, ["a", "bdp_day"], ["b"], "n")
    cube, pairs = profile_cube_counts(*args, part_rows=100), profile_pair_counts(*args)
    assert cube.exceptAll(pairs).count() == 0 and pairs.exceptAll(cube).count() == 0
    assert cube.agg(F.sum("n")).first()[0] == 2 * (300 * 40 + 50 * 60 + 2 * 2)
    plan = cube._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.split("BroadcastHashJoin")[0]


def test_pairs_of_the_largest_session_are_not_grouped(spark):
    from pyspark.sql import functions as F

    from adfunnel.operators.profile_join import profile_cube_counts, profile_pair_counts

    # Made-up sessions: "one" is the largest, "two" shares its values and has more, "plain" has some of both.
    columns = "release_session string, {} int, {} int, bdp_day string"
    events = [(s, i % 7 or None, i, f"d{i % 2}") for s, n in (("one", 90), ("two", 50), ("plain", 3)) for i in range(n)]
    customers = [(s, i % 5 or None, i % 3 or None, "") for s, n in (("one", 12), ("two", 60), ("plain", 4)) for i in range(n)]
    customers += [("two", 9, None, ""), ("plain", None, 9, ""), ("plain", 1, 1, "")]
    args = (
        spark.createDataFrame(events, columns.format("a", "b")), spark.createDataFrame(customers, columns.format("p", "q")).drop("bdp_day"),
        ["a", "b", "bdp_day"], ["p", "q"], "n",
    )
    pairs = profile_pair_counts(*args)
    for part_rows in (1, 100, 700, 10_000):
        cube = profile_cube_counts(*args, part_rows=part_rows)
        assert cube.exceptAll(pairs).count() == 0 and pairs.exceptAll(cube).count() == 0
    last = cube._jdf.queryExecution().executedPlan().toString().split("Generate inline")[0]
    assert "Aggregate" not in last and "Exchange hashpartitioning" not in last
