"""Profile merge, identity graph, clustering and propensity models."""

import pyspark.sql.functions as F

from adfunnel.jobs import analytics, inputs
from adfunnel.plans import models, profiles
from tests.helpers import assert_same_rows, data_dir, duck


def test_profile_merge_matches_reference(spark):
    d = data_dir("odd")
    assert_same_rows(analytics.customer_profile_merge(spark, d), duck(d).sql(analytics.PROFILE_SQL).df())


def test_profile_merge_is_order_free_and_idempotent(spark, tmp_path):
    d = data_dir("odd")
    cust = inputs.customers(spark, d)
    days = sorted(r[0] for r in cust.select("bdp_day").distinct().collect())
    store = str(tmp_path / "store")
    # Later days first, in two groups, then one day merged again.
    profiles.merge_customer_days(spark, cust.where(F.col("bdp_day") >= days[30]), store)
    profiles.merge_customer_days(spark, cust.where(F.col("bdp_day") < days[30]), store)
    profiles.merge_customer_days(spark, cust.where(F.col("bdp_day") == days[3]), store)
    assert_same_rows(profiles.read_profiles(spark, store), duck(d).sql(analytics.PROFILE_SQL).df())


def _union_find_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, v in edges:
        ru, rv = find(u), find(v)
        if ru != rv:
            parent[max(ru, rv)] = min(ru, rv)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(members) for members in groups.values() for n in members}


def test_components_match_union_find(spark):
    d = data_dir("sf0.01")
    nodes, edges = analytics.identity_graph(inputs.customers(spark, d))
    want = _union_find_components([r[0] for r in nodes.collect()], [tuple(r) for r in edges.collect()])
    got = {r.node: r.component for r in analytics.device_person_components(spark, d).collect()}
    assert got == want


def test_components_on_a_chain(spark):
    from adfunnel.operators.components import connected_components

    # A long path plus an isolated node: a worst case for label propagation.
    n = 40
    names = [f"n{i:03d}" for i in range(n)]
    nodes = spark.createDataFrame([(x,) for x in names + ["zz"]], "node string")
    edges = spark.createDataFrame([(names[i + 1], names[i]) for i in range(n - 1)], "u string, v string")
    got = {r.node: r.component for r in connected_components(nodes, edges).collect()}
    assert got == {**{x: "n000" for x in names}, "zz": "zz"}


def test_geo_clusters_cover_all_points(spark):
    d = data_dir("sf0.01")
    got = analytics.geo_clusters(spark, d).collect()
    assert len(got) == 8
    pts = inputs.customers(spark, d).where(
        F.col("longitude").try_cast("double").isNotNull() & F.col("latitude").try_cast("double").isNotNull()
    ).count()
    assert sum(r.size for r in got) == pts


def test_click_model_held_out_quality(spark):
    d = data_dir("sf0.1")
    scored = analytics.click_propensity_model(spark, d)
    labels = models.click_features(inputs.session_log(spark, d)).select("release_session", "label")
    pairs = [(r.p_click, int(r.label)) for r in scored.join(labels, "release_session").collect()]
    assert len(pairs) >= 2000
    assert all(0.0 <= p <= 1.0 for p, _ in pairs)
    import numpy as np

    p = np.array([a for a, _ in pairs])
    y = np.array([b for _, b in pairs])
    order = np.argsort(p)
    ranks = np.empty(len(p))
    ranks[order] = np.arange(1, len(p) + 1)
    auc = (ranks[y == 1].sum() - y.sum() * (y.sum() + 1) / 2) / (y.sum() * (len(y) - y.sum()))
    assert auc >= 0.65, auc
    assert abs(p.mean() - y.mean()) <= 0.25 * y.mean(), (p.mean(), y.mean())


def test_registration_model_scores_later_sessions(spark):
    d = data_dir("sf0.01")
    got = analytics.registration_propensity_model(spark, d)
    feats = models.register_features(inputs.session_log(spark, d), inputs.customers(spark, d))
    later = feats.where(F.col("session_day") > analytics.TRAIN_UNTIL_DAY).count()
    rows = got.collect()
    assert len(rows) == later
    assert all(0.0 <= r.p_register <= 1.0 for r in rows)
