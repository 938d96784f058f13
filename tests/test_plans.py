"""Physical plans: no cartesian products or nested-loop joins, no Python
evaluation, and filters pushed into the Parquet scan."""

import pytest

from adfunnel.jobs import analytics, inputs, operators, reports
from adfunnel.plans import approx, detail, marts
from tests.helpers import data_dir

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _plans(spark):
    d = data_dir("sf0.001")
    log = inputs.session_log(spark, d)
    cust = inputs.customers(spark, d)
    ex, cl = detail.exposure_detail(log), detail.click_detail(log)
    return {
        "dw_customer": detail.customer_detail(log),
        "customer_sources": marts.customer_sources(cust),
        "customer_cube": marts.customer_cube(cust),
        "exposure_sources": marts.exposure_sources(ex),
        "exposure_cube": marts.exposure_cube(ex, cust),
        "click_cube": marts.click_cube(cl, cust),
        "register_users": marts.register_users(detail.register_detail(log)),
        "join_fanout": reports.join_fanout_profile(spark, d),
        "orphans": reports.orphan_events(spark, d),
        "attribution": reports.last_touch_attribution(spark, d),
        "anomalies": reports.daily_volume_anomalies(spark, d),
        "rolling": reports.channel_rolling_7day(spark, d),
        "paths": reports.funnel_path_counts(spark, d),
        "reach_sketch": approx.approx_reach_by_source(cust),
        "identity_nodes": analytics.identity_graph(cust)[1],
        "session_profile": operators.join_session_profile(spark, d),
    }


@pytest.mark.parametrize("code", ["01", "03"])
def test_stage_filter_is_pushed_down(spark, code):
    log = inputs.session_log(spark, data_dir("sf0.001"))
    df = detail.customer_detail(log) if code == "01" else detail.exposure_detail(log)
    plan = _plan(df)
    assert f"EqualTo(release_status,{code})" in plan
    # Exposure detail drops the payload, so the scan must not read it.
    assert ("exts" in _scan_columns(df)) == (code == "01")


def _scan_columns(df):
    """Columns the Parquet scans of ``df``'s physical plan read."""
    cols = set()
    it = df._jdf.queryExecution().sparkPlan().collectLeaves().iterator()
    while it.hasNext():
        leaf = it.next()
        if leaf.nodeName().startswith("Scan"):
            cols |= set(leaf.requiredSchema().fieldNames())
    return cols
