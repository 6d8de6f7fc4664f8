"""Physical plans: filters and columns reach the Parquet scan, no Cartesian products or nested-loop joins,
no unpartitioned window over raw rows, and no Python in native jobs."""

from __future__ import annotations

import re

import pytest

from eventlens.plans import clicks, joins, lateness, running, windowed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_view_query_pushes_filters_and_prunes_columns(spark, small_root):
    plan = _plan(clicks.click_view_queries(spark, small_root))
    pushed = plan[plan.index("PushedFilters: ["):].split("]", 1)[0]
    assert "EqualTo(url,/index)" in pushed and "EqualTo(user_name,relay_probe_07)" in pushed
    assert "ReadSchema: struct<seq:bigint,user_name:string,url:string,ts:bigint>" in plan


@pytest.mark.parametrize("job", [joins.interval_join_clicks_orders, joins.window_join_clicks_orders,
                                 joins.click_to_order_conversion])
def test_time_joins_are_equi_joins(spark, small_root, job):
    plan = _plan(job(spark, small_root))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("job", [windowed.url_view_count, windowed.top_urls_per_window, running.running_clicks_per_user,
                                 lateness.watermark_audit, running.most_active_user])
def test_native_jobs_run_no_python(spark, small_root, job):
    plan = _plan(job(spark, small_root))
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "MapInPandas" not in plan


def test_global_watermark_window_only_over_bucket_totals(spark, small_root):
    windows = [line for line in _plan(lateness.watermark_audit(spark, small_root)).splitlines() if " Window [" in line]
    # A window over everything runs in one task, so it may only see the total of each bucket (_t_), not the rows.
    alone = [line for line in windows if re.search(r"windowspecdefinition\(_bucket#\d+L? ASC", line)]
    assert len(windows) > len(alone) > 0 and all("(_t_" in line for line in alone)


def test_top_n_uses_a_group_limit(spark, small_root):
    assert "WindowGroupLimit" in _plan(windowed.top_urls_per_window(spark, small_root))
