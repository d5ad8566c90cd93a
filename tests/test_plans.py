"""Physical plans: no Python outside the user-code hooks, one shuffle for window revenue, pruned scans."""

from __future__ import annotations

import re

from gemfeed.plans import feed, joins, revenue, user_code

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def executed_plan(df) -> str:
    """The final adaptive plan after running the query (the initial plan is left out)."""
    df._jdf.queryExecution().toRdd().count()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_window_revenue_shuffles_once_and_stays_in_the_jvm(spark, sf001):
    plan = executed_plan(revenue.pack_window_revenue(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 1
    assert "HashAggregate" in plan


def test_decode_reads_only_needed_columns(spark, sf001):
    df = revenue.pack_window_revenue(spark, sf001)
    scan = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines()
            if "FileScan parquet" in line][0]
    assert "arrived_at" in scan and "line" in scan and "producer" not in scan and "offset" not in scan


def test_decode_has_no_python(spark, sf001):
    plan = executed_plan(feed.decode_feed(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_joins_read_typed_table_with_pushed_filters(spark, sf001):
    df = joins.purchase_ad_join_all_time(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "is_purchase" in text and "PushedFilters" in text
    assert not any(node in text for node in PYTHON_NODES)
    assert "from_json" not in text


def test_user_hooks_are_the_only_python(spark, sf001):
    plan = executed_plan(user_code.user_map_filter(spark, sf001))
    assert "MapInPandas" in plan
