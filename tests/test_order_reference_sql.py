"""Order jobs against their reference SQL in DuckDB, on regular and odd tables."""

from __future__ import annotations

import pytest

from leadtime.plans import order_sql
from leadtime.plans import orders as jobs
from tests.oracle import assert_same, duck

ORDERED = {"bottleneck_distribution", "top_delayed_orders", "top_bottleneck_orders", "top_breached_orders",
           "recent_breaches", "severest_bottlenecks", "filter_orders", "daily_order_trend", "priority_breakdown"}


@pytest.mark.parametrize("name", sorted(order_sql.REFERENCE_SQL))
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, name, which):
    source = request.getfixturevalue(which)
    got = getattr(jobs, name)(spark, source)
    n = assert_same(got, duck(source), order_sql.REFERENCE_SQL[name], ordered=name in ORDERED)
    assert n >= 0


def test_summary_scalars_match(spark, medium_dir):
    got = jobs.order_summary(spark, medium_dir).drop("bottleneck_counts")
    assert_same(got, duck(medium_dir), order_sql.ORDER_SUMMARY_SCALARS)
