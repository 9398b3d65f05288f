"""Rounding agrees with Python's, and the plans have the shape the design relies on."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from leadtime.functions.rounding import r2, r4
from leadtime.functions.text import shortest_decimal
from leadtime.plans import demand as demand_jobs
from leadtime.plans import orders as order_jobs


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 360000 * 10**6).map(lambda us: us / 1e6 / 3600),
                          st.floats(-1e6, 1e6, allow_nan=False)), min_size=50, max_size=400))
def test_round_matches_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select("x", r2("x").alias("a"), r4("x").alias("b"), shortest_decimal(r2("x")).alias("t")).collect()
    for row in got:
        assert row.a == round(row.x, 2)
        assert row.b == round(row.x, 4)
        assert float(row.t) == round(row.x, 2) and row.t == repr(round(row.x, 2))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_per_order_analytics_add_no_exchange_after_intake(spark, small_dir):
    base = _plan(order_jobs.order_intake(spark, small_dir))
    for job in (order_jobs.enrich_orders, order_jobs.stage_durations, order_jobs.sla_breach,
                order_jobs.bottleneck_shares, order_jobs.order_detail, order_jobs.timestamp_report):
        plan = _plan(job(spark, small_dir))
        assert plan.count("Exchange") == base.count("Exchange"), job.__name__
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_summary_scans_once_and_prunes_columns(spark, small_dir):
    plan = _plan(order_jobs.order_summary(spark, small_dir))
    assert plan.count("FileScan") == 1 or plan.count("Scan parquet") == 1
    assert "ReadSchema" in plan


def test_filters_reach_the_scan(spark, small_dir):
    df = order_jobs.requests(spark, small_dir).where("order_id = 7").select("order_id", "order_number")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(order_id), EqualTo(order_id,7)]" in plan
    assert "ReadSchema: struct<order_id:bigint,order_number:string>" in plan


def test_features_split_hot_products_and_reports_read_the_kept_table(spark, small_dir):
    from leadtime.operators import features

    build = _plan(features.with_features(demand_jobs.demand(spark, small_dir)))
    assert "hashpartitioning(product_id" in build and "_chunk" in build
    read = _plan(demand_jobs.lag_features(spark, small_dir))
    assert "Exchange" not in read
    assert "ReadSchema: struct<product_id:string,record_id:bigint,lag_1:double,lag_7:double,lag_30:double>" in read


def test_quantiles_are_within_the_rank_tolerance(spark, medium_dir):
    from leadtime.plans import orders as jobs

    got = {r.stage: r for r in jobs.stage_duration_quantiles(spark, medium_dir).collect()}
    stored = jobs.stored_orders(spark, medium_dir)
    columns = {"procurement": "procurement_time", "processing": "processing_time",
               "dispatch": "dispatch_time_duration", "delivery": "delivery_time_duration", "total": "total_time"}
    for stage, col in columns.items():
        values = sorted(r[0] for r in stored.select(col).where(f"{col} IS NOT NULL").collect())
        row = got[stage]
        assert row["count"] == len(values)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = values.index(v) + 1
            hi = len(values) - values[::-1].index(v)
            target = q * len(values)
            assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1, (stage, q)
