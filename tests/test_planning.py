"""Demand profiles, stock cover, forecast errors, reloads and overdue stages on small worked cases."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from leadtime.operators import features, lifecycle, outlook
from leadtime.plans import demand as demand_jobs
from leadtime.plans import orders as order_jobs
from leadtime.sources.schemas import DEMAND_RECORDS, DEMAND_RELOADS, INPUTS

START = dt.datetime(2026, 1, 5, 9, 30)


def day(n: int) -> dt.datetime:
    return START + dt.timedelta(days=n)


def records(spark, rows):
    """Demand records made up for the test: (id, product, day, sold, stock)."""
    return spark.createDataFrame(
        [(i, p, "Lamp", "home", day(n), float(sold), 1.0, stock, day(n)) for i, p, n, sold, stock in rows], DEMAND_RECORDS
    )


def test_profile_of_growing_constant_and_short_histories(spark):
    rows = [(n, "grows", n, n // 7, None) for n in range(70)]
    rows += [(100 + n, "steady", n, 3, None) for n in range(0, 56)]
    rows += [(200, "short", 0, 4, None), (201, "short", 0, 2, None), (202, "short", 3, 0, None)]
    got = {r.product_id: r for r in outlook.demand_profile(records(spark, rows)).collect()}
    assert got["grows"].weekly_trend == 7.0
    assert (got["steady"].weekly_trend, got["steady"].mean_weekly_demand, got["steady"].zero_day_share) == (0.0, 21.0, 0.0)
    short = got["short"]
    assert (short.records, short.weekly_trend, short.mean_weekly_demand, short.zero_day_share) == (3, None, 10.5, 0.75)


def test_stock_runs_out_on_the_first_day_above_it(spark):
    stock = records(spark, [(1, "a", 0, 1, 9.0), (2, "a", 1, 1, 3.3), (3, "a", 2, 1, None), (4, "b", 0, 1, None), (5, "c", 0, 1, 3.4)])
    forecast = spark.createDataFrame(
        [(p, day(3 + n), 1.1) for p in "abc" for n in range(4)], "product_id string, forecast_date timestamp_ntz, predicted_demand double"
    )
    got = {r.product_id: tuple(r)[1:] for r in outlook.stock_cover(forecast.where("product_id != 'c'"), stock).collect()}
    assert got == {"a": (3.3, day(1), 4.4, 3, day(6)), "b": (None, None, 4.4, None, None)}
    enough = outlook.stock_cover(forecast.where("product_id = 'c'").limit(3), stock).first()
    assert (enough.days_covered, enough.runout_date) == (3, None)


def test_stock_cover_of_a_forecast_without_bounds(spark):
    # Made-up predictions of a model that grows from day to day.
    forecast = spark.createDataFrame([("a", day(1), 2.5), ("a", day(2), 8.4e16)], "product_id string, forecast_date timestamp_ntz, predicted_demand double")
    got = outlook.stock_cover(forecast, records(spark, [(1, "a", 0, 1, 9.0)])).first()
    assert (got.predicted_total, got.days_covered, got.runout_date) == (8.4e16, 1, day(2))


def test_errors_by_week_ahead(spark):
    schema = "product_id string, forecast_date timestamp_ntz, predicted_demand double, confidence_lower double, confidence_upper double"
    model = spark.createDataFrame([("a", day(n), 10.0, 8.0, 12.0) for n in range(14)], schema)
    standin = model.withColumn("predicted_demand", F.lit(9.0)).withColumn("confidence_upper", F.lit(9.0))
    seen = records(spark, [(1, "a", 0, 12, None), (2, "a", 0, 7, None), (3, "a", 7, 9, None), (4, "a", 14, 9, None), (5, "b", 0, 9, None)])
    got = {r.week_ahead: tuple(r)[2:] for r in outlook.forecast_errors(model, standin, seen).collect()}
    assert got == {1: (2, 2.5, 0.5, 0.5, 2.5, -0.5, 0.0), 2: (1, 1.0, 1.0, 1.0, 0.0, 0.0, 1.0)}


def test_reload_replaces_whole_products_by_their_highest_delivery(spark):
    stored = records(spark, [(1, "a", 0, 1, None), (2, "a", 1, 1, None), (3, "b", 0, 1, None), (4, "a ", 0, 1, None)])
    rows = [(11, 1, "a", 5.0), (12, 2, "a", 6.0), (12, 2, "a", 6.0), (13, 3, "b", -1.0), (14, 1, "new", 2.0)]
    reloads = spark.createDataFrame(
        [(i, delivery, day(9), p, "Lamp", "home", day(0), sold, 1.0, None) for i, delivery, p, sold in rows], DEMAND_RELOADS
    )
    current, rejected = features.reloaded_demand(stored, reloads)
    assert sorted((r.record_id, r.product_id) for r in current.collect()) == [(3, "b"), (4, "a "), (12, "a"), (14, "new")]
    assert [r.record_id for r in rejected.collect()] == [13]
    again, _ = features.reloaded_demand(current, reloads)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, current.collect()))


def test_overdue_stage_starts_at_the_last_milestone(spark):
    orders = spark.createDataFrame(
        [
            (1, "pending", day(0), None, None, None, None, True),
            (2, "processing", day(0), None, day(1), None, None, True),
            (3, "processing", day(0), day(1), None, None, day(2), True),
            (4, "completed", day(0), None, None, None, None, True),
            (5, "pending", day(2), day(1), None, None, None, False),
            (6, "pending", None, None, None, None, None, True),
            (7, "pending", None, None, None, day(1), None, True),
        ],
        "order_id long, status string, order_placed_at timestamp_ntz, order_confirmed_at timestamp_ntz,"
        " processing_completed_at timestamp_ntz, shipped_at timestamp_ntz, delivered_at timestamp_ntz, sequence_valid boolean",
    ).withColumns({c: F.lit(None).cast("string") for c in ("order_number", "customer_name", "priority")})
    late = lifecycle.overdue_stages(orders, F.lit(day(2)).cast("timestamp_ntz")).collect()
    # Order 7 has waited for exactly its 24 hours.
    assert sorted((r.order_id, r.open_stage, r.waiting_hours, r.margin) for r in late) == [
        (1, "procurement", 48.0, 44.0), (2, "dispatch", 24.0, 21.0)]


def test_more_policies_than_any_configuration_holds(spark, small_dir, scratch):
    spark.read.schema(INPUTS["order_requests"]).parquet(f"{small_dir}/order_requests.parquet").limit(40).write.parquet(
        f"{scratch}/order_requests.parquet"
    )
    spark.range(12000).select(
        F.format_string("p%05d", "id").alias("policy"), F.lit("delivery").alias("stage"), F.col("id").cast("double").alias("threshold_hours")
    ).write.parquet(f"{scratch}/sla_policies.parquet")
    compared = order_jobs.policy_comparison(spark, scratch)
    orders = order_jobs.order_intake(spark, scratch).count()
    totals = compared.agg(F.count("*"), F.min("orders"), F.max("orders"), F.sum("breaches")).first()
    assert tuple(totals)[:3] == (12000, orders, orders)
    assert order_jobs.sla_rescore(spark, scratch).where("sla_breach").count() == totals[3]


def test_breach_report_agrees_with_the_orders(spark, small_dir):
    report = order_jobs.sla_breach_report(spark, small_dir, limit=5).first()
    orders = order_jobs.order_intake(spark, small_dir).collect()
    late = [r for r in orders if r.sla_breach]
    assert (report.total_orders, report.total_breaches) == (len(orders), len(late))
    assert sum(report.breached_stages.values()) == len(late)
    longest = sorted(late, key=lambda r: (r.total_time is None, -(r.total_time or 0), r.order_id))[:5]
    assert [r.order_id for r in report.breached_orders] == [r.order_id for r in longest]


def test_requested_horizons_replace_stored_predictions(spark, medium_dir):
    stored = demand_jobs.prediction_store_update(spark, medium_dir)
    asked = {r.product_id: r.horizon_days for r in
             demand_jobs.checked_forecast_requests(spark, medium_dir).where("status = 'forecast'").collect()}
    rows = {r.product_id: (r.n, r.h) for r in
            stored.groupBy("product_id").agg(F.count("*").alias("n"), F.max("horizon_days").alias("h")).collect()}
    assert asked.keys() <= rows.keys()
    assert all(rows[p] == (asked.get(p, 30),) * 2 for p in rows)
