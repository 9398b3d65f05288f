"""Cases worked out by hand: white space in emails, session time zones, empty reports, pinned windows, partial registries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from leadtime.functions.text import email_ok, seconds_text, timestamp_text
from leadtime.operators import reports
from leadtime.plans import demand as demand_jobs
from leadtime.plans import orders as order_jobs


def test_emails_hold_no_white_space(spark):
    # Addresses made up for this test.
    texts = ["a@b.example", "a@b.example\n", "a\u2003b@c.example", "a@b", "a@b.", "@b.example"]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").where(email_ok("t")).collect()
    assert [r["i"] for r in found] == [0]


def test_time_text_does_not_shift(spark):
    times = spark.createDataFrame([(dt.datetime(2026, 3, 8, 2, 30),), (dt.datetime(2026, 3, 8, 2, 30, 1, 120000),)], "t timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        got = times.select(timestamp_text("t"), seconds_text("t")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert sorted(map(tuple, got)) == [("2026-03-08 02:30:00", "2026-03-08 02:30:00"), ("2026-03-08 02:30:01.120000", "2026-03-08 02:30:01")]


def test_no_order_has_a_bottleneck(spark, small_dir):
    orders = order_jobs.stored_orders(spark, small_dir).withColumn("bottleneck_stage", F.lit(None).cast("string"))
    assert reports.bottleneck_distribution(orders).collect() == []


def test_daily_trend_counts_from_a_pinned_time(spark, small_dir):
    placed = [r[0] for r in order_jobs.stored_orders(spark, small_dir).select("order_placed_at").collect() if r[0]]
    as_of = max(placed)
    got = order_jobs.daily_order_trend(spark, small_dir, as_of=as_of).collect()
    assert sum(r["orders"] for r in got) == sum(t >= as_of - dt.timedelta(days=30) for t in placed) > 0


def test_catalog_is_complete_after_a_forecast_request(spark, small_dir):
    demand_jobs.forecast_run(spark, small_dir).collect()
    enough = {r["product_id"] for r in demand_jobs.demand(spark, small_dir).groupBy("product_id").count().where("count > 30").collect()}
    catalog = demand_jobs.model_catalog(spark, small_dir).collect()
    assert {r["product_id"] for r in catalog if r["status"] == "trained"} == enough
