"""Per-order analytics on small hand-built orders: durations, SLA, bottleneck, validity."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from leadtime.functions.lifecycle import DOCUMENTED_THRESHOLDS, MILESTONES
from leadtime.operators import lifecycle, quality, reports
from leadtime.sources.schemas import ORDER_REQUESTS

T0 = dt.datetime(2026, 5, 1, 10, 0)


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def orders_from(spark, rows: list[dict]):
    """Order requests with the given milestones; other fields get valid defaults."""
    full = []
    for i, r in enumerate(rows, start=1):
        base = {f.name: None for f in ORDER_REQUESTS.fields}
        base |= {
            "request_id": i,
            "received_at": T0,
            "order_id": i,
            "order_number": f"ORD-{i}",
            "customer_name": "Acme",
            "product_name": "Widget",
            "quantity": 1,
            "priority": "normal",
            "status": "pending",
        }
        base |= r
        full.append(tuple(base[f.name] for f in ORDER_REQUESTS.fields))
    return spark.createDataFrame(full, ORDER_REQUESTS)


def gaps(*hours):
    """Milestones from consecutive stage lengths in hours (None leaves a milestone out)."""
    out = {"order_placed_at": T0}
    t = 0.0
    for name, h in zip(MILESTONES[1:], hours):
        if h is None:
            out[name] = None
        else:
            t += h
            out[name] = at(t)
    return out


CANONICAL = {
    "order_placed_at": dt.datetime(2026, 5, 1, 10, 0),
    "order_confirmed_at": dt.datetime(2026, 5, 2, 8, 0),
    "processing_completed_at": dt.datetime(2026, 5, 5, 10, 0),
    "shipped_at": dt.datetime(2026, 5, 5, 18, 0),
    "delivered_at": dt.datetime(2026, 5, 7, 14, 0),
}


def first(df, *cols):
    return [tuple(r) for r in df.select(*cols).collect()]


def test_canonical_durations_and_verdicts(spark):
    df = lifecycle.enrich(orders_from(spark, [CANONICAL]))
    row = df.collect()[0]
    assert (row.procurement_time, row.processing_time, row.dispatch_time_duration, row.delivery_time_duration) == (
        22.0, 74.0, 8.0, 44.0)
    assert row.total_time == 148.0
    assert row.breached_stage == "procurement" and row.sla_breach
    assert row.bottleneck_stage == "processing"
    documented = lifecycle.enrich(orders_from(spark, [CANONICAL]), DOCUMENTED_THRESHOLDS).collect()[0]
    assert documented.breached_stage == "processing"


def test_partial_hours_reversed_and_missing(spark):
    rows = [
        {"order_placed_at": T0, "order_confirmed_at": at(4.5)},
        {"order_placed_at": at(4.5), "order_confirmed_at": T0},
        {"order_placed_at": None, "order_confirmed_at": at(4.5)},
    ]
    got = first(lifecycle.with_durations(orders_from(spark, rows)).orderBy("order_id"), "procurement_time")
    assert got == [(4.5,), (None,), (None,)]


def test_total_comes_from_endpoints(spark):
    df = lifecycle.with_durations(orders_from(spark, [gaps(22, 70, 10, 45), {"order_placed_at": T0, "delivered_at": at(147)}]))
    assert [r.total_time for r in df.orderBy("order_id").collect()] == [147.0, 147.0]


@pytest.mark.parametrize(
    "hours,thresholds,expected",
    [
        ((5, 1, 1, 1), None, "procurement"),
        ((3, 1, 1, 1), None, None),
        ((20, 60, 10, 40), DOCUMENTED_THRESHOLDS, None),
        ((30, 60, 10, 40), DOCUMENTED_THRESHOLDS, "procurement"),
        ((20, 80, 10, 40), DOCUMENTED_THRESHOLDS, "processing"),
        ((20, 60, 15, 40), DOCUMENTED_THRESHOLDS, "dispatch"),
        ((20, 60, 10, 50), DOCUMENTED_THRESHOLDS, "delivery"),
        ((5, 100, 1, 1), None, "procurement"),
        ((99, 99, 99, 5), {"delivery": 10.0}, None),
    ],
)
def test_first_breach_not_worst(spark, hours, thresholds, expected):
    row = lifecycle.enrich(orders_from(spark, [gaps(*hours)]), thresholds).collect()[0]
    assert row.breached_stage == expected
    assert row.sla_breach is (expected is not None)


@pytest.mark.parametrize(
    "confirm_seconds,hours,breach",
    [(4 * 3600, 4.0, False), (4 * 3600 + 17, 4.0, False), (4 * 3600 + 19, 4.01, True)],
)
def test_breach_uses_rounded_hours(spark, confirm_seconds, hours, breach):
    row = lifecycle.enrich(
        orders_from(spark, [{"order_placed_at": T0, "order_confirmed_at": T0 + dt.timedelta(seconds=confirm_seconds)}])
    ).collect()[0]
    assert row.procurement_time == hours and row.sla_breach is breach


@pytest.mark.parametrize(
    "hours,expected",
    [((15, 50, 8, 60), "delivery"), ((20, None, 10, 40), "delivery"), ((15, 85, 8, 35), "processing"),
     ((20, 60, 12, 120), "delivery"), ((0, 0, 0, 0), "procurement")],
)
def test_bottleneck(spark, hours, expected):
    durations = {d: F.lit(h).cast("double") for d, h in zip(
        ["procurement_time", "processing_time", "dispatch_time_duration", "delivery_time_duration"], hours)}
    df = spark.range(1).withColumns(durations)
    assert lifecycle.bottleneck_of(df).collect()[0].bottleneck_stage == expected


def test_bottleneck_shares_example(spark):
    durations = {d: F.lit(h).cast("double") for d, h in zip(
        ["procurement_time", "processing_time", "dispatch_time_duration", "delivery_time_duration"], (20, 80, 10, 40))}
    row = lifecycle.bottleneck_shares(spark.range(1).withColumns(durations)).collect()[0]
    assert row.ranking == ["processing", "delivery", "procurement", "dispatch"]
    assert (row.bottleneck_stage, row.bottleneck_hours, row.stage_sum_hours) == ("processing", 80.0, 150.0)
    assert (row.procurement_pct, row.processing_pct, row.dispatch_pct, row.delivery_pct) == (13.33, 53.33, 6.67, 26.67)


def test_zero_stages_have_no_shares(spark):
    durations = {d: F.lit(0.0) for d in ["procurement_time", "processing_time", "dispatch_time_duration",
                                         "delivery_time_duration"]}
    row = lifecycle.bottleneck_shares(spark.range(1).withColumns(durations)).collect()[0]
    assert row.bottleneck_stage == "procurement" and row.procurement_pct is None


def test_only_placed_and_delivered(spark):
    row = lifecycle.enrich(orders_from(spark, [{"order_placed_at": T0, "delivered_at": at(50)}])).collect()[0]
    assert row.total_time == 50.0 and row.procurement_time is None and row.bottleneck_stage is None
    assert row.sla_breach is False


def test_invalid_sequence_gates_analytics(spark):
    bad = {"order_placed_at": T0, "order_confirmed_at": None, "processing_completed_at": at(-1),
           "shipped_at": at(2), "delivered_at": at(30)}
    df = orders_from(spark, [bad])
    row = lifecycle.enrich(df).collect()[0]
    assert row.sequence_valid is False
    assert all(getattr(row, c) is None for c in ["procurement_time", "processing_time", "dispatch_time_duration",
                                                 "delivery_time_duration", "total_time"])
    assert row.sla_breach is False and row.breached_stage is None and row.bottleneck_stage is None
    errors = df.select(quality.sequence_errors().alias("e")).collect()[0].e
    assert errors == [
        "processing_completed_at (2026-05-01 09:00:00) is before order_placed_at (2026-05-01 10:00:00)"
    ]
    ungated = lifecycle.with_durations(df).collect()[0]
    assert ungated.dispatch_time_duration == 3.0 and ungated.delivery_time_duration == 28.0


def test_adjacent_inversion_gives_two_errors(spark):
    df = orders_from(spark, [{"order_placed_at": T0, "order_confirmed_at": at(-2)}])
    errors = df.select(F.concat(quality.sequence_errors(), quality.adjacent_pair_errors()).alias("e")).collect()[0].e
    assert len(errors) == 2 and errors[1] == "Invalid sequence: order_confirmed_at is before order_placed_at"


def test_microseconds_are_printed_only_when_present(spark):
    df = orders_from(spark, [{"order_placed_at": dt.datetime(2026, 5, 1, 10, 0, 0, 250000),
                              "order_confirmed_at": dt.datetime(2026, 5, 1, 9, 0)}])
    errors = df.select(quality.sequence_errors().alias("e")).collect()[0].e
    assert errors == ["order_confirmed_at (2026-05-01 09:00:00) is before order_placed_at (2026-05-01 10:00:00.250000)"]


@pytest.mark.parametrize("hours,valid", [(4320.0, True), (4320.01, False), (4500.0, False)])
def test_duration_limit(spark, hours, valid):
    df = spark.range(1).select(*[F.lit(h).cast("double").alias(c) for h, c in zip(
        (hours, 1.0, 1.0, 1.0), ["procurement_time", "processing_time", "dispatch_time_duration", "delivery_time_duration"])])
    errors = df.select(quality.duration_errors().alias("e")).collect()[0].e
    assert (errors == []) is valid
    if not valid:
        assert errors == [f"procurement_time exceeds 180 days ({hours!r} hours)"]


def test_required_fields_and_quantity(spark):
    df = orders_from(spark, [{"quantity": 0}, {"customer_name": "", "quantity": -3}, {"customer_name": " "}])
    errs = [r.e for r in df.orderBy("order_id").select(quality.required_field_errors().alias("e")).collect()]
    assert errs[0] == ["Required field missing: quantity", "Quantity must be positive integer, got 0"]
    assert errs[1] == ["Required field missing: customer_name", "Quantity must be positive integer, got -3"]
    assert errs[2] == []


def test_summary_of_empty_table(spark):
    empty = lifecycle.enrich(orders_from(spark, [])).withColumn("created_at", F.col("received_at"))
    row = reports.summary(empty).collect()[0]
    assert (row.total_orders, row.sla_breaches, row.sla_breach_rate, row.avg_total_time) == (0, 0, 0.0, None)
    assert row.bottleneck_counts == {}
    perf = reports.stage_performance(empty).collect()
    assert len(perf) == 5 and all(r["count"] == 0 and r.avg_hours is None for r in perf)


def test_four_order_report(spark):
    stages = [(20, 80, 8, 45), (18, 60, 10, 40), (12, 90, 15, 30), (22, 48, 8, 65)]
    orders = lifecycle.enrich(orders_from(spark, [gaps(*s) for s in stages]), DOCUMENTED_THRESHOLDS)
    row = reports.summary(orders).collect()[0]
    assert (row.avg_procurement_time, row.avg_processing_time, row.avg_dispatch_time, row.avg_delivery_time) == (
        18.0, 69.5, 10.25, 45.0)
    assert row.avg_total_time == 142.75 and row.sla_breach_rate == 75.0
    assert reports.summary(lifecycle.enrich(orders_from(spark, [gaps(*s) for s in stages]))).collect()[0].sla_breach_rate == 100.0


def test_single_value_stddev_and_zero_minimum(spark):
    orders = lifecycle.enrich(orders_from(spark, [gaps(0, 3, None, None)]))
    perf = {r.stage: r for r in reports.stage_performance(orders).collect()}
    assert perf["procurement"].min_hours is None and perf["processing"].stddev_hours is None
    assert perf["processing"].avg_hours == 3.0


def test_intake_hooks_policy_and_preparation(spark):
    from leadtime.operators import intake

    df = orders_from(spark, [dict(CANONICAL, customer_name="  Acme  ")])
    got = intake.order_intake(df, thresholds=DOCUMENTED_THRESHOLDS,
                              prepare=lambda d: d.withColumn("customer_name", F.trim("customer_name"))).collect()[0]
    assert got.breached_stage == "processing" and got.customer_name == "Acme"
