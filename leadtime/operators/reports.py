"""Aggregate reports over the orders table.

Each report is one grouped aggregation: Spark computes partial aggregates on
every map task and shuffles one row per group and task, so a group holding a
third of all orders costs no more than any other.  Reports that list one row
per stage compute all stages in the same aggregation and unpivot the single
result row afterwards, so the orders are scanned once.

Means of durations are taken over whole hundredths of an hour summed as a
long and divided once.  Durations are already rounded to hundredths, so this
is the exact mean, independent of how rows are spread over partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtime.functions.lifecycle import (
    ALL_DURATION_COLUMNS,
    DURATION_COLUMNS,
    STAGE_NAMES,
    STAGES,
    TOTAL_COLUMN,
    bottleneck,
)
from leadtime.functions.rounding import percent, r2, zero_as_null

STAGE_OF_COLUMN = {d: s for s, _, _, d in STAGES}
STAGE_OF_COLUMN[TOTAL_COLUMN] = "total"


def exact_mean(col: str | Column) -> Column:
    """Mean of non-null values that carry at most two decimals, computed exactly."""
    c = F.col(col) if isinstance(col, str) else col
    cents = F.sum(F.round(c * 100.0).cast("long"))
    return cents / (F.count(c) * 100.0)


def count_true(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _stage_counts(col: str) -> list[Column]:
    return [count_true(F.col(col) == s).alias(f"_{col}_{s}") for s in STAGE_NAMES]


def _count_map(col: str) -> Column:
    """Map of each stage to its count, leaving out stages with no orders."""
    entries = F.array(*[F.struct(F.lit(s).alias("key"), F.col(f"_{col}_{s}").alias("value")) for s in STAGE_NAMES])
    return F.map_from_entries(F.filter(entries, lambda e: e["value"] > 0))


def _unpivot_stages(row: DataFrame, ids: list[str], per_stage: dict[str, str], stages: list[str]) -> DataFrame:
    """Turn one row with ``{metric}_{stage}`` columns into one row per stage."""
    items = []
    for s in stages:
        fields = [F.lit(s).alias("stage")] + [F.col(f"{m}__{s}").alias(m) for m in per_stage]
        items.append(F.struct(*fields))
    return row.select(*ids, F.inline(F.array(*items)))


def summary(orders: DataFrame) -> DataFrame:
    """Whole-table summary: counts, mean durations, breaches and bottleneck counts.

    Means cover non-null values of any status; an exactly zero mean is
    reported as null.  The breach rate is a percentage of all orders.
    """
    means = {c: exact_mean(c).alias(f"_mean_{c}") for c in ALL_DURATION_COLUMNS}
    agg = orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        count_true(F.col("status") == "completed").alias("completed_orders"),
        count_true(F.col("status") == "pending").alias("pending_orders"),
        *means.values(),
        count_true(F.col("sla_breach")).alias("sla_breaches"),
        *_stage_counts("bottleneck_stage"),
    )
    names = {
        "procurement_time": "avg_procurement_time",
        "processing_time": "avg_processing_time",
        "dispatch_time_duration": "avg_dispatch_time",
        "delivery_time_duration": "avg_delivery_time",
        "total_time": "avg_total_time",
    }
    return agg.select(
        "total_orders",
        "completed_orders",
        "pending_orders",
        *[r2(zero_as_null(F.col(f"_mean_{c}"))).alias(names[c]) for c in ALL_DURATION_COLUMNS],
        "sla_breaches",
        percent(F.col("sla_breaches"), F.col("total_orders")).alias("sla_breach_rate"),
        _count_map("bottleneck_stage").alias("bottleneck_counts"),
    )


def bottleneck_distribution(orders: DataFrame) -> DataFrame:
    """Orders per bottleneck stage and each stage's share of orders that have one.

    The four stage counts come from one aggregation, so the denominator needs
    no second pass and no window over the whole table.
    """
    agg = orders.agg(*_stage_counts("bottleneck_stage"))
    with_total = agg.withColumn("_with", sum((F.col(f"_bottleneck_stage_{s}") for s in STAGE_NAMES), F.lit(0)))
    items = [
        F.struct(
            F.lit(i).alias("_idx"),
            F.lit(s).alias("bottleneck_stage"),
            F.col(f"_bottleneck_stage_{s}").alias("orders"),
            r2(F.try_divide(F.col(f"_bottleneck_stage_{s}"), F.col("_with")) * 100.0).alias("percentage"),
        )
        for i, s in enumerate(STAGE_NAMES)
    ]
    rows = with_total.select(F.inline(F.array(*items))).where(F.col("orders") > 0)
    return rows.orderBy(F.desc("orders"), "_idx").drop("_idx")


def stage_performance(orders: DataFrame) -> DataFrame:
    """Count, mean, min, max and population stddev of every stage and the total.

    Five rows always; an exactly zero statistic is reported as null, so one
    value gives a null stddev and a minimum of 0 is null.
    """
    aggs = []
    for c in ALL_DURATION_COLUMNS:
        s = STAGE_OF_COLUMN[c]
        aggs += [
            F.count(c).alias(f"count__{s}"),
            r2(zero_as_null(exact_mean(c))).alias(f"avg_hours__{s}"),
            r2(zero_as_null(F.min(c))).alias(f"min_hours__{s}"),
            r2(zero_as_null(F.max(c))).alias(f"max_hours__{s}"),
            r2(zero_as_null(F.stddev_pop(c))).alias(f"stddev_hours__{s}"),
        ]
    row = orders.agg(*aggs)
    metrics = {"count": "", "avg_hours": "", "min_hours": "", "max_hours": "", "stddev_hours": ""}
    return _unpivot_stages(row, [], metrics, STAGE_NAMES + ["total"])


def priority_breakdown(orders: DataFrame) -> DataFrame:
    """Per exact priority: orders, breaches, breach rate and mean durations."""
    names = {
        "procurement_time": "avg_procurement_time",
        "processing_time": "avg_processing_time",
        "dispatch_time_duration": "avg_dispatch_time",
        "delivery_time_duration": "avg_delivery_time",
        "total_time": "avg_total_time",
    }
    agg = orders.groupBy("priority").agg(
        F.count(F.lit(1)).alias("orders"),
        count_true(F.col("sla_breach")).alias("breaches"),
        *[r2(zero_as_null(exact_mean(c))).alias(names[c]) for c in ALL_DURATION_COLUMNS],
    )
    return agg.select(
        "priority",
        "orders",
        "breaches",
        percent(F.col("breaches"), F.col("orders")).alias("breach_rate"),
        *names.values(),
    ).orderBy("priority")


def daily_trend(orders: DataFrame, as_of: Column, days: int = 30) -> DataFrame:
    """Orders and breaches per day placed, from ``as_of`` minus ``days`` on.

    The cutoff is an instant, so the first day is partial; there is no upper
    bound and days without orders are absent.
    """
    cutoff = as_of - F.make_dt_interval(F.lit(days))
    recent = orders.where(F.col("order_placed_at") >= cutoff)
    return (
        recent.groupBy(F.to_date("order_placed_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("orders"), count_true(F.col("sla_breach")).alias("breaches"))
        .orderBy("day")
    )


def daily_counts(orders: DataFrame) -> DataFrame:
    """Orders and breaches per calendar day placed, over all orders with a placement time."""
    return (
        orders.where(F.col("order_placed_at").isNotNull())
        .groupBy(F.to_date("order_placed_at").alias("day"))
        .agg(F.count(F.lit(1)).alias("orders"), count_true(F.col("sla_breach")).alias("breaches"))
    )


def customer_scorecard(orders: DataFrame) -> DataFrame:
    """Per exact customer name: volume, deliveries, breaches, mean total time and
    the most frequent bottleneck stage (ties to the earlier stage)."""
    agg = orders.groupBy("customer_name").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(TOTAL_COLUMN).alias("delivered"),
        count_true(F.col("sla_breach")).alias("breaches"),
        r2(exact_mean(TOTAL_COLUMN)).alias("avg_total_time"),
        *_stage_counts("bottleneck_stage"),
    )
    counts = {s: F.col(f"_bottleneck_stage_{s}") for s in STAGE_NAMES}
    top, top_count = bottleneck(counts)
    return agg.select(
        "customer_name",
        "orders",
        "delivered",
        "breaches",
        percent(F.col("breaches"), F.col("orders")).alias("breach_rate"),
        "avg_total_time",
        F.when(top_count > 0, top).alias("top_bottleneck"),
    )


def product_bottleneck_mix(orders: DataFrame) -> DataFrame:
    """Per exact product name: orders, breaches, and orders per bottleneck stage."""
    return orders.groupBy("product_name").agg(
        F.count(F.lit(1)).alias("orders"),
        count_true(F.col("sla_breach")).alias("breaches"),
        *[count_true(F.col("bottleneck_stage") == s).alias(s) for s in STAGE_NAMES],
        count_true(F.col("bottleneck_stage").isNull()).alias("no_bottleneck"),
    )


def monthly_stage_trend(orders: DataFrame) -> DataFrame:
    """Per month placed and stage: orders, timed orders, mean and max hours, first breaches."""
    month = F.trunc(F.to_date("order_placed_at"), "month").alias("month")
    aggs = [F.count(F.lit(1)).alias("_orders")]
    for s, _, _, d in STAGES:
        aggs += [
            F.count(d).alias(f"timed__{s}"),
            r2(exact_mean(d)).alias(f"avg_hours__{s}"),
            F.max(d).alias(f"max_hours__{s}"),
            count_true(F.col("breached_stage") == s).alias(f"first_breaches__{s}"),
        ]
    row = orders.where(F.col("order_placed_at").isNotNull()).groupBy(month).agg(*aggs)
    per_stage = {"timed": "", "avg_hours": "", "max_hours": "", "first_breaches": ""}
    out = _unpivot_stages(row, ["month", "_orders"], per_stage, STAGE_NAMES)
    return out.select("month", "stage", F.col("_orders").alias("orders"), *per_stage)


def priority_stage_matrix(orders: DataFrame) -> DataFrame:
    """Per priority and stage: timed orders, mean hours, first breaches and their share."""
    aggs = [F.count(F.lit(1)).alias("_orders")]
    for s, _, _, d in STAGES:
        aggs += [
            F.count(d).alias(f"timed__{s}"),
            r2(exact_mean(d)).alias(f"avg_hours__{s}"),
            count_true(F.col("breached_stage") == s).alias(f"first_breaches__{s}"),
        ]
    row = orders.groupBy("priority").agg(*aggs)
    per_stage = {"timed": "", "avg_hours": "", "first_breaches": ""}
    out = _unpivot_stages(row, ["priority", "_orders"], per_stage, STAGE_NAMES)
    return out.select(
        "priority",
        "stage",
        F.col("_orders").alias("orders"),
        "timed",
        "avg_hours",
        "first_breaches",
        percent(F.col("first_breaches"), F.col("_orders")).alias("breach_share"),
    )


def duration_quantiles(orders: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Count and approximate p50, p90 and p99 of every stage duration and the total.

    ``percentile_approx`` keeps a bounded sketch per partition and merges
    them, so its memory does not grow with the data; with the default
    accuracy the rank error is at most 1/10000 of the count.
    """
    aggs = []
    for c in ALL_DURATION_COLUMNS:
        s = STAGE_OF_COLUMN[c]
        aggs += [
            F.count(c).alias(f"count__{s}"),
            F.percentile_approx(c, [0.5, 0.9, 0.99], accuracy).alias(f"_q__{s}"),
        ]
    row = orders.agg(*aggs)
    for c in ALL_DURATION_COLUMNS:
        s = STAGE_OF_COLUMN[c]
        row = row.withColumns(
            {
                f"p50__{s}": F.col(f"_q__{s}")[0],
                f"p90__{s}": F.col(f"_q__{s}")[1],
                f"p99__{s}": F.col(f"_q__{s}")[2],
            }
        )
    return _unpivot_stages(row, [], {"count": "", "p50": "", "p90": "", "p99": ""}, STAGE_NAMES + ["total"])


def stage_vs_average(orders: DataFrame) -> DataFrame:
    """Each order's stage durations against the stage's mean over all orders.

    The four means are one scalar subquery, evaluated once and inlined as a
    constant, so the orders are neither joined nor windowed.
    """
    means = orders.agg(F.struct(*[r2(exact_mean(d)).alias(d) for d in DURATION_COLUMNS]).alias("m")).scalar()
    items = [
        F.struct(F.lit(s).alias("stage"), F.col(d).alias("duration_hours"), means[d].alias("average_hours"))
        for s, _, _, d in STAGES
    ]
    rows = orders.select("order_id", F.inline(F.array(*items)))
    rows = rows.where(
        F.col("duration_hours").isNotNull() & F.col("average_hours").isNotNull() & (F.col("average_hours") != 0.0)
    )
    diff = F.col("duration_hours") - F.col("average_hours")
    return rows.select(
        "order_id",
        "stage",
        "duration_hours",
        "average_hours",
        r2(diff).alias("difference_hours"),
        r2(diff / F.col("average_hours") * 100.0).alias("percent_difference"),
        (F.col("duration_hours") > F.col("average_hours")).alias("above_average"),
    )
