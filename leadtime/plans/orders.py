"""Order jobs: intake, per-order analytics, validation reports and aggregate reports.

Every job reads the landed ``order_requests`` of a source folder, runs the
intake (validation, duplicate settlement, enrichment) and then its own
operator.  Intake is a projection plus two partially aggregated shuffles;
the per-order analytics after it are projections and the reports are single
grouped aggregations, so each job scans its input once.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.functions.lifecycle import (
    ALL_DURATION_COLUMNS,
    DURATION_COLUMNS,
    MILESTONES,
    STAGE_NAMES,
    breached_stage,
    sequence_valid,
)
from leadtime.functions.rounding import percent
from leadtime.operators import intake, lifecycle, quality, reports, topk
from leadtime.plans.kept import is_kept, kept
from leadtime.sources.schemas import ORDER_COLUMNS
from leadtime.sources.tables import read_input


def requests(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_input(spark, source_dir, "order_requests")


def stored_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted, enriched orders of a source folder, with sequence_valid.

    Computed once per input and kept (see ``leadtime.plans.kept``).
    """
    return kept(spark, "orders", source_dir, ["order_requests"], lambda: intake.order_intake(requests(spark, source_dir)))


#: What tells an order to its stage-log entries.
ORDER_NAMES = ["order_id", "order_number", "customer_name"]


def known_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """ORDER_NAMES of the accepted orders, for jobs that need no more; whole orders are read only if they are there already."""
    if is_kept(spark, "orders", source_dir, ["order_requests"]):
        return stored_orders(spark, source_dir).select(*ORDER_NAMES)
    return kept(spark, "known_orders", source_dir, ["order_requests"],
                lambda: intake.accepted_fields(requests(spark, source_dir), ORDER_NAMES))


def order_intake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted orders with their fields, created_at and analytics."""
    return stored_orders(spark, source_dir).select(*ORDER_COLUMNS)


def enrich_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-order validity, gated durations, first SLA breach and bottleneck."""
    return stored_orders(spark, source_dir).select(
        "order_id",
        "sequence_valid",
        *ALL_DURATION_COLUMNS,
        "sla_breach",
        "breached_stage",
        "bottleneck_stage",
    )


def _ungated(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with durations recomputed from the milestones, without the validity gate."""
    return lifecycle.with_durations(stored_orders(spark, source_dir).drop(*ALL_DURATION_COLUMNS))


def stage_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four stage durations and the total of every order, in hours, ungated."""
    return _ungated(spark, source_dir).select("order_id", *ALL_DURATION_COLUMNS)


def sla_breach(spark: SparkSession, source_dir: str) -> DataFrame:
    """First stage over its default threshold, from ungated durations."""
    return lifecycle.sla_verdict(_ungated(spark, source_dir)).select("order_id", "sla_breach", "breached_stage")


def sla_stage_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per order and timed stage: duration, threshold, breached and margin."""
    return lifecycle.sla_stage_status(_ungated(spark, source_dir).select("order_id", *ALL_DURATION_COLUMNS)).select(
        "order_id", "stage", "duration_hours", "threshold_hours", "breached", "margin_hours"
    )


def bottleneck_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """The slowest stage of every order and its hours, ungated."""
    return lifecycle.bottleneck_of(_ungated(spark, source_dir)).select("order_id", "bottleneck_stage", "bottleneck_hours")


def bottleneck_shares(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage ranking and each stage's share of the summed stage time."""
    return lifecycle.bottleneck_shares(_ungated(spark, source_dir)).select(
        "order_id",
        "ranking",
        "bottleneck_stage",
        "bottleneck_hours",
        "stage_sum_hours",
        *[f"{s}_pct" for s in STAGE_NAMES],
    )


def order_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full per-order analysis on ungated durations, with per-stage SLA status."""
    base = lifecycle.sla_verdict(_ungated(spark, source_dir))
    shares = lifecycle.bottleneck_shares(base)
    return shares.select(
        "order_id",
        "order_number",
        *MILESTONES,
        "sequence_valid",
        *ALL_DURATION_COLUMNS,
        "sla_breach",
        "breached_stage",
        "ranking",
        "bottleneck_stage",
        lifecycle.stage_status_array().alias("stage_status"),
    )


# --- policies -------------------------------------------------------------

THRESHOLDS = [f"{s}_threshold" for s in STAGE_NAMES]


def policy_thresholds(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per stored SLA policy with its hours per stage, null where it leaves a stage out."""
    return (
        read_input(spark, source_dir, "sla_policies")
        .where(F.col("policy").isNotNull())
        .groupBy("policy")
        .agg(*[F.max(F.when(F.col("stage") == s, F.col("threshold_hours"))).alias(f"{s}_threshold") for s in STAGE_NAMES])
    )


def sla_rescore(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order's SLA verdict under every stored policy.

    The result has a row for each order and policy, so the policies meet every
    order; Spark sends them to the orders while they are small.
    """
    every = stored_orders(spark, source_dir).crossJoin(policy_thresholds(spark, source_dir))
    stage = breached_stage({s: F.col(f"{s}_threshold") for s in STAGE_NAMES})
    return every.withColumn("breached_stage", stage).select(
        "policy", "order_id", F.col("breached_stage").isNotNull().alias("sla_breach"), "breached_stage", *THRESHOLDS
    )


def between_thresholds(orders: DataFrame, policies: DataFrame) -> DataFrame:
    """How many orders (``_orders``) lie between the same thresholds in every stage.

    Each duration is raised to the next threshold that any policy sets for its stage, or to infinity, which changes no
    verdict.  What is left is a small table, however many orders there are.
    """
    limits = policies.agg(F.struct(*[F.collect_set(f"{s}_threshold").alias(s) for s in STAGE_NAMES]).alias("limits")).scalar()

    def raised(hours: F.Column, stage: str) -> F.Column:
        above = F.array_min(F.filter(F.col(f"_limits.{stage}"), lambda limit: limit >= hours))
        return F.when(hours.isNotNull(), F.coalesce(above, F.lit(float("inf"))))

    cells = [raised(F.col(d), s).alias(d) for s, d in zip(STAGE_NAMES, DURATION_COLUMNS, strict=True)]
    return orders.select(*DURATION_COLUMNS, limits.alias("_limits")).select(*cells).groupBy(*DURATION_COLUMNS).agg(F.count(F.lit(1)).alias("_orders"))


def policy_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Breach counts per stored policy.

    Orders between the same thresholds are counted together first: they fare alike under every policy.
    """
    policies = policy_thresholds(spark, source_dir)
    alike = between_thresholds(stored_orders(spark, source_dir), policies)
    scored = alike.crossJoin(policies).withColumn(
        "_stage", breached_stage({s: F.col(f"{s}_threshold") for s in STAGE_NAMES})
    )
    counts = scored.groupBy("policy").agg(
        F.sum("_orders").alias("orders"),
        F.sum(F.when(F.col("_stage").isNotNull(), F.col("_orders"))).alias("breaches"),
        *[F.sum(F.when(F.col("_stage") == s, F.col("_orders"))).alias(f"{s}_breaches") for s in STAGE_NAMES],
    )
    numbers = ["orders", "breaches", *[f"{s}_breaches" for s in STAGE_NAMES]]
    return (
        policies.select("policy")
        .join(counts, "policy", "left")
        .withColumns({c: F.coalesce(F.col(c), F.lit(0)).cast("long") for c in numbers})
        .select("policy", "orders", "breaches", percent(F.col("breaches"), F.col("orders")).alias("breach_rate"), *numbers[2:])
    )


def stage_vs_average(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.stage_vs_average(stored_orders(spark, source_dir))


# --- validation reports ---------------------------------------------------


def timestamp_sequence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Milestones earlier than the nearest earlier present one, as messages."""
    return stored_orders(spark, source_dir).select(
        "order_id", sequence_valid().alias("sequence_valid"), quality.sequence_errors().alias("errors")
    )


def timestamp_completeness(spark: SparkSession, source_dir: str) -> DataFrame:
    flags = quality.presence_flags()
    return stored_orders(spark, source_dir).select(
        "order_id", *[c.alias(n) for n, c in flags.items()], quality.all_present().alias("all_present")
    )


def timestamp_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sequence messages, then adjacent-pair messages, and completeness."""
    errors = F.concat(quality.sequence_errors(), quality.adjacent_pair_errors())
    return stored_orders(spark, source_dir).select(
        "order_id", (F.size(errors) == 0).alias("is_valid"), errors.alias("errors"), quality.all_present().alias("all_present")
    )


def duration_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage durations over 180 days, per order, from ungated durations."""
    errors = quality.duration_errors()
    return _ungated(spark, source_dir).select(
        "order_id", (F.size(errors) == 0).alias("durations_valid"), errors.alias("errors")
    )


def order_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct landed request's sequence, required-field and quantity errors."""
    raw = requests(spark, source_dir).dropDuplicates(["request_id"])
    seq = F.when(quality.any_milestone(), quality.sequence_errors()).otherwise(F.array().cast("array<string>"))
    errors = F.concat(seq, quality.required_field_errors())
    return raw.select("request_id", "order_id", (F.size(errors) == 0).alias("is_valid"), errors.alias("errors"))


def unique_order_numbers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each distinct request wins its order id and order number."""
    return intake.request_outcomes(requests(spark, source_dir)).select("request_id", "order_id", "order_number", "outcome")


def intake_load_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Offered, inserted and rejected counts of one load, with breaches and bottlenecks."""
    offered = requests(spark, source_dir).select(F.count_distinct("request_id")).scalar()
    orders = stored_orders(spark, source_dir)
    row = orders.agg(
        F.count(F.lit(1)).alias("inserted"),
        reports.count_true(F.col("sla_breach")).alias("breaches"),
        *[reports.count_true(F.col("bottleneck_stage") == s).alias(f"_bottleneck_stage_{s}") for s in STAGE_NAMES],
    )
    return row.select(
        offered.alias("offered"),
        "inserted",
        (offered - F.col("inserted")).alias("rejected"),
        percent(F.col("inserted"), offered).alias("insert_rate"),
        "breaches",
        percent(F.col("breaches"), F.col("inserted")).alias("breach_rate"),
        reports._count_map("bottleneck_stage").alias("bottleneck_counts"),
    )


# --- aggregate reports ------------------------------------------------------


def order_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.summary(stored_orders(spark, source_dir))


def bottleneck_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.bottleneck_distribution(stored_orders(spark, source_dir))


def bottleneck_report(spark: SparkSession, source_dir: str, limit: int = 100) -> DataFrame:
    """Order total, bottleneck counts and the longest orders with a bottleneck, as one row.

    The top list is at most ``limit`` rows, so collecting it into one array
    is bounded whatever the table size.
    """
    orders = stored_orders(spark, source_dir)
    counts = orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        *[reports.count_true(F.col("bottleneck_stage") == s).alias(f"_bottleneck_stage_{s}") for s in STAGE_NAMES],
    )
    top = topk.top_bottleneck_orders(orders, limit)
    listed = top.agg(
        F.sort_array(
            F.collect_list(
                F.struct(
                    F.when(F.col("total_time").isNull(), 1).otherwise(0).alias("_nulls"),
                    (-F.col("total_time")).alias("_neg_total"),
                    F.col("order_id"),
                    F.col("order_number"),
                    F.col("bottleneck_stage"),
                    F.col("total_time"),
                )
            )
        ).alias("_top")
    )
    top_orders = F.transform(
        F.col("_top"),
        lambda x: F.struct(
            x["order_id"].alias("order_id"),
            x["order_number"].alias("order_number"),
            x["bottleneck_stage"].alias("bottleneck_stage"),
            x["total_time"].alias("total_time"),
        ),
    )
    return counts.select(
        "total_orders",
        reports._count_map("bottleneck_stage").alias("distribution"),
        listed.select(top_orders.alias("top_orders")).scalar().alias("top_orders"),
    )


def sla_breach_report(spark: SparkSession, source_dir: str, limit: int = 100) -> DataFrame:
    """Breaches, their share of all orders, first breached stages and the longest breached orders, as one row.

    The list holds at most ``limit`` orders, longest total first.
    """
    orders = stored_orders(spark, source_dir)
    counts = orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        reports.count_true(F.col("sla_breach")).alias("total_breaches"),
        *[reports.count_true(F.col("breached_stage") == s).alias(f"_breached_stage_{s}") for s in STAGE_NAMES],
    )
    longest = topk.top_breached(orders, limit)
    # Nulls sort first, so the negated total would put unknown totals on top without the flag.
    ranked = F.struct(
        F.col("total_time").isNull().alias("unknown"), (-F.col("total_time")).alias("shortness"), *longest.columns
    )
    listed = longest.agg(F.sort_array(F.collect_list(ranked)).alias("ranked")).select(
        F.transform("ranked", lambda x: x.dropFields("unknown", "shortness"))
    )
    return counts.select(
        "total_orders",
        "total_breaches",
        percent(F.col("total_breaches"), F.col("total_orders")).alias("breach_percentage"),
        reports._count_map("breached_stage").alias("breached_stages"),
        listed.scalar().alias("breached_orders"),
    )


def stage_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.stage_performance(stored_orders(spark, source_dir)).select(
        "stage", "count", "avg_hours", "min_hours", "max_hours", "stddev_hours"
    )


def priority_breakdown(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.priority_breakdown(stored_orders(spark, source_dir))


def daily_order_trend(spark: SparkSession, source_dir: str, as_of=None, days: int = 30) -> DataFrame:
    """Orders and breaches per day placed over the ``days`` before ``as_of``.

    ``as_of`` defaults to the current UTC time; pass a timestamp, or a column
    without input rows, to report on another window.
    """
    orders = stored_orders(spark, source_dir)
    if as_of is None:
        as_of_col = F.lit(_dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz")
    elif isinstance(as_of, (_dt.datetime, str)):
        as_of_col = F.lit(as_of).cast("timestamp_ntz")
    else:
        as_of_col = as_of
    return reports.daily_trend(orders, as_of_col, days)


def customer_sla_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_scorecard(stored_orders(spark, source_dir))


def product_bottleneck_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.product_bottleneck_mix(stored_orders(spark, source_dir))


def monthly_stage_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_stage_trend(stored_orders(spark, source_dir))


def priority_stage_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.priority_stage_matrix(stored_orders(spark, source_dir))


def stage_duration_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.duration_quantiles(stored_orders(spark, source_dir))


# --- lists ------------------------------------------------------------------


def top_delayed_orders(spark: SparkSession, source_dir: str, limit: int = 10) -> DataFrame:
    return topk.top_delayed(stored_orders(spark, source_dir).select(*ORDER_COLUMNS), limit)


def top_bottleneck_orders(spark: SparkSession, source_dir: str, limit: int = 100) -> DataFrame:
    return topk.top_bottleneck_orders(stored_orders(spark, source_dir), limit)


def orders_by_bottleneck(spark: SparkSession, source_dir: str, limit: int = 100, stage: str | None = None) -> DataFrame:
    return topk.orders_by_bottleneck(stored_orders(spark, source_dir).select(*ORDER_COLUMNS), limit, stage)


def top_breached_orders(spark: SparkSession, source_dir: str, limit: int = 100) -> DataFrame:
    return topk.top_breached(stored_orders(spark, source_dir), limit)


def recent_breaches(spark: SparkSession, source_dir: str, limit: int = 100) -> DataFrame:
    return topk.recent_breaches(stored_orders(spark, source_dir).select(*ORDER_COLUMNS), limit)


def severest_bottlenecks(spark: SparkSession, source_dir: str, top_n: int = 5) -> DataFrame:
    return topk.severest_bottlenecks(stored_orders(spark, source_dir), top_n)


def filter_orders(spark: SparkSession, source_dir: str, **filters) -> DataFrame:
    """One page of stored orders under the given filters (see ``topk.filter_orders``)."""
    return topk.filter_orders(stored_orders(spark, source_dir).select(*ORDER_COLUMNS), **filters)


def lookup_by_id(spark: SparkSession, source_dir: str, ids: DataFrame | None = None) -> DataFrame:
    """Stored orders for a set of requested ids, reporting ids that do not exist.

    ``ids`` is a one-column table of order ids; by default it is the set of
    order ids that the landed patches target, which includes unknown ones.
    """
    if ids is None:
        ids = read_input(spark, source_dir, "order_patches").select("order_id")
    wanted = ids.select(ids.columns[0]).toDF("requested_id").where(F.col("requested_id").isNotNull()).distinct()
    orders = stored_orders(spark, source_dir).select(*ORDER_COLUMNS).withColumn("_found", F.lit(True))
    asked = orders.join(wanted, orders["order_id"] == wanted["requested_id"], "left_semi")  # only these are moved
    joined = wanted.join(asked, F.col("requested_id") == F.col("order_id"), "left")
    return joined.select(
        "requested_id",
        F.coalesce(F.col("_found"), F.lit(False)).alias("found"),
        *[c for c in ORDER_COLUMNS if c != "order_id"],
    )

