"""Table maintenance jobs: order patches, removals and record contract checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.operators import lifecycle, patches, quality
from leadtime.plans.kept import kept
from leadtime.plans.orders import known_orders, stored_orders
from leadtime.plans.stage_logs import accepted_entries
from leadtime.sources.schemas import ORDER_COLUMNS
from leadtime.sources.tables import read_input


def patched_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stored orders after every accepted patch, with updated_at and patches_applied; kept per input."""
    return kept(
        spark,
        "orders_patched",
        source_dir,
        ["order_requests", "order_patches"],
        lambda: patches.apply_order_patches(
            stored_orders(spark, source_dir), read_input(spark, source_dir, "order_patches")
        ),
    )


def order_patch_apply(spark: SparkSession, source_dir: str) -> DataFrame:
    return patched_orders(spark, source_dir).select(*ORDER_COLUMNS[:14], "updated_at", *ORDER_COLUMNS[14:])


def patch_verdict_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders whose SLA verdict or bottleneck differs after their patches (null equals null)."""
    before = stored_orders(spark, source_dir).select(
        "order_id",
        F.col("sla_breach").alias("sla_breach_before"),
        F.col("breached_stage").alias("breached_stage_before"),
        F.col("bottleneck_stage").alias("bottleneck_before"),
    )
    after = patched_orders(spark, source_dir).select(
        "order_id",
        F.col("sla_breach").alias("sla_breach_after"),
        F.col("breached_stage").alias("breached_stage_after"),
        F.col("bottleneck_stage").alias("bottleneck_after"),
        "patches_applied",
    )
    both = before.join(after, "order_id")
    changed = (
        ~F.col("sla_breach_before").eqNullSafe(F.col("sla_breach_after"))
        | ~F.col("breached_stage_before").eqNullSafe(F.col("breached_stage_after"))
        | ~F.col("bottleneck_before").eqNullSafe(F.col("bottleneck_after"))
    )
    return both.where(changed).select(
        "order_id",
        "sla_breach_before",
        "sla_breach_after",
        "breached_stage_before",
        "breached_stage_after",
        "bottleneck_before",
        "bottleneck_after",
        F.col("patches_applied").cast("long").alias("patches_applied"),
    )


def open_stage_alerts(spark: SparkSession, source_dir: str, as_of=None) -> DataFrame:
    """Open orders that are late in their current stage already, before it ends.

    ``as_of`` is a timestamp or its text; by default the latest placement among the orders.
    """
    orders = patched_orders(spark, source_dir)
    now = orders.agg(F.max("order_placed_at")).scalar() if as_of is None else F.lit(as_of).cast("timestamp_ntz")
    return lifecycle.overdue_stages(orders, now)


def removal_targets(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Distinct requested order ids and log ids from the removal requests."""
    req = read_input(spark, source_dir, "removal_requests")
    order_ids = req.where((F.col("kind") == "order") & F.col("order_id").isNotNull()).select("order_id").distinct()
    log_ids = req.where((F.col("kind") == "stage_log") & F.col("log_id").isNotNull()).select("log_id").distinct()
    return order_ids, log_ids


def order_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per distinct removal target: whether it existed and how many entries go with it.

    Removing an order cascades to all of its entries; removing an entry
    removes only it.  Entry counts per order are aggregated before the join,
    so an order with many entries costs one partial row per task.
    """
    order_ids, log_ids = removal_targets(spark, source_dir)
    # The requests are few: what they name is picked out before anything is moved.
    orders = known_orders(spark, source_dir).select("order_id").join(order_ids, "order_id", "left_semi").withColumn("_found", F.lit(True))
    entries = accepted_entries(spark, source_dir).select("log_id", "order_id")
    per_order = entries.join(order_ids, "order_id", "left_semi").groupBy("order_id").agg(F.count(F.lit(1)).alias("_entries"))
    by_order = (
        order_ids.join(orders, "order_id", "left")
        .join(per_order, "order_id", "left")
        .select(
            F.lit("order").alias("kind"),
            "order_id",
            F.lit(None).cast("long").alias("log_id"),
            F.coalesce(F.col("_found"), F.lit(False)).alias("found"),
            F.when(F.col("_found"), F.coalesce(F.col("_entries"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias(
                "entries_removed"
            ),
        )
    )
    by_log = log_ids.join(entries.select("log_id").join(log_ids, "log_id", "left_semi").withColumn("_found", F.lit(True)), "log_id", "left").select(
        F.lit("stage_log").alias("kind"),
        F.lit(None).cast("long").alias("order_id"),
        "log_id",
        F.coalesce(F.col("_found"), F.lit(False)).alias("found"),
        F.when(F.col("_found"), F.lit(1)).otherwise(F.lit(0)).cast("long").alias("entries_removed"),
    )
    return by_order.unionByName(by_log)


def _rule_report(df: DataFrame, source: str, key: str, rules) -> DataFrame:
    why = quality.reasons(rules)
    return df.select(
        F.lit(source).alias("source"),
        F.col(key).alias("record_id"),
        (F.size(why) == 0).alias("accepted"),
        why.alias("reasons"),
    )


def record_contract_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every distinct order request, stage-log entry and demand record with its failed field rules."""
    orders = quality.order_defaults(read_input(spark, source_dir, "order_requests").dropDuplicates(["request_id"]))
    entries = (
        read_input(spark, source_dir, "stage_entries")
        .dropDuplicates(["log_id"])
        .withColumn("status", F.coalesce(F.col("status"), F.lit("pending")))
    )
    demand = read_input(spark, source_dir, "demand_records").dropDuplicates(["record_id"])
    return (
        _rule_report(orders, "order_requests", "request_id", quality.order_rules())
        .unionByName(_rule_report(entries, "stage_entries", "log_id", quality.stage_entry_rules()))
        .unionByName(_rule_report(demand, "demand_records", "record_id", quality.demand_rules()))
    )
