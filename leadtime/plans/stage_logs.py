"""Stage-log jobs: intake against known orders, sequential updates, and views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.functions.rounding import percent
from leadtime.operators import stage_logs
from leadtime.operators.quality import STAGE_LOG_NAMES
from leadtime.plans.kept import kept
from leadtime.plans.orders import known_orders, stored_orders
from leadtime.sources.schemas import ORDER_FIELDS, STAGE_LOG_COLUMNS
from leadtime.sources.tables import read_input


def accepted_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries of known orders with valid fields, computed once per input and kept."""
    return kept(
        spark,
        "stage_entries",
        source_dir,
        ["order_requests", "stage_entries"],
        lambda: stage_logs.accept_entries(read_input(spark, source_dir, "stage_entries"), known_orders(spark, source_dir)),
    )


def stage_log_intake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Entries with valid fields whose order was accepted; orphans and bad entries drop out."""
    return accepted_entries(spark, source_dir).select(*STAGE_LOG_COLUMNS)


def updated_entries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted entries after every accepted update, with updated_at; computed once per input and kept."""
    return kept(
        spark,
        "stage_logs",
        source_dir,
        ["order_requests", "stage_entries", "stage_updates"],
        lambda: stage_logs.apply_updates(
            accepted_entries(spark, source_dir), read_input(spark, source_dir, "stage_updates")
        ),
    )


def stage_log_patch_apply(spark: SparkSession, source_dir: str) -> DataFrame:
    return updated_entries(spark, source_dir)


def orders_with_stages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every accepted order with its updated entries nested in stage order."""
    orders = stored_orders(spark, source_dir).select(*ORDER_FIELDS)
    return stage_logs.nest_under_orders(orders, updated_entries(spark, source_dir)).select(*ORDER_FIELDS, "stages")


def stage_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    out = stage_logs.timeline(updated_entries(spark, source_dir), known_orders(spark, source_dir))
    return out.select(
        "order_id", F.col("position").cast("int").alias("position"), "log_id", "stage_name", "stage_order", "status",
        "started_at", "completed_at", "duration_seconds",
    )


def stage_logs_with_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each entry with the number and customer of its order (null when the order is gone)."""
    orders = known_orders(spark, source_dir)
    entries = updated_entries(spark, source_dir).select(*STAGE_LOG_COLUMNS)
    return entries.join(orders, "order_id", "left").select(*STAGE_LOG_COLUMNS, "order_number", "customer_name")


def filter_stage_logs(spark: SparkSession, source_dir: str, order_id: int | None = None,
                      stage_name: str | None = None, skip: int = 0, limit: int = 100) -> DataFrame:
    entries = updated_entries(spark, source_dir).select(*STAGE_LOG_COLUMNS)
    return stage_logs.filter_entries(entries, order_id, stage_name, skip, limit)


def stage_log_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_logs.performance(updated_entries(spark, source_dir))


def stage_log_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far orders get through the logged stages.

    Per stage name, in the stage-log vocabulary's order: orders with an entry
    for the stage, their share of all accepted orders, entries, completed and
    failed entries, and the completion rate among entries.  Distinct orders
    per stage are a two-level aggregation (stage and order, then stage), so
    no stage gathers its rows in one task.
    """
    entries = updated_entries(spark, source_dir)
    total = known_orders(spark, source_dir).select(F.count(F.lit(1))).scalar()
    per_order = entries.groupBy("stage_name", "order_id").agg(
        F.count(F.lit(1)).alias("_entries"),
        F.count_if(F.coalesce(F.col("status") == "completed", F.lit(False))).alias("_completed"),
        F.count_if(F.coalesce(F.col("status") == "failed", F.lit(False))).alias("_failed"),
    )
    per_stage = per_order.groupBy("stage_name").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("_entries").alias("entries"),
        F.sum("_completed").alias("completed"),
        F.sum("_failed").alias("failed"),
    )
    rank = F.array_position(F.array(*[F.lit(s) for s in STAGE_LOG_NAMES]), F.col("stage_name"))
    return per_stage.select(
        "stage_name",
        "orders",
        percent(F.col("orders"), total).alias("reach_rate"),
        "entries",
        "completed",
        "failed",
        percent(F.col("completed"), F.col("entries")).alias("completion_rate"),
    ).orderBy(rank)
