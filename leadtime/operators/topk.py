"""Top-k lists and paging over orders.

A global ``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each
task keeps its own k best rows and only those k rows per task reach the final
merge, so the list never sorts the whole table.  Per-group lists use
``row_number`` under a ``rank <= k`` filter, which Spark plans with a
``WindowGroupLimit`` that also trims each group before the shuffle.
Every sort ends with the key, so ties never make results depend on layout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadtime.functions.lifecycle import DURATION_COLUMNS, STAGE_NAMES, bottleneck


def top_delayed(orders: DataFrame, limit: int = 10) -> DataFrame:
    """Orders with the longest non-null total_time."""
    return orders.where(F.col("total_time").isNotNull()).orderBy(F.desc("total_time"), "order_id").limit(limit)


def top_bottleneck_orders(orders: DataFrame, limit: int = 100) -> DataFrame:
    """Orders that have a bottleneck, longest total first, null totals last."""
    return (
        orders.where(F.col("bottleneck_stage").isNotNull())
        .orderBy(F.desc_nulls_last("total_time"), "order_id")
        .limit(limit)
        .select("order_id", "order_number", "bottleneck_stage", "total_time")
    )


def orders_by_bottleneck(orders: DataFrame, limit: int = 100, stage: str | None = None) -> DataFrame:
    """The slowest orders of each bottleneck stage, ranked within the stage.

    With ``stage`` only that stage is listed; a name outside the four stages
    is an error.
    """
    if stage is not None and stage not in STAGE_NAMES:
        raise ValueError(f"unknown stage {stage!r}; expected one of {STAGE_NAMES}")
    wanted = [stage] if stage is not None else STAGE_NAMES
    w = Window.partitionBy("bottleneck_stage").orderBy(F.desc_nulls_last("total_time"), "order_id")
    ranked = orders.where(F.col("bottleneck_stage").isin(wanted)).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= limit).select(F.col("bottleneck_stage").alias("stage"), "rank", *orders.columns)


def top_breached(orders: DataFrame, limit: int = 100) -> DataFrame:
    """Breached orders, longest total first, with labels and durations."""
    return (
        orders.where(F.col("sla_breach"))
        .orderBy(F.desc_nulls_last("total_time"), "order_id")
        .limit(limit)
        .select(
            "order_id",
            "order_number",
            "breached_stage",
            "bottleneck_stage",
            *DURATION_COLUMNS,
            "total_time",
        )
    )


def recent_breaches(orders: DataFrame, limit: int = 100) -> DataFrame:
    """The most recently created breached orders."""
    return orders.where(F.col("sla_breach")).orderBy(F.desc("created_at"), "order_id").limit(limit)


def severest_bottlenecks(orders: DataFrame, top_n: int = 5) -> DataFrame:
    """Orders ranked by their own bottleneck stage's duration, with the stage sum."""
    _, hours = bottleneck()
    stage_sum = F.lit(0.0)
    for d in DURATION_COLUMNS:
        stage_sum = stage_sum + F.coalesce(F.col(d), F.lit(0.0))
    return (
        orders.where(F.col("bottleneck_stage").isNotNull())
        .select("order_id", "bottleneck_stage", hours.alias("bottleneck_hours"), stage_sum.alias("stage_sum_hours"))
        .orderBy(F.desc("bottleneck_hours"), "order_id")
        .limit(top_n)
    )


def filter_orders(
    orders: DataFrame,
    status: str | None = None,
    sla_breach: bool | None = None,
    bottleneck_stage: str | None = None,
    from_date=None,
    to_date=None,
    skip: int = 0,
    limit: int = 100,
    after: tuple | None = None,
) -> DataFrame:
    """AND of the given filters, newest created first, then one page.

    ``after`` is the ``(created_at, order_id)`` of the last order seen.  The page then starts behind it, and however deep
    it lies, no task keeps more than ``limit`` rows; ``skip`` has to keep all that it passes over.

    Both date bounds are inclusive bounds on order_placed_at.  The filters
    are plain predicates, so on a stored table they reach the Parquet scan.
    """
    cond = F.lit(True)
    if status is not None:
        cond = cond & (F.col("status") == status)
    if sla_breach is not None:
        cond = cond & (F.col("sla_breach") == F.lit(bool(sla_breach)))
    if bottleneck_stage is not None:
        cond = cond & (F.col("bottleneck_stage") == bottleneck_stage)
    if from_date is not None:
        cond = cond & (F.col("order_placed_at") >= F.lit(from_date).cast("timestamp_ntz"))
    if to_date is not None:
        cond = cond & (F.col("order_placed_at") <= F.lit(to_date).cast("timestamp_ntz"))
    if after is not None:
        created, last = F.lit(after[0]).cast("timestamp_ntz"), F.lit(after[1])
        cond = cond & ((F.col("created_at") < created) | ((F.col("created_at") == created) & (F.col("order_id") > last)))
    ordered = orders.where(cond).orderBy(F.desc("created_at"), "order_id")
    if skip:
        ordered = ordered.offset(skip)
    return ordered.limit(limit)
