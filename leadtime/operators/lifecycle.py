"""Per-order analytics: durations, sequence validity, SLA verdict, bottleneck.

All operators here are projections: one output row per input row, computed
from that row alone.  They never shuffle, so they can run right after a scan
or inside a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadtime.functions.lifecycle import (
    ALL_DURATION_COLUMNS,
    CODE_DEFAULT_THRESHOLDS,
    DURATION_COLUMNS,
    STAGE_NAMES,
    STAGES,
    bottleneck,
    breached_stage,
    duration_columns,
    duration_hours,
    sequence_valid,
)
from leadtime.functions.rounding import r2


def with_durations(df: DataFrame) -> DataFrame:
    """Add the four stage durations and the total in hours, without a validity gate."""
    return df.withColumns(duration_columns())


def enrich(df: DataFrame, thresholds: dict[str, float] | None = None) -> DataFrame:
    """Add sequence_valid, the five durations, sla_breach, breached_stage and bottleneck_stage.

    An order whose milestones are out of sequence keeps its row, but its
    durations and stage labels are null and it counts as not breached.
    ``thresholds`` maps stage to hours (the default policy when omitted); a
    stage it leaves out is never breached.
    """
    policy = CODE_DEFAULT_THRESHOLDS if thresholds is None else thresholds
    valid = sequence_valid()
    raw = duration_columns()
    gated = {c: F.when(F.col("sequence_valid"), raw[c]) for c in ALL_DURATION_COLUMNS}
    stage_durations = {s: F.col(d) for s, _, _, d in STAGES}
    first_breach = breached_stage(policy, stage_durations)
    slowest, _ = bottleneck(stage_durations)
    return (
        df.withColumn("sequence_valid", valid)
        .withColumns(gated)
        .withColumn("breached_stage", first_breach)
        .withColumn("sla_breach", F.col("breached_stage").isNotNull())
        .withColumn("bottleneck_stage", slowest)
    )


def sla_verdict(df: DataFrame, thresholds: dict[str, float] | None = None) -> DataFrame:
    """Add sla_breach and breached_stage from the duration columns present in ``df``."""
    policy = CODE_DEFAULT_THRESHOLDS if thresholds is None else thresholds
    return df.withColumn("breached_stage", breached_stage(policy)).withColumn(
        "sla_breach", F.col("breached_stage").isNotNull()
    )


def bottleneck_of(df: DataFrame) -> DataFrame:
    """Add bottleneck_stage and bottleneck_hours from the stage duration columns."""
    stage, hours = bottleneck()
    return df.withColumns({"bottleneck_stage": stage, "bottleneck_hours": hours})


def bottleneck_shares(df: DataFrame) -> DataFrame:
    """Rank stages by duration, longest first (ties in lifecycle order), and
    give each stage's share of the summed stage time.

    Shares are null when the stage has no duration or the sum is 0.  The
    ranking sorts structs keyed by (-hours, stage index) with ``sort_array``
    after dropping missing stages with ``array_compact``: plain expressions,
    no lambda functions.
    """
    present = F.array_compact(
        F.array(
            *[
                F.when(
                    F.col(d).isNotNull(),
                    F.struct((-F.col(d)).alias("key"), F.lit(i).alias("idx"), F.lit(s).alias("stage"), F.col(d).alias("hours")),
                )
                for i, (s, _, _, d) in enumerate(STAGES)
            ]
        )
    )
    total = F.lit(0.0)
    for d in DURATION_COLUMNS:
        total = total + F.coalesce(F.col(d), F.lit(0.0))
    out = df.withColumns({"_ranked": F.sort_array(present), "stage_sum_hours": total}).withColumns(
        {
            "ranking": F.col("_ranked.stage"),
            "bottleneck_stage": F.get(F.col("_ranked"), 0)["stage"],
            "bottleneck_hours": F.get(F.col("_ranked"), 0)["hours"],
        }
    )
    shares = {
        f"{s}_pct": F.when(F.col("stage_sum_hours") != 0.0, r2(F.col(d) / F.col("stage_sum_hours") * 100.0))
        for s, _, _, d in STAGES
    }
    return out.withColumns(shares).drop("_ranked")


def sla_stage_status(df: DataFrame, thresholds: dict[str, float] | None = None) -> DataFrame:
    """One row per order and stage with a duration: duration, threshold,
    whether it breached and the unrounded margin (positive means late).

    Stages without a threshold get a null threshold and are not breached.
    """
    policy = CODE_DEFAULT_THRESHOLDS if thresholds is None else thresholds
    return df.select("*", F.inline(stage_status_array(policy)))


def stage_status_array(thresholds: dict[str, float] | None = None) -> Column:
    """The per-stage SLA status of one order as an array, in lifecycle order."""
    policy = CODE_DEFAULT_THRESHOLDS if thresholds is None else thresholds
    items = []
    for s, _, _, d in STAGES:
        t = policy.get(s)
        t_col = F.lit(t).cast("double")
        items.append(
            F.when(F.col(d).isNotNull(), F.struct(
                F.lit(s).alias("stage"),
                F.col(d).alias("duration_hours"),
                t_col.alias("threshold_hours"),
                F.coalesce(F.col(d) > t_col, F.lit(False)).alias("breached"),
                (F.col(d) - t_col).alias("margin_hours"),
            ))
        )
    return F.array_compact(F.array(*items))


def overdue_stages(orders: DataFrame, as_of: Column, thresholds: dict[str, float] | None = None) -> DataFrame:
    """Undelivered orders whose current stage has lasted longer than its threshold at ``as_of``.

    The current stage starts at the last milestone that an order has reached,
    even if earlier ones are missing.  ``orders`` carry ``sequence_valid``.
    """
    policy = CODE_DEFAULT_THRESHOLDS if thresholds is None else thresholds
    latest_first = STAGES[::-1]
    stage = F.coalesce(*[F.when(F.col(start).isNotNull(), F.lit(s)) for s, start, _, _ in latest_first])
    hours = F.coalesce(*[F.when(F.col("open_stage") == s, F.lit(policy.get(s)).cast("double")) for s in STAGE_NAMES])
    is_open = F.col("status").isin("pending", "processing") & F.col("delivered_at").isNull() & F.col("sequence_valid")
    return (
        orders.where(is_open)
        .withColumns({"open_stage": stage, "waiting_since": F.coalesce(*[F.col(start) for _, start, _, _ in latest_first])})
        .withColumns({"waiting_hours": duration_hours(F.col("waiting_since"), as_of), "threshold_hours": hours})
        .where(F.col("waiting_hours") > F.col("threshold_hours"))
        .select(
            "order_id", "order_number", "customer_name", "priority", "open_stage", "waiting_since", "waiting_hours",
            "threshold_hours", (F.col("waiting_hours") - F.col("threshold_hours")).alias("margin"),
        )
    )


__all__ = [
    "STAGE_NAMES",
    "bottleneck_of",
    "bottleneck_shares",
    "enrich",
    "overdue_stages",
    "sla_stage_status",
    "sla_verdict",
    "stage_status_array",
    "with_durations",
]
