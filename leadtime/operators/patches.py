"""Partial updates to stored orders, field by field.

A patch names the fields it sets in ``set_fields``; a listed field with a
null value clears it, an unlisted field is left alone whatever value the
patch carries.  For every order and field the accepted patch with the highest
``(seq, patch_id)`` that lists the field decides it, so arrival order and
replays do not matter.

The fold is one grouped aggregation on ``order_id`` with one ``max_by`` per
field.  ``max_by`` is a declarative aggregate, so each map task folds its own
patches first and a hot order reaches its reducer as one partial row per
task.  The folded patches then meet the orders in one join on ``order_id``,
and the analytics are recomputed with the same projection as at intake.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtime.functions.lifecycle import ALL_DURATION_COLUMNS, MILESTONES
from leadtime.operators.lifecycle import enrich
from leadtime.operators.quality import order_patch_rules, passes, reasons
from leadtime.sources.schemas import ORDER_COLUMNS

# Fields of an order that a patch may set.
PATCHABLE_ORDER_FIELDS = [
    "customer_name",
    "customer_email",
    "product_name",
    "quantity",
    "priority",
    "status",
    *MILESTONES,
]


def checked_patches(patches: DataFrame) -> DataFrame:
    """Distinct patches with ``accepted`` and ``reasons`` from the patch rules."""
    rules = order_patch_rules()
    return patches.dropDuplicates(["patch_id"]).withColumns({"accepted": passes(rules), "reasons": reasons(rules)})


def fold_patches(accepted: DataFrame, fields: list[str] = PATCHABLE_ORDER_FIELDS, key: str = "order_id",
                 order_by: tuple[str, str] = ("seq", "patch_id"), sent: str = "sent_at") -> DataFrame:
    """Per key: for each field the latest listing value as ``struct(v)`` (null when
    no patch lists it), the latest ``sent_at`` and the number of patches."""
    ordering = F.struct(*[F.col(c) for c in order_by])
    aggs = []
    for f in fields:
        listed = F.array_contains(F.col("set_fields"), f)
        aggs.append(F.max_by(F.struct(F.col(f).alias("v")), F.when(listed, ordering)).alias(f"_set_{f}"))
    aggs += [F.max(sent).alias("_last_sent"), F.count(F.lit(1)).alias("_patches")]
    return accepted.groupBy(key).agg(*aggs)


def apply_folded(orders: DataFrame, folded: DataFrame, fields: list[str] = PATCHABLE_ORDER_FIELDS,
                 thresholds: dict[str, float] | None = None,
                 prepare: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Overlay folded patches on the orders and recompute the analytics.

    ``prepare`` runs on the patched rows (``DataFrame.transform``) before the
    analytics are recomputed; ``thresholds`` scores them under another policy.
    """
    joined = orders.join(folded, "order_id", "left")
    patched = joined.withColumns(
        {f: F.when(F.col(f"_set_{f}").isNotNull(), F.col(f"_set_{f}")["v"]).otherwise(F.col(f)) for f in fields}
    ).withColumns(
        {
            "updated_at": F.coalesce(F.col("_last_sent"), F.col("created_at")),
            "patches_applied": F.coalesce(F.col("_patches"), F.lit(0)),
        }
    )
    if prepare:
        patched = patched.transform(prepare)
    rescored = enrich(patched.drop(*ALL_DURATION_COLUMNS, "sla_breach", "breached_stage", "bottleneck_stage"), thresholds)
    return rescored.select(*ORDER_COLUMNS[:14], "updated_at", *ORDER_COLUMNS[14:], "sequence_valid", "patches_applied")


def apply_order_patches(orders: DataFrame, patches: DataFrame, thresholds: dict[str, float] | None = None,
                        prepare: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Stored orders after all accepted patches, with updated_at and patches_applied."""
    accepted = checked_patches(patches).where("accepted")
    return apply_folded(orders, fold_patches(accepted), thresholds=thresholds, prepare=prepare)


def rejected_patches(orders: DataFrame, patches: DataFrame) -> DataFrame:
    """Quarantine rows: patches that break a rule, and orphans naming no order."""
    checked = checked_patches(patches)
    known = orders.select("order_id").withColumn("_known", F.lit(True))
    marked = checked.join(known, "order_id", "left")
    why = F.when(
        F.col("_known").isNull(), F.array_union(F.array(F.lit("order_id:orphan")), F.col("reasons"))
    ).otherwise(F.col("reasons"))
    return marked.where(~F.col("accepted") | F.col("_known").isNull()).withColumn("reasons", why).drop(
        "_known", "accepted"
    )
