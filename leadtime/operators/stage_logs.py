"""Stage-log entries: intake, sequential updates, nesting and summaries.

An update that sets ``completed_at`` derives the entry's duration from the
``started_at`` stored *before* that update, so updates cannot be folded
independently per field like order patches.  The rule is still expressible
without collecting an entry's updates into one list: with exact positions
per entry, a running ``last`` over each chunk of updates, seeded with the
last start of the chunks before it, gives every update the start time that
stood before it; the final duration is the one computed by the last update
that could compute one, taken by a partially aggregated ``max_by``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadtime.functions.lifecycle import elapsed_seconds
from leadtime.operators.positions import positions
from leadtime.operators.quality import passes, reasons, stage_entry_rules
from leadtime.sources.schemas import STAGE_LOG_COLUMNS

# Fields of a stage-log entry that an update may set.
PATCHABLE_STAGE_FIELDS = ["status", "started_at", "completed_at", "notes"]


def checked_entries(entries: DataFrame) -> DataFrame:
    """Distinct entries with the default status and ``valid``/``reasons`` from the field rules."""
    rules = stage_entry_rules()
    return (
        entries.dropDuplicates(["log_id"])
        .withColumn("status", F.coalesce(F.col("status"), F.lit("pending")))
        .withColumns({"valid": passes(rules), "reasons": reasons(rules)})
    )


def accept_entries(entries: DataFrame, orders: DataFrame) -> DataFrame:
    """Entries with valid fields whose order exists; creation sets no times."""
    valid = checked_entries(entries).where("valid")
    known = valid.join(orders.select("order_id"), "order_id", "left_semi")
    return known.select(
        "log_id",
        "order_id",
        "stage_name",
        "stage_order",
        "status",
        "notes",
        F.lit(None).cast("timestamp_ntz").alias("started_at"),
        F.lit(None).cast("timestamp_ntz").alias("completed_at"),
        F.lit(None).cast("double").alias("duration_seconds"),
        "created_at",
    )


def rejected_entries(entries: DataFrame, orders: DataFrame) -> DataFrame:
    """Quarantine rows: entries breaking a field rule, and orphans naming no order."""
    checked = checked_entries(entries)
    known = orders.select("order_id").withColumn("_known", F.lit(True))
    marked = checked.join(known, "order_id", "left")
    why = F.when(
        F.col("_known").isNull(), F.concat(F.col("reasons"), F.array(F.lit("order_id:orphan")))
    ).otherwise(F.col("reasons"))
    return marked.where(~F.col("valid") | F.col("_known").isNull()).withColumn("reasons", why).drop("_known", "valid")


def _update_accepted():
    listed_status = F.array_contains(F.col("set_fields"), "status")
    return ~(listed_status & F.col("status").isNull())


def accepted_updates(updates: DataFrame, entries: DataFrame) -> DataFrame:
    """Distinct updates that target a known entry and do not clear the status."""
    distinct = updates.dropDuplicates(["update_id"]).where(_update_accepted())
    return distinct.join(entries.select("log_id"), "log_id", "left_semi")


def rejected_updates(updates: DataFrame, entries: DataFrame) -> DataFrame:
    distinct = updates.dropDuplicates(["update_id"])
    known = entries.select("log_id").withColumn("_known", F.lit(True))
    marked = distinct.join(known, "log_id", "left")
    why = F.array_compact(
        F.array(
            F.when(~_update_accepted(), F.lit("status:missing")),
            F.when(F.col("_known").isNull(), F.lit("log_id:orphan")),
        )
    )
    return marked.withColumn("reasons", why).where(F.size("reasons") > 0).drop("_known")


# Updates per window partition when an entry's updates are scanned in chunks.
UPDATE_CHUNK_ROWS = 4096


def fold_updates(updates: DataFrame) -> DataFrame:
    """Per entry: the final value of each listed field, the derived duration,
    the latest sent_at and the number of applied updates.

    Each update needs the start time that stood before it: the value of the
    last earlier update that listed ``started_at``.  Updates get exact
    positions within their entry, are cut into chunks of
    ``UPDATE_CHUNK_ROWS``, and each chunk starts from the last start listed
    in the chunks before it (a small table of one row per entry and chunk),
    so no window partition exceeds one chunk however many updates an entry
    has.  The fold itself is a partially aggregated ``max_by`` per field.
    """
    placed = positions(updates, "log_id", ["seq", "update_id"])
    placed = placed.withColumn("_chunk", F.floor((F.col("position") - 1) / UPDATE_CHUNK_ROWS))
    listed_start = F.array_contains(F.col("set_fields"), "started_at")
    start = F.when(listed_start, F.struct(F.col("started_at").alias("v")))
    last_in_chunk = placed.where(listed_start).groupBy("log_id", "_chunk").agg(
        F.max_by(F.struct(F.col("started_at").alias("v")), F.col("position")).alias("_last")
    )
    chunks = placed.select("log_id", "_chunk").distinct().join(last_in_chunk, ["log_id", "_chunk"], "left")
    earlier = Window.partitionBy("log_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = chunks.select("log_id", "_chunk", F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))
    within = Window.partitionBy("log_id", "_chunk").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    with_prev = placed.join(carry, ["log_id", "_chunk"]).withColumn(
        "_start_before", F.coalesce(F.last(start, ignorenulls=True).over(within), F.col("_carry"))["v"]
    )
    computes = (
        F.array_contains(F.col("set_fields"), "completed_at")
        & F.col("completed_at").isNotNull()
        & F.col("_start_before").isNotNull()
    )
    ordering = F.struct("seq", "update_id")
    aggs = [
        F.max_by(F.struct(F.col(f).alias("v")), F.when(F.array_contains(F.col("set_fields"), f), ordering)).alias(
            f"_set_{f}"
        )
        for f in PATCHABLE_STAGE_FIELDS
    ]
    aggs += [
        F.max_by(elapsed_seconds("_start_before", "completed_at"), F.when(computes, ordering)).alias("_duration"),
        F.max("sent_at").alias("_last_sent"),
        F.count(F.lit(1)).alias("_updates"),
    ]
    return with_prev.groupBy("log_id").agg(*aggs)


def apply_updates(entries: DataFrame, updates: DataFrame) -> DataFrame:
    """Entries after all accepted updates, with duration_seconds and updated_at."""
    folded = fold_updates(accepted_updates(updates, entries))
    joined = entries.join(folded, "log_id", "left")
    out = joined.withColumns(
        {f: F.when(F.col(f"_set_{f}").isNotNull(), F.col(f"_set_{f}")["v"]).otherwise(F.col(f)) for f in PATCHABLE_STAGE_FIELDS}
    ).withColumns(
        {
            "duration_seconds": F.coalesce(F.col("_duration"), F.col("duration_seconds")),
            "updated_at": F.coalesce(F.col("_last_sent"), F.col("created_at")),
        }
    )
    return out.select(*STAGE_LOG_COLUMNS, "updated_at")


def nest_under_orders(orders: DataFrame, entries: DataFrame) -> DataFrame:
    """Each order with its entries as a list sorted by stage_order then log_id.

    Entries are grouped by order first (one shuffle of the entries), then
    joined to the orders; an order without entries gets an empty list.
    """
    item = F.struct(
        "stage_order",
        "log_id",
        "stage_name",
        "status",
        "started_at",
        "completed_at",
        "duration_seconds",
        "notes",
    )
    nested = entries.groupBy("order_id").agg(F.sort_array(F.collect_list(item)).alias("_stages"))
    stages = F.transform(
        F.coalesce(F.col("_stages"), F.array().cast(nested.schema["_stages"].dataType)),
        lambda x: F.struct(
            x["log_id"].alias("log_id"),
            x["stage_name"].alias("stage_name"),
            x["stage_order"].alias("stage_order"),
            x["status"].alias("status"),
            x["started_at"].alias("started_at"),
            x["completed_at"].alias("completed_at"),
            x["duration_seconds"].alias("duration_seconds"),
            x["notes"].alias("notes"),
        ),
    )
    return orders.join(nested, "order_id", "left").withColumn("stages", stages).drop("_stages")


def timeline(entries: DataFrame, orders: DataFrame) -> DataFrame:
    """Entries of current orders with their 1-based position within the order.

    Positions come from ``leadtime.operators.positions``, so an order with
    very many entries is still numbered across many tasks.
    """
    current = entries.join(orders.select("order_id"), "order_id", "left_semi")
    placed = positions(current, "order_id", ["stage_order", "log_id"]).drop("group_rows")
    return placed.orderBy("order_id", "stage_order", "log_id")


def performance(entries: DataFrame) -> DataFrame:
    """Per stage name: entries, timed entries, duration statistics and outcomes."""
    return entries.groupBy("stage_name").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count("duration_seconds").alias("timed"),
        F.avg("duration_seconds").alias("avg_seconds"),
        F.min("duration_seconds").alias("min_seconds"),
        F.max("duration_seconds").alias("max_seconds"),
        F.count_if(F.coalesce(F.col("status") == "completed", F.lit(False))).alias("completed"),
        F.count_if(F.coalesce(F.col("status") == "failed", F.lit(False))).alias("failed"),
    )


def filter_entries(entries: DataFrame, order_id: int | None = None, stage_name: str | None = None,
                   skip: int = 0, limit: int = 100, after: int | None = None) -> DataFrame:
    """Entries matching the optional filters, by log_id, one page.

    The page starts behind log_id ``after`` if that is given, which costs the same at any depth; ``skip`` doesn't.
    """
    cond = F.lit(True) if after is None else F.col("log_id") > after
    if order_id:
        cond = cond & (F.col("order_id") == F.lit(order_id))
    if stage_name is not None:
        cond = cond & (F.col("stage_name") == stage_name)
    ordered = entries.where(cond).orderBy("log_id")
    if skip:
        ordered = ordered.offset(skip)
    return ordered.limit(limit)
