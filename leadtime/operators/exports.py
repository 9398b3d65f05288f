"""CSV exports: the fixed 23-column order layout, its statistics, and the flat summary."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadtime.functions.lifecycle import ALL_DURATION_COLUMNS, MILESTONES
from leadtime.functions.rounding import r2
from leadtime.functions.text import seconds_text, shortest_decimal
from leadtime.sources.tables import latest_version

# Columns of the order export, in file order.
EXPORT_COLUMNS = [
    "order_id",
    "order_number",
    "customer_name",
    "customer_email",
    "product_name",
    "quantity",
    "priority",
    "status",
    *MILESTONES,
    *ALL_DURATION_COLUMNS,
    "sla_breach",
    "breached_stage",
    "bottleneck_stage",
    "created_at",
    "updated_at",
]

# CSV options that keep text as given: quotes doubled, white space kept,
# empty strings written as empty fields.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
}


def export_rows(orders: DataFrame) -> DataFrame:
    """Orders with a total time, newest created first, in the export layout."""
    return export_layout(orders, F.desc("created_at"), F.col("order_id"))


def export_layout(orders: DataFrame, *order: F.Column) -> DataFrame:
    """Orders with a total time in the export layout, sorted only if ``order`` says how.

    Times become 'YYYY-MM-DD HH:MM:SS' text, the flag 'True'/'False', and
    missing labels, priority and status 'N/A'.  ``updated_at`` is taken from
    the orders when present, else it equals ``created_at``.
    """
    updated = F.col("updated_at") if "updated_at" in orders.columns else F.col("created_at")
    rows = orders.where(F.col("total_time").isNotNull()).withColumn("_updated", updated)
    cols = []
    for c in EXPORT_COLUMNS:
        if c in MILESTONES or c == "created_at":
            cols.append(seconds_text(c).alias(c))
        elif c == "updated_at":
            cols.append(seconds_text("_updated").alias(c))
        elif c in ALL_DURATION_COLUMNS:
            cols.append(r2(c).alias(c))
        elif c == "sla_breach":
            cols.append(F.when(F.coalesce(F.col(c), F.lit(False)), F.lit("True")).otherwise(F.lit("False")).alias(c))
        elif c in ("breached_stage", "bottleneck_stage", "priority", "status"):
            cols.append(F.coalesce(F.col(c), F.lit("N/A")).alias(c))
        else:
            cols.append(F.col(c))
    return (rows.orderBy(*order) if order else rows).select(*cols)


def export_stats(rows: DataFrame) -> DataFrame:
    """Counts over exported rows: all, breached, and per priority, status and bottleneck.

    Every row yields one (dimension, value) pair per dimension it belongs
    to, and one grouped count with partial aggregation does the rest.
    """
    pairs = F.array(
        F.struct(F.lit("all").alias("dimension"), F.lit("-").alias("value")),
        F.when(
            F.col("sla_breach") == "True", F.struct(F.lit("breached").alias("dimension"), F.lit("-").alias("value"))
        ),
        F.struct(F.lit("priority").alias("dimension"), F.col("priority").alias("value")),
        F.struct(F.lit("status").alias("dimension"), F.col("status").alias("value")),
        F.struct(F.lit("bottleneck_stage").alias("dimension"), F.col("bottleneck_stage").alias("value")),
    )
    exploded = rows.select(F.inline(F.array_compact(pairs)))
    return exploded.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("orders"))


def summary_rows(summary: DataFrame) -> DataFrame:
    """The one-row order summary as (metric, category, value) text rows."""
    counts = ["total_orders", "completed_orders", "pending_orders", "sla_breaches"]
    decimals = [
        "sla_breach_rate",
        "avg_procurement_time",
        "avg_processing_time",
        "avg_dispatch_time",
        "avg_delivery_time",
        "avg_total_time",
    ]
    items = [F.struct(F.lit(m).alias("metric"), F.lit("-").alias("category"), F.col(m).cast("string").alias("value")) for m in counts]
    items += [
        F.struct(
            F.lit(m).alias("metric"),
            F.lit("-").alias("category"),
            F.coalesce(shortest_decimal(m), F.lit("")).alias("value"),
        )
        for m in decimals
    ]
    scalars = summary.select(F.inline(F.array(*items)))
    stages = summary.select(F.explode("bottleneck_counts").alias("category", "_n")).select(
        F.lit("bottleneck_counts").alias("metric"), "category", F.col("_n").cast("string").alias("value")
    )
    return scalars.unionByName(stages)


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header into the new folder ``path``; never replaces one."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def write_order_export(rows: DataFrame, out_dir: str, now: _dt.datetime | None = None) -> tuple[str, str]:
    """Write the export twice: a timestamped copy and a latest copy.

    The latest copy is the next ``v=<n>`` version under
    ``orders_export_latest``, so earlier exports are kept and readers take the
    highest version.  Fails when no order qualifies.  Returns both paths.
    """
    if rows.isEmpty():
        raise ValueError("no orders with a completed lifecycle to export")
    spark = rows.sparkSession
    stamp = (now or _dt.datetime.now()).strftime("%Y%m%d_%H%M%S_%f")
    stamped = f"{out_dir.rstrip('/')}/orders_export_{stamp}"
    latest_root = f"{out_dir.rstrip('/')}/orders_export_latest"
    write_csv(rows, stamped)
    version = (latest_version(spark, latest_root) or 0) + 1
    latest = f"{latest_root}/v={version}"
    write_csv(rows, latest)
    return stamped, latest

