"""Export jobs: the order CSV export, its statistics and the flat summary CSV."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadtime.operators import exports, reports
from leadtime.plans.orders import stored_orders
from leadtime.sources.tables import latest_version


def orders_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders with a completed lifecycle in the 23-column export layout, newest first."""
    return exports.export_rows(stored_orders(spark, source_dir))


def export_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return exports.export_stats(exports.export_layout(stored_orders(spark, source_dir)))


def summary_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    return exports.summary_rows(reports.summary(stored_orders(spark, source_dir)))


def run_order_export(spark: SparkSession, source_dir: str, out_dir: str) -> tuple[str, str]:
    """Write the order export as a timestamped and a latest CSV folder under ``out_dir``."""
    return exports.write_order_export(orders_csv_export(spark, source_dir), out_dir)


def run_summary_export(spark: SparkSession, source_dir: str, out_dir: str) -> str:
    """Write the flat summary as the next version of ``analytics_summary`` under ``out_dir``."""
    root = f"{out_dir.rstrip('/')}/analytics_summary"
    path = f"{root}/v={(latest_version(spark, root) or 0) + 1}"
    exports.write_csv(summary_csv_export(spark, source_dir), path)
    return path
