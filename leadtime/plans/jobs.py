"""Jobs that keep tables: they read inputs, compute with the operators, and write.

A warehouse folder holds the kept tables:

* append-only tables (``orders``, ``stage_logs``, ``demand`` and the
  quarantines): each load appends its new rows with ``mode("append")``, and a
  load only ever adds rows whose keys are not stored yet, so rerunning it adds
  nothing;
* versioned tables (``orders_patched``, ``registry``, ``predictions`` and the
  tables after removals): each write is the next ``v=<n>`` snapshot, never an
  overwrite of what readers may be reading.

No job deletes anything; a replaced version stays until an operator prunes it.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadtime.operators import features, intake, patches, stage_logs
from leadtime.operators.forecast import MODELS_AT_ONCE
from leadtime.plans import demand as demand_plans
from leadtime.plans import maintenance
from leadtime.session import fresh_dir
from leadtime.sources.schemas import DEMAND_COLUMNS, ORDER_COLUMNS, STAGE_LOG_COLUMNS
from leadtime.sources.tables import path_exists, read_input, read_snapshot, replace_by_key, write_snapshot


def _table(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


def read_kept(spark: SparkSession, warehouse: str, name: str) -> DataFrame | None:
    """An append-only kept table, or None before its first load."""
    path = _table(warehouse, name)
    return spark.read.parquet(path) if path_exists(spark, path) else None


def _append_new(rows: DataFrame, warehouse: str, name: str, key: str) -> None:
    """Append the rows whose ``key`` is not stored yet."""
    kept = read_kept(rows.sparkSession, warehouse, name)
    new = rows if kept is None else rows.join(kept.select(key), key, "left_anti")
    new.write.mode("append").parquet(_table(warehouse, name))


def run_order_intake(spark: SparkSession, source_dir: str, warehouse: str,
                     thresholds: dict[str, float] | None = None, prepare=None) -> None:
    """Validate landed requests, reject numbers and ids already stored, append
    the accepted enriched orders and quarantine every rejected request.

    A stored order names its request, so a request that was accepted before is
    not mistaken for a duplicate of its own order."""
    landed = read_input(spark, source_dir, "order_requests")
    if prepare:
        landed = landed.transform(prepare)
    stored = read_kept(spark, warehouse, "orders")
    accepted = intake.order_intake(landed, stored, thresholds).select(*ORDER_COLUMNS, "request_id")
    offered = landed if stored is None else landed.join(stored.select("request_id"), "request_id", "left_anti")
    rejected = intake.rejected_requests(offered, stored)
    _append_new(accepted, warehouse, "orders", "order_id")
    _append_new(rejected, warehouse, "order_quarantine", "request_id")


def run_demand_intake(spark: SparkSession, source_dir: str, warehouse: str) -> None:
    """Append accepted demand records not stored yet; quarantine rejected ones with reasons."""
    checked = features.checked_demand(read_input(spark, source_dir, "demand_records"))
    _append_new(checked.where("valid").select(*DEMAND_COLUMNS), warehouse, "demand", "record_id")
    bad = checked.where(~F.col("valid")).select(*DEMAND_COLUMNS, "reasons")
    _append_new(bad, warehouse, "demand_quarantine", "record_id")


def run_demand_reload(spark: SparkSession, source_dir: str, warehouse: str) -> int:
    """Replace the history of every product delivered anew in the next version of ``demand_current``.

    The first version starts from the loaded demand.  Rejected rows are quarantined.
    """
    path = _table(warehouse, "demand_current")
    stored = read_snapshot(spark, path)
    if stored is None:
        stored = read_kept(spark, warehouse, "demand")
    if stored is None:
        raise ValueError("load demand before reloading products")
    current, rejected = features.reloaded_demand(stored, read_input(spark, source_dir, "demand_reloads"))
    version = write_snapshot(current, path)
    _append_new(rejected, warehouse, "reload_quarantine", "record_id")
    return version


def demand_history_reload(spark: SparkSession, source_dir: str) -> DataFrame:
    """The demand table after loading the landed records and then the products delivered anew."""
    warehouse = fresh_dir(spark, "demand-reload")
    run_demand_intake(spark, source_dir, warehouse)
    run_demand_reload(spark, source_dir, warehouse)
    return read_snapshot(spark, _table(warehouse, "demand_current")).select(*DEMAND_COLUMNS)


def run_stage_log_intake(spark: SparkSession, source_dir: str, warehouse: str) -> None:
    """Append entries of known orders with valid fields; quarantine orphans and bad entries."""
    orders = read_kept(spark, warehouse, "orders")
    if orders is None:
        raise ValueError("load orders before stage-log entries")
    entries = read_input(spark, source_dir, "stage_entries")
    accepted = stage_logs.accept_entries(entries, orders).select(*STAGE_LOG_COLUMNS)
    _append_new(accepted, warehouse, "stage_logs", "log_id")
    _append_new(stage_logs.rejected_entries(entries, orders), warehouse, "stage_log_quarantine", "log_id")


def run_order_patches(spark: SparkSession, source_dir: str, warehouse: str,
                      thresholds: dict[str, float] | None = None, prepare=None) -> int:
    """Write the patched orders as a new version; quarantine orphan and rejected patches.

    The fold keeps the latest listing patch per field, so replaying the same
    patches gives the same version content.
    """
    orders = read_kept(spark, warehouse, "orders")
    if orders is None:
        raise ValueError("load orders before applying patches")
    landed = read_input(spark, source_dir, "order_patches")
    patched = patches.apply_order_patches(orders, landed, thresholds, prepare)
    version = write_snapshot(
        patched.select(*ORDER_COLUMNS[:14], "updated_at", *ORDER_COLUMNS[14:]), _table(warehouse, "orders_patched")
    )
    _append_new(patches.rejected_patches(orders, landed), warehouse, "patch_quarantine", "patch_id")
    return version


def run_stage_log_updates(spark: SparkSession, source_dir: str, warehouse: str) -> int:
    """Write the updated stage-log table as a new version; quarantine orphan and rejected updates."""
    entries = read_kept(spark, warehouse, "stage_logs")
    if entries is None:
        raise ValueError("load stage-log entries before applying updates")
    updates = read_input(spark, source_dir, "stage_updates")
    version = write_snapshot(stage_logs.apply_updates(entries, updates), _table(warehouse, "stage_logs_updated"))
    _append_new(stage_logs.rejected_updates(updates, entries), warehouse, "stage_update_quarantine", "update_id")
    return version


def run_removals(spark: SparkSession, source_dir: str, warehouse: str) -> tuple[int, int]:
    """Write orders without removed orders and stage logs without removed or cascaded entries."""
    orders = read_kept(spark, warehouse, "orders")
    entries = read_kept(spark, warehouse, "stage_logs")
    if orders is None or entries is None:
        raise ValueError("load orders and stage-log entries before removals")
    order_ids, log_ids = maintenance.removal_targets(spark, source_dir)
    kept_orders = orders.join(order_ids, "order_id", "left_anti")
    kept_entries = entries.join(order_ids, "order_id", "left_anti").join(log_ids, "log_id", "left_anti")
    return (
        write_snapshot(kept_orders, _table(warehouse, "orders_after_removal")),
        write_snapshot(kept_entries, _table(warehouse, "stage_logs_after_removal")),
    )


def run_model_training(spark: SparkSession, source_dir: str, warehouse: str,
                       trained_at: _dt.datetime | None = None) -> int:
    """Train every product and write the registry, replacing earlier models of those products."""
    path = _table(warehouse, "registry")
    fresh = demand_plans.registry(spark, source_dir, trained_at)
    current = replace_by_key(read_snapshot(spark, path), fresh, "product_id", demand_plans.histories(spark, source_dir))
    return write_snapshot(current, path, group_rows=MODELS_AT_ONCE)


def run_forecast(spark: SparkSession, warehouse: str, horizon: int = 30) -> int:
    """Forecast every trained product of the registry and replace their stored predictions."""
    models = read_snapshot(spark, _table(warehouse, "registry"))
    if models is None:
        raise ValueError("train models before forecasting")
    rows = demand_plans.trained_forecast(models, horizon).withColumn(
        "created_at", F.lit(_dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)).cast("timestamp_ntz")
    )
    rows = rows.select(
        "product_id", "forecast_date", "predicted_demand", "confidence_lower", "confidence_upper", "model_version",
        "horizon_days", "created_at",
    )
    path = _table(warehouse, "predictions")
    return write_snapshot(replace_by_key(read_snapshot(spark, path), rows, "product_id", models.where("status = 'trained'")), path)


def run_model_retirement(spark: SparkSession, source_dir: str, warehouse: str) -> DataFrame:
    """Retire requested models; drop predictions only of products that had a model."""
    reg_path, pred_path = _table(warehouse, "registry"), _table(warehouse, "predictions")
    models = read_snapshot(spark, reg_path)
    predictions = read_snapshot(spark, pred_path)
    if models is None:
        raise ValueError("no registry to retire models from")
    report = demand_plans.model_retirement(spark, source_dir, models, predictions if predictions is not None else
                                           spark.createDataFrame([], "product_id string"))
    retired = report.where("had_model").select("product_id")
    write_snapshot(models.join(retired, "product_id", "left_anti"), reg_path, group_rows=MODELS_AT_ONCE)
    if predictions is not None:
        write_snapshot(predictions.join(retired, "product_id", "left_anti"), pred_path)
    return report


def run_record_checks(spark: SparkSession, source_dir: str, warehouse: str) -> None:
    """Write the record contract report split into accepted and quarantined rows."""
    report = maintenance.record_contract_checks(spark, source_dir)
    keyed = report.withColumn("record_key", F.concat_ws(":", "source", F.col("record_id").cast("string")))
    _append_new(keyed.where("accepted"), warehouse, "records_accepted", "record_key")
    _append_new(keyed.where(~F.col("accepted")), warehouse, "records_quarantined", "record_key")
