"""Jobs that keep tables: reruns add nothing, rejects are quarantined, exports read back."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from leadtime.operators import exports
from leadtime.plans import demand as demand_jobs
from leadtime.plans import exports as export_jobs
from leadtime.plans import jobs
from leadtime.plans import orders as order_jobs
from leadtime.sources.tables import read_snapshot


def test_order_intake_rerun_adds_nothing(spark, medium_dir, scratch):
    jobs.run_order_intake(spark, medium_dir, scratch)
    stored = spark.read.parquet(os.path.join(scratch, "orders"))
    first = stored.count()
    assert first == order_jobs.order_intake(spark, medium_dir).count()
    held_back = spark.read.parquet(os.path.join(scratch, "order_quarantine")).count()
    jobs.run_order_intake(spark, medium_dir, scratch)
    assert spark.read.parquet(os.path.join(scratch, "orders")).count() == first
    quarantine = spark.read.parquet(os.path.join(scratch, "order_quarantine"))
    assert quarantine.count() == held_back
    assert quarantine.where(F.size("reasons") == 0).count() == 0
    assert quarantine.select("request_id").distinct().count() == quarantine.count()
    reasons = {r for row in quarantine.select("reasons").collect() for r in row.reasons}
    assert "order_number:duplicate" in reasons or "order_id:duplicate" in reasons


def test_stage_logs_patches_and_removals(spark, medium_dir, scratch):
    jobs.run_order_intake(spark, medium_dir, scratch)
    jobs.run_stage_log_intake(spark, medium_dir, scratch)
    jobs.run_stage_log_intake(spark, medium_dir, scratch)
    logs = spark.read.parquet(os.path.join(scratch, "stage_logs"))
    assert logs.count() == logs.select("log_id").distinct().count()
    orphans = spark.read.parquet(os.path.join(scratch, "stage_log_quarantine"))
    assert orphans.where(F.array_contains("reasons", "order_id:orphan")).count() > 0
    v1 = jobs.run_order_patches(spark, medium_dir, scratch)
    v2 = jobs.run_order_patches(spark, medium_dir, scratch)
    a = read_snapshot(spark, os.path.join(scratch, "orders_patched"))
    assert v2 == v1 + 1
    first = spark.read.parquet(os.path.join(scratch, "orders_patched", f"v={v1}"))
    assert sorted(map(repr, first.collect())) == sorted(map(repr, a.collect()))
    assert jobs.run_stage_log_updates(spark, medium_dir, scratch) == 1
    orders_v, logs_v = jobs.run_removals(spark, medium_dir, scratch)
    remaining = read_snapshot(spark, os.path.join(scratch, "orders_after_removal"))
    removed = spark.read.parquet(os.path.join(medium_dir, "removal_requests.parquet")).where("kind = 'order'")
    assert remaining.join(removed.select("order_id"), "order_id").count() == 0
    assert (orders_v, logs_v) == (1, 1)


def test_demand_intake_rerun_and_quarantine(spark, medium_dir, scratch):
    jobs.run_demand_intake(spark, medium_dir, scratch)
    jobs.run_demand_intake(spark, medium_dir, scratch)
    stored = spark.read.parquet(os.path.join(scratch, "demand"))
    assert stored.count() == demand_jobs.demand_intake(spark, medium_dir).count()
    bad = spark.read.parquet(os.path.join(scratch, "demand_quarantine"))
    assert bad.count() == bad.select("record_id").distinct().count()


def test_registry_and_predictions_replace_by_product(spark, medium_dir, scratch):
    at = dt.datetime(2026, 7, 1)
    assert jobs.run_model_training(spark, medium_dir, scratch, at) == 1
    assert jobs.run_forecast(spark, scratch, horizon=7) == 1
    preds = read_snapshot(spark, os.path.join(scratch, "predictions"))
    trained = read_snapshot(spark, os.path.join(scratch, "registry")).where("status = 'trained'").count()
    assert preds.count() == 7 * trained
    assert jobs.run_forecast(spark, scratch, horizon=3) == 2
    assert read_snapshot(spark, os.path.join(scratch, "predictions")).count() == 3 * trained
    report = jobs.run_model_retirement(spark, medium_dir, scratch)
    retired = [r.product_id for r in report.collect() if r.had_model]
    left = read_snapshot(spark, os.path.join(scratch, "predictions"))
    assert left.where(F.col("product_id").isin(retired)).count() == 0


def test_order_export_reads_back(spark, medium_dir, scratch):
    stamped, latest = export_jobs.run_order_export(spark, medium_dir, scratch)
    expected = export_jobs.orders_csv_export(spark, medium_dir).collect()
    for folder in (stamped, latest):
        parts = sorted(glob.glob(os.path.join(folder, "part-*.csv")))
        got = []
        for p in parts:
            with open(p, newline="", encoding="utf-8") as fh:
                reader = csv.reader(fh)
                header = next(reader)
                got += list(reader)
        assert header == exports.EXPORT_COLUMNS
        assert len(got) == len(expected)
        want = [["" if v is None else (str(v) if not isinstance(v, float) else repr(v)) for v in r] for r in expected]
        assert got == want
    assert any(r.customer_name != r.customer_name.strip() for r in expected if r.customer_name)


def test_empty_export_fails(spark, medium_dir, scratch):
    rows = export_jobs.orders_csv_export(spark, medium_dir).where(F.lit(False))
    try:
        exports.write_order_export(rows, scratch)
    except ValueError:
        return
    raise AssertionError("an empty export must fail")


def test_summary_export(spark, medium_dir, scratch):
    path = export_jobs.run_summary_export(spark, medium_dir, scratch)
    lines = []
    for p in sorted(glob.glob(os.path.join(path, "part-*.csv"))):
        with open(p, newline="") as fh:
            lines += list(csv.reader(fh))[1:]
    metrics = {(m, c): v for m, c, v in lines}
    summary = order_jobs.order_summary(spark, medium_dir).collect()[0]
    assert metrics[("total_orders", "-")] == str(summary.total_orders)
    assert float(metrics[("avg_total_time", "-")]) == summary.avg_total_time
    assert {c for m, c in metrics if m == "bottleneck_counts"} == set(summary.bottleneck_counts)
