"""Plans that must not move or keep whole tables, and tables that survive failed and simultaneous builds."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from leadtime.operators import stage_logs, topk
from leadtime.plans import demand, kept, orders
from leadtime.plans import stage_logs as stage_log_jobs
from leadtime.sources import tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_picks_orders_before_moving_them(spark, medium_dir):
    some = [r["order_id"] for r in orders.stored_orders(spark, medium_dir).limit(3).collect()]
    found = orders.lookup_by_id(spark, medium_dir, spark.createDataFrame([(i,) for i in [*some, some[0], -1, None]], "id long"))
    assert "LeftSemi" in plan(found)
    assert {r["requested_id"]: r["found"] for r in found.collect()} == dict.fromkeys(some, True) | {-1: False}


def test_pages_by_last_key_equal_pages_by_number(spark, medium_dir):
    rows = orders.stored_orders(spark, medium_dir)
    by_number = [r["order_id"] for r in topk.filter_orders(rows, skip=40, limit=40).collect()]
    last = topk.filter_orders(rows, limit=40).collect()[-1]
    page = topk.filter_orders(rows, limit=40, after=(last["created_at"], last["order_id"]))
    assert [r["order_id"] for r in page.collect()] == by_number
    assert "limit=40" in plan(page)
    entries = stage_log_jobs.accepted_entries(spark, medium_dir)
    ids = [r["log_id"] for r in stage_logs.filter_entries(entries, limit=30).collect()]
    assert [r["log_id"] for r in stage_logs.filter_entries(entries, limit=20, after=ids[9]).collect()] == ids[10:]


def test_policies_meet_only_a_small_table(spark, medium_dir):
    policies = orders.policy_thresholds(spark, medium_dir)
    cells = orders.between_thresholds(orders.stored_orders(spark, medium_dir), policies)
    assert cells.count() <= (policies.count() + 2) ** 4 and cells.count() < 700
    assert cells.agg(F.sum("_orders")).first()[0] == orders.stored_orders(spark, medium_dir).count()


def test_a_failed_build_shows_its_error_and_leaves_nothing(spark, small_dir):
    with pytest.raises(Exception, match="no_such_column"):
        kept.kept(spark, "broken", small_dir, ["sla_policies"], lambda: spark.range(3).select("no_such_column"))
    assert kept.kept(spark, "broken", small_dir, ["sla_policies"], lambda: spark.range(3)).count() == 3


def test_simultaneous_builds_give_one_table(spark, small_dir):
    with ThreadPoolExecutor(4) as pool:
        tables = list(pool.map(lambda _: kept.kept(spark, "contested", small_dir, ["sla_policies"], lambda: spark.range(1000)).count(), range(4)))
    assert tables == [1000] * 4
    assert kept.kept(spark, "contested", small_dir, ["sla_policies"], lambda: spark.range(5)).count() == 1000


def test_backtest_against_the_standin(spark, medium_dir):
    got = {r["product_id"]: r for r in demand.forecast_accuracy_backtest(spark, medium_dir).collect()}
    standin = {r["product_id"]: r for r in demand.forecast_metrics(spark, medium_dir).collect()}
    assert got.keys() == standin.keys()
    for product, row in got.items():
        same = standin[product]
        assert (row["eval_set"], row["eval_rows"], row["standin_mae"], row["standin_rmse"], row["standin_mape"]) == tuple(
            same[c] for c in ("eval_set", "eval_rows", "mae", "rmse", "mape"))
        assert row["model_rmse"] >= row["model_mae"] >= 0
        assert row["model_better"] == (row["model_mae"] < row["standin_mae"])


def test_stored_models_and_forecasts_are_replaced_without_computing_new_ones_twice(spark, medium_dir, monkeypatch):
    demand.prediction_store_update(spark, medium_dir)
    plans, write = [], demand.write_snapshot
    monkeypatch.setattr(demand, "write_snapshot", lambda df, *args, **more: plans.append(plan(df)) or write(df, *args, **more))
    demand.forecast_run(spark, medium_dir)
    trained, predicted = plans
    # Whole products, blocks of trees, and the blocks joined.
    assert trained.count("FlatMapGroupsInPandas") == 3
    assert predicted.count("MapInPandas") == 1
    assert "SortMergeJoin" not in predicted


def test_stage_logs_do_not_wait_for_whole_orders(spark, medium_dir, scratch):
    requests = orders.requests(spark, medium_dir)
    requests.write.parquet(f"{scratch}/order_requests")
    for name in ("stage_entries", "stage_updates"):
        tables.read_input(spark, medium_dir, name).write.parquet(f"{scratch}/{name}")
    got = stage_log_jobs.stage_logs_with_order(spark, scratch)
    names = orders.known_orders(spark, scratch)
    assert not kept.is_kept(spark, "orders", scratch, ["order_requests"])
    same = orders.stored_orders(spark, scratch).select(*orders.ORDER_NAMES)
    assert names.count() == same.count() > 0 and names.exceptAll(same).isEmpty()
    assert got.exceptAll(stage_log_jobs.stage_logs_with_order(spark, scratch)).isEmpty()
