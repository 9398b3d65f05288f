"""Streams equal their batch jobs across micro-batches, out-of-order files and restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from leadtime.plans import demand as demand_jobs
from leadtime.plans import maintenance, maintenance_sql
from leadtime.plans import orders as order_jobs
from leadtime.sources.tables import read_input
from leadtime.streaming import current
from leadtime.streaming import demand as demand_stream
from leadtime.streaming import orders as order_stream
from tests.oracle import assert_same, duck


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture(scope="module")
def parts(spark):
    """The sf0.01 tables cut into four files each by hash of the key."""
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    out = tempfile.mkdtemp(prefix="leadtime-parts-")
    files = {}
    for name, key in [("order_requests", "request_id"), ("order_patches", "patch_id"), ("demand_records", "record_id")]:
        df = read_input(spark, root, name)
        files[name] = []
        for i in range(4):
            folder = os.path.join(out, name, str(i))
            df.where(F.pmod(F.xxhash64(key), F.lit(4)) == i).coalesce(1).write.parquet(folder)
            files[name] += [os.path.join(folder, f) for f in sorted(os.listdir(folder)) if f.endswith(".parquet")]
    return files


def land(parts, target: str, upto: int) -> None:
    """Land the first ``upto`` files of every table in ``target`` (adding to what is there)."""
    for name, paths in parts.items():
        os.makedirs(os.path.join(target, name), exist_ok=True)
        for i, path in enumerate(paths[:upto]):
            dst = os.path.join(target, name, f"part-{i}.parquet")
            if not os.path.exists(dst):
                os.link(path, dst)


def test_demand_stream_restarts_and_equals_batch(spark, parts):
    landing, work = tempfile.mkdtemp(prefix="leadtime-landing-"), tempfile.mkdtemp(prefix="leadtime-stream-")
    land(parts, landing, 2)
    demand_stream.start_demand_intake(spark, landing, work)
    early = demand_stream.stored_demand(spark, work).count()
    land(parts, landing, 4)
    demand_stream.start_demand_intake(spark, landing, work, max_files=1)
    got = demand_stream.stored_demand(spark, work).where("accepted").select(*demand_jobs.DEMAND_COLUMNS)
    assert 0 < early < got.count()
    assert rows(got) == rows(demand_jobs.demand_intake(spark, landing))
    demand_stream.start_demand_intake(spark, landing, work)
    assert demand_stream.stored_demand(spark, work).where("accepted").count() == got.count()


def test_order_stream_restarts_and_equals_batch(spark, parts):
    landing, work = tempfile.mkdtemp(prefix="leadtime-landing-"), tempfile.mkdtemp(prefix="leadtime-stream-")
    trend = tempfile.mkdtemp(prefix="leadtime-stream-")
    land(parts, landing, 2)
    early = current.order_intake_stream(spark, landing, work).count()
    order_stream.start_daily_trend(spark, landing, trend)
    land(parts, landing, 4)
    got = current.order_intake_stream(spark, landing, work, max_files=1)
    order_stream.start_daily_trend(spark, landing, trend, max_files=1)
    assert 0 < early < got.count()
    assert rows(got) == rows(order_jobs.order_intake(spark, landing))
    daily = order_stream.current_daily(spark, trend)
    assert rows(daily) == rows(order_jobs.daily_order_trend(spark, landing, days=100000))


def test_patch_stream_restarts_and_equals_batch(spark, parts):
    """Half of the updates land before any order; the orders follow in two steps, each after a restart."""
    landing, work = tempfile.mkdtemp(prefix="leadtime-landing-"), tempfile.mkdtemp(prefix="leadtime-stream-")
    os.makedirs(os.path.join(landing, "order_requests"))
    land({"order_patches": parts["order_patches"]}, landing, 2)
    assert current.order_patch_stream(spark, landing, work).count() == 0
    waiting = current.rejected_updates(spark, work).count()
    land({"order_requests": parts["order_requests"]}, landing, 2)
    early = current.order_patch_stream(spark, landing, work)
    assert rows(early) == rows(maintenance.order_patch_apply(spark, landing))
    land(parts, landing, 4)
    got = current.order_patch_stream(spark, landing, work, max_files=1)
    assert rows(got) == rows(maintenance.order_patch_apply(spark, landing))
    quarantine = current.rejected_updates(spark, work)
    assert 0 < quarantine.where(F.array_contains("reasons", "order_id:orphan")).count() < waiting


def test_a_batch_rewrites_only_what_it_touches(spark, parts):
    landing, work = tempfile.mkdtemp(prefix="leadtime-landing-"), tempfile.mkdtemp(prefix="leadtime-stream-")
    land({"order_requests": parts["order_requests"]}, landing, 4)
    os.makedirs(os.path.join(landing, "order_patches"))
    before = current.order_patch_stream(spark, landing, work)
    one = before.orderBy("order_id").first()["order_id"]
    patch = read_input(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "order_patches").limit(1)
    patch = patch.withColumns({"order_id": F.lit(one), "set_fields": F.array(F.lit("status")), "status": F.lit("completed")})
    patch.write.mode("append").parquet(os.path.join(landing, "order_patches"))
    after = current.order_patch_stream(spark, landing, work)
    assert after.where(F.col("order_id") == one).first()["status"] == "completed"
    log = spark.read.parquet(os.path.join(work, "orders"))
    assert [r["order_id"] for r in log.where("version = 1").collect()] == [one]


def test_late_requests_move_orders_between_days(spark):
    """Made-up requests: batch two overturns both an id winner and a number winner."""
    import datetime as dt

    from leadtime.sources.schemas import ORDER_REQUESTS

    def req(rid, oid, number, received, placed):
        row = {f.name: None for f in ORDER_REQUESTS.fields}
        row |= {"request_id": rid, "order_id": oid, "order_number": number, "received_at": received,
                "customer_name": "Acme", "product_name": "Widget", "quantity": 1, "order_placed_at": placed,
                "order_confirmed_at": placed + dt.timedelta(hours=5)}
        return tuple(row[f.name] for f in ORDER_REQUESTS.fields)

    day = dt.datetime(2026, 3, 1, 12)
    first = [req(1, 10, "N-10", day, day), req(2, 20, "N-20", day, day + dt.timedelta(days=1))]
    second = [req(3, 10, "N-10", day - dt.timedelta(hours=1), day + dt.timedelta(days=2)),
              req(4, 30, "N-20", day - dt.timedelta(hours=2), day + dt.timedelta(days=3))]
    landing, work = tempfile.mkdtemp(prefix="leadtime-landing-"), tempfile.mkdtemp(prefix="leadtime-stream-")
    folder = os.path.join(landing, "order_requests")
    spark.createDataFrame(first, ORDER_REQUESTS).coalesce(1).write.parquet(os.path.join(folder, "a"))
    flat = os.path.join(landing, "flat", "order_requests")
    os.makedirs(flat)
    for f in os.listdir(os.path.join(folder, "a")):
        if f.endswith(".parquet"):
            os.link(os.path.join(folder, "a", f), os.path.join(flat, "a.parquet"))
    source = os.path.join(landing, "flat")
    order_stream.start_daily_trend(spark, source, work)
    assert rows(order_stream.current_daily(spark, work)) == rows(order_jobs.daily_order_trend(spark, source, days=9999))
    spark.createDataFrame(second, ORDER_REQUESTS).coalesce(1).write.parquet(os.path.join(folder, "b"))
    for f in os.listdir(os.path.join(folder, "b")):
        if f.endswith(".parquet"):
            os.link(os.path.join(folder, "b", f), os.path.join(flat, "b.parquet"))
    order_stream.start_daily_trend(spark, source, work)
    accepted = {r.order_id: r.order_number for r in current.order_intake_stream(spark, source).collect()}
    assert accepted == {10: "N-10", 30: "N-20"}
    daily = {r.day: r.orders for r in order_stream.current_daily(spark, work).collect()}
    assert daily == {dt.date(2026, 3, 3): 1, dt.date(2026, 3, 4): 1}
    assert rows(order_stream.current_daily(spark, work)) == rows(order_jobs.daily_order_trend(spark, source, days=9999))


def test_updates_and_removals_ahead_of_their_orders_count(spark, parts):
    """All updates and removals land first, the requests after a restart."""
    landing, work = tempfile.mkdtemp(prefix="leadtime-landing-"), tempfile.mkdtemp(prefix="leadtime-stream-")
    os.makedirs(os.path.join(landing, "order_requests"))
    land({"order_patches": parts["order_patches"]}, landing, 4)
    removals = read_input(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"), "removal_requests")
    removals.write.parquet(os.path.join(landing, "removal_requests"))
    assert current.current_orders_stream(spark, landing, work).count() == 0
    land({"order_requests": parts["order_requests"]}, landing, 4)
    got = current.current_orders_stream(spark, landing, work, max_files=2)
    gone = removals.where("kind = 'order'").select("order_id")
    patched = maintenance.order_patch_apply(spark, landing)
    expected = patched.join(gone, "order_id", "left_anti").select(*got.columns)
    assert 0 < expected.count() < patched.count()
    assert rows(got) == rows(expected)
    for view, key in [(current.rejected_requests, "request_id"), (current.rejected_updates, "patch_id")]:
        rejected = view(spark, work)
        assert 0 < rejected.count() == rejected.select(key).distinct().count()


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_current_orders_match_reference_sql(spark, request, which):
    source = request.getfixturevalue(which)
    assert_same(current.current_orders_stream(spark, source), duck(source), maintenance_sql.CURRENT_ORDERS)
