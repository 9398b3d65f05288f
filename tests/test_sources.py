"""Inputs other than Parquet, and policy edits."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
import pytest

from leadtime.functions.lifecycle import CODE_DEFAULT_THRESHOLDS, with_threshold
from leadtime.operators import intake
from leadtime.sources.tables import read_json_requests, write_snapshot


def test_json_requests_parse_iso_times_and_feed_the_intake(spark, scratch):
    # Made-up requests for the test.
    rows = [
        {"request_id": 1, "received_at": "2026-05-01T10:05:00", "order_id": 7, "order_number": "ORD-7",
         "customer_name": "Acme", "product_name": "Widget", "quantity": 2,
         "order_placed_at": "2026-05-01T10:00:00", "order_confirmed_at": "2026-05-01T13:30:00.250000"},
        {"request_id": 2, "received_at": "2026-05-01T11:00:00", "order_id": 8, "order_number": "ORD-8",
         "customer_name": "Acme", "product_name": "Widget", "quantity": 1, "order_placed_at": "not a time"},
    ]
    path = os.path.join(scratch, "requests.json")
    with open(path, "w") as fh:
        fh.write("\n".join(json.dumps(r) for r in rows))
    df = read_json_requests(spark, path)
    got = {r.order_id: r for r in intake.order_intake(df).collect()}
    assert got[7].procurement_time == 3.5 and got[7].priority == "normal" and got[7].status == "pending"
    assert got[8].order_placed_at is None


def test_threshold_update_refuses_unknown_stage():
    updated = with_threshold(CODE_DEFAULT_THRESHOLDS, "delivery", 10)
    assert updated["delivery"] == 10.0 and CODE_DEFAULT_THRESHOLDS["delivery"] == 24.0
    with pytest.raises(ValueError):
        with_threshold(CODE_DEFAULT_THRESHOLDS, "packing", 3)


def test_tables_with_long_rows_have_small_row_groups(spark, scratch):
    path = os.path.join(scratch, "long-rows")
    version = write_snapshot(spark.range(100).coalesce(1), path, group_rows=16)
    folder = os.path.join(path, f"v={version}")
    (name,) = (n for n in os.listdir(folder) if n.endswith(".parquet"))
    found = pq.ParquetFile(os.path.join(folder, name)).metadata
    sizes = [found.row_group(i).num_rows for i in range(found.num_row_groups)]
    assert sum(sizes) == 100 and max(sizes) <= 16
