"""Model behaviour: the forest and linear fits, the registry, and the recursive forecast."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadtime.operators import features
from leadtime.plans import demand as demand_jobs
from leadtime.sources.schemas import DEMAND_RECORDS


_IDS = iter(range(1, 10**9))


def series_rows(product: str, values: list[float], start=dt.datetime(2025, 1, 1)):
    """Daily demand rows of one made-up product, one per value."""
    out = []
    for i, v in enumerate(values):
        out.append((next(_IDS), product, "name", None, start + dt.timedelta(days=i), float(v),
                    None, None, start + dt.timedelta(days=i)))
    return out


@pytest.fixture(scope="module")
def toy_demand(spark):
    """Three made-up products: a linear trend (140 days), a constant (50 days) and a short one (20)."""
    rows = (
        series_rows("trend", [10 + 0.5 * i for i in range(140)])
        + series_rows("flat", [7.0] * 50)
        + series_rows("short", list(range(20)))
    )
    return spark.createDataFrame(rows, DEMAND_RECORDS)


def test_next_step_with_short_history(spark):
    hist = spark.createDataFrame(
        [("p", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 2), [10.0, 20.0])],
        "product_id string, base_date timestamp_ntz, last_date timestamp_ntz, demand_tail array<double>",
    )
    r = features.next_step(hist).collect()[0]
    assert (r.lag_1, r.lag_7, r.lag_30, r.rolling_mean_7, r.rolling_mean_30, r.rolling_std_7) == (
        20.0, 15.0, 15.0, 15.0, 15.0, 5.0)
    assert r.days_since_start == 2 and r.target_date == dt.datetime(2026, 1, 3)


@pytest.mark.parametrize("n,split", [(29, (0, 0)), (30, (0, 0)), (31, (1, 0)), (104, (59, 15)), (105, (60, 15))])
def test_training_split_boundaries(spark, n, split):
    df = spark.createDataFrame(series_rows("p", list(range(n))), DEMAND_RECORDS)
    row = features.eligibility(df).collect()[0]
    assert (row.train_rows, row.test_rows) == split
    expected = "insufficient_history" if n <= 30 else ("forest" if split[0] >= 60 else "linear")
    assert row.estimator == expected


def test_forecast_run_statuses(spark, medium_dir):
    got = {r.product_id: r for r in demand_jobs.forecast_run(spark, medium_dir).collect()}
    assert got and all(r.status in {"forecast", "invalid_horizon", "unknown_product", "insufficient_history"}
                       for r in got.values())
    for r in got.values():
        if r.status == "forecast":
            assert r.days == r.horizon_days and r.total_predicted_demand is not None
        else:
            assert r.days == 0 and r.total_predicted_demand is None


def test_hot_product_positions_are_exact_and_spread(spark):
    rows = series_rows("hot", [float(i % 17) for i in range(3000)]) + series_rows("cold", [1.0] * 40)
    df = spark.createDataFrame(rows, DEMAND_RECORDS)
    placed = features.series_positions(df, partitions=6)
    hot = placed.where("product_id = 'hot'")
    got = [r.position for r in hot.orderBy("record_date", "record_id").collect()]
    assert got == list(range(1, 3001))
    assert {r.records for r in hot.select("records").distinct().collect()} == {3000}
    parts = df.repartitionByRange(6, "product_id", "record_date", "record_id").where(
        "product_id = 'hot'").select(F.spark_partition_id().alias("p")).distinct().count()
    assert parts > 1
