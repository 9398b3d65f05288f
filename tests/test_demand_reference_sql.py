"""Demand jobs against their reference SQL in DuckDB, on regular and odd tables."""

from __future__ import annotations

import pytest

from leadtime.plans import demand, demand_sql
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("name", sorted(demand_sql.REFERENCE_SQL))
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, name, which):
    source = request.getfixturevalue(which)
    got = getattr(demand, name)(spark, source)
    assert_same(got, duck(source), demand_sql.REFERENCE_SQL[name])


@pytest.mark.parametrize("name", ["lag_features", "rolling_features", "calendar_features", "training_split",
                                  "next_step_features"])
def test_small_chunks_give_the_same_features(spark, medium_dir, monkeypatch, name):
    from leadtime.operators import features

    monkeypatch.setattr(features, "CHUNK_ROWS", 37)
    monkeypatch.setattr(demand, "featured", lambda s, d: features.with_split(features.with_features(demand.demand(s, d))))
    got = getattr(demand, name)(spark, medium_dir)
    assert_same(got, duck(medium_dir), demand_sql.REFERENCE_SQL[name])
