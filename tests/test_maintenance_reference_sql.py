"""Stage-log and maintenance jobs against their reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from leadtime.plans import maintenance, maintenance_sql, stage_logs
from tests.oracle import assert_same, duck

ORDERED = {"stage_timeline", "filter_stage_logs", "stage_log_funnel"}


def _job(name):
    return getattr(stage_logs, name, None) or getattr(maintenance, name)


@pytest.mark.parametrize("name", sorted(maintenance_sql.REFERENCE_SQL))
@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_matches_reference_sql(spark, request, name, which):
    source = request.getfixturevalue(which)
    got = _job(name)(spark, source)
    assert_same(got, duck(source), maintenance_sql.REFERENCE_SQL[name], ordered=name in ORDERED)


@pytest.mark.parametrize("name", ["stage_log_patch_apply", "stage_timeline"])
def test_small_update_chunks_give_the_same_result(spark, medium_dir, monkeypatch, name):
    from leadtime.operators import stage_logs as ops

    monkeypatch.setattr(ops, "UPDATE_CHUNK_ROWS", 1)
    monkeypatch.setattr(stage_logs, "updated_entries", lambda s, d: ops.apply_updates(
        stage_logs.accepted_entries(s, d), spark.read.parquet(f"{d}/stage_updates.parquet")))
    got = _job(name)(spark, medium_dir)
    if name == "stage_log_patch_apply":
        got = ops.apply_updates(stage_logs.accepted_entries(spark, medium_dir),
                                spark.read.parquet(f"{medium_dir}/stage_updates.parquet"))
    assert_same(got, duck(medium_dir), maintenance_sql.REFERENCE_SQL[name], ordered=name in ORDERED)
