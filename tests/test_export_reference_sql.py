"""Exports against their reference SQL in DuckDB."""

from __future__ import annotations

import pytest

from leadtime.plans import exports, order_sql
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_orders_csv_export(spark, request, which):
    source = request.getfixturevalue(which)
    assert_same(exports.orders_csv_export(spark, source), duck(source), order_sql.ORDERS_CSV_EXPORT, ordered=True)


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_export_stats(spark, request, which):
    source = request.getfixturevalue(which)
    assert_same(exports.export_stats(spark, source), duck(source), order_sql.EXPORT_STATS)


@pytest.mark.parametrize("which", ["medium_dir", "odd_dir"])
def test_summary_csv_export(spark, request, which):
    source = request.getfixturevalue(which)
    assert_same(exports.summary_csv_export(spark, source), duck(source), order_sql.SUMMARY_CSV_EXPORT)
