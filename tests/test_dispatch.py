"""Dispatch jobs against their reference SQL.

The sf0.1 tables are used: the smaller ones have no orders due around the dispatch date.
"""

from __future__ import annotations

import pytest

from orderlake.plans import dispatch, dispatch_sql
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

BIG = data_dir("sf0.1")

CASES = [
    (dispatch.run_orders_due, dispatch_sql.ORDERS_DUE),
    (dispatch.run_linked_orders, dispatch_sql.LINKED_ORDERS),
    (dispatch.run_run_sheet, dispatch_sql.RUN_SHEET),
    (dispatch.run_outbound_orders, dispatch_sql.OUTBOUND_ORDERS),
]


@pytest.fixture(scope="module")
def con():
    return duck(BIG)


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, con, job, query):
    df = job(spark, BIG)
    assert df.count() > 0
    assert_same(df, con, query)


def test_stream_jobs_match_reference_sql(spark, con):
    from orderlake.streaming import dimension_sync, orders_due
    assert_same(orders_due.run_stream_orders_due(spark, BIG), con, dispatch_sql.STREAM_ORDERS_DUE)
    assert_same(dimension_sync.run_stream_dimension_sync(spark, BIG), con, dispatch_sql.STREAM_DIMENSION_SYNC)
