"""Order-book jobs against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from orderlake.plans import orderbook as ob
from orderlake.plans import orderbook_sql as sql
from tests.oracle import assert_same, duck

CASES = [
    (ob.run_monthly_totals, sql.MONTHLY_TOTALS),
    (ob.run_order_rollup, sql.ORDER_ROLLUP),
    (ob.run_ghost_audit, sql.GHOST_AUDIT),
    (ob.run_ghost_audit_totals, sql.GHOST_AUDIT_TOTALS),
    (ob.run_current_orders, sql.CURRENT_ORDERS),
    (ob.run_current_line_items, sql.CURRENT_LINE_ITEMS),
    (ob.run_current_fee_items, sql.CURRENT_FEE_ITEMS),
    (ob.run_product_catalog, sql.PRODUCT_CATALOG),
    (ob.run_current_customers, sql.CURRENT_CUSTOMERS),
    (ob.run_current_contacts, sql.CURRENT_CONTACTS),
    (ob.run_distinct_locations, sql.DISTINCT_LOCATIONS),
    (ob.run_monthly_volume, sql.MONTHLY_VOLUME),
    (ob.run_archive_split, sql.ARCHIVE_SPLIT),
    (ob.run_change_log, sql.CHANGE_LOG),
    (ob.run_history_profile, sql.HISTORY_PROFILE),
]


@pytest.fixture(scope="module")
def con(base):
    return duck(base)


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, base, con, job, query):
    assert_same(job(spark, base), con, query)


def test_history_ingest_round_trip(spark, base, con):
    df = ob.run_order_history_ingest(spark, base)
    assert_same(df, con, sql.ORDER_HISTORY_INGEST)


def test_history_ingest_rejects_a_drifted_file(spark, base, tmp_path):
    from orderlake.sources.history import ingest_order_history, read_history
    from orderlake.sources.tables import read_table, table_path
    # A made-up extract whose total is text instead of integer cents.
    bad = read_table(spark, base, "fee_versions").withColumn("total_amount", ob.F.lit("x"))
    bad_path = str(tmp_path / "fees_bad")
    bad.write.parquet(bad_path)
    root = str(tmp_path / "history")
    res = ingest_order_history(spark, {"order_versions": table_path(base, "order_versions"),
                                       "fee_versions": bad_path}, root)
    assert {(r.table, r.accepted) for r in res} == {("order_versions", True), ("fee_versions", False)}
    ingest_order_history(spark, {"order_versions": table_path(base, "order_versions")}, root)
    once = read_table(spark, base, "order_versions").count()
    assert read_history(spark, root + "/order_versions", "order_versions").count() == 2 * once
