"""Forecast and pricing jobs against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from orderlake.plans import forecast as fc
from orderlake.plans import forecast_sql as fsql
from orderlake.plans import pricing as pr
from orderlake.plans import pricing_sql as psql
from tests.oracle import assert_same, duck

CASES = [
    (fc.run_fiscal_calendar, fsql.FISCAL_CALENDAR),
    (fc.run_fiscal_actuals, fsql.FISCAL_ACTUALS),
    (fc.run_forecast_vs_actual, fsql.FORECAST_VS_ACTUAL),
    (fc.run_forecast_vs_actual_by_product, fsql.FORECAST_VS_ACTUAL_BY_PRODUCT),
    (fc.run_quarter_review, fsql.QUARTER_REVIEW),
    (fc.run_forecast_actual_ledger, fsql.FORECAST_ACTUAL_LEDGER),
    (pr.run_normalize_product_names, psql.NORMALIZE_PRODUCT_NAMES),
    (pr.run_exclude_names, psql.EXCLUDE_NAMES),
    (pr.run_match_products, psql.MATCH_PRODUCTS),
    (pr.run_cost_inputs, psql.COST_INPUTS),
    (pr.run_margin_check, psql.MARGIN_CHECK),
    (pr.run_last_invoiced_price, psql.LAST_INVOICED_PRICE),
    (pr.run_peer_last_prices, psql.PEER_LAST_PRICES),
    (pr.run_peer_median, psql.PEER_MEDIAN),
    (pr.run_invoice_history, psql.INVOICE_HISTORY),
    (pr.run_invoice_stats, psql.INVOICE_STATS),
    (pr.run_price_trend, psql.PRICE_TREND),
    (pr.run_customer_product_history, psql.CUSTOMER_PRODUCT_HISTORY),
    (pr.run_product_history, psql.PRODUCT_HISTORY),
    (pr.run_top_customers, psql.TOP_CUSTOMERS),
    (pr.run_top_by_amount, psql.TOP_BY_AMOUNT),
]


@pytest.fixture(scope="module")
def con(base):
    return duck(base)


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, base, con, job, query):
    assert_same(job(spark, base), con, query)


def test_approximate_median_is_near_the_exact_rank(spark, base):
    exact = {r.item_id: r for r in pr.run_peer_median(spark, base).collect()}
    lines = pr.matched_lines(pr._lines(spark, base), pr._costs(spark, base))
    approx = pr.run_peer_median_approx(spark, base).collect()
    assert len(approx) == len(exact)
    prices = {}
    recent = lines.filter("unit_price IS NOT NULL AND txn_date >= DATE '2025-05-19'")
    for r in recent.select("matched_item_id", "unit_price").collect():
        prices.setdefault(r.matched_item_id, []).append(r.unit_price)
    for a in approx:
        e = exact[a.item_id]
        assert a.n_lines == e.n_lines
        if e.n_lines == 0:
            assert a.median_unit_price is None
            continue
        ps = sorted(prices[a.item_id])
        tol = max(1, int(0.01 * len(ps)))
        lo = ps.index(e.median_unit_price)
        assert a.median_unit_price in ps
        ranks = [i for i, p in enumerate(ps) if p == a.median_unit_price]
        assert any(abs(i - lo) <= tol or ps[i] == ps[lo] for i in ranks)
