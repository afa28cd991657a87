"""Logistics and CRM jobs against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from orderlake.plans import crm, crm_sql, logistics, logistics_sql
from tests.oracle import assert_same, duck

CASES = [
    (logistics.run_container_costs, logistics_sql.CONTAINER_COSTS),
    (logistics.run_top_charges, logistics_sql.TOP_CHARGES),
    (logistics.run_landed_cost, logistics_sql.LANDED_COST),
    (logistics.run_container_breakdown, logistics_sql.CONTAINER_BREAKDOWN),
    (logistics.run_agreement_changes, logistics_sql.AGREEMENT_CHANGES),
    (crm.run_flatten_activity_pages, crm_sql.FLATTEN_ACTIVITY_PAGES),
    (crm.run_resolve_link_names, crm_sql.RESOLVE_LINK_NAMES),
    (crm.run_flatten_by_links, crm_sql.FLATTEN_BY_LINKS),
    (crm.run_match_coverage, crm_sql.MATCH_COVERAGE),
]


@pytest.fixture(scope="module")
def con(base):
    return duck(base)


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, base, con, job, query):
    assert_same(job(spark, base), con, query)


def test_link_order_example(spark):
    # Made-up CRM records: two contacts at two accounts, one unknown contact id.
    rows = [
        ("a1-activities", "activities", "Visit", None, None, None, None, None, None,
         ([], ["1-accounts"], ["2-contacts", "9-contacts", "1-contacts"])),
        ("1-contacts", "contacts", "Ann", None, None, None, None, None, None, ([], ["1-accounts"], [])),
        ("2-contacts", "contacts", "Bo", None, None, None, None, None, None, ([], ["2-accounts"], [])),
        ("1-accounts", "accounts", "Zed", None, None, None, None, None, None, None),
        ("2-accounts", "accounts", "Ace", None, None, None, None, None, None, None),
    ]
    from orderlake.sources.tables import SCHEMAS
    df = spark.createDataFrame(rows, SCHEMAS["crm_records"])
    out = crm.flatten_by_links(df).collect()
    assert [(r.contact_names, r.account_names) for r in out] == [("Bo, Ann", "Ace, Zed")]
