"""Invoice drafts, the billing gap, month ends and account activity on made-up rows and against reference SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from orderlake.plans import billing, billing_sql, crm, crm_sql, month_ends, month_ends_sql
from orderlake.sources.tables import SCHEMAS
from tests.conftest import data_dir
from tests.oracle import assert_same, duck


def day(month: int, d: int) -> dt.datetime:
    return dt.datetime(2025, month, d, 12)


def table(spark, name: str, *rows: dict):
    """A table of the declared schema; columns that a row leaves out are null."""
    schema = spark.createDataFrame([], SCHEMAS[name]).schema
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("job, sql", [(crm.run_account_activity, crm_sql.ACCOUNT_ACTIVITY), (billing.run_billing_gap, billing_sql.BILLING_GAP),
                                      (billing.run_invoice_drafts, billing_sql.INVOICE_DRAFTS),
                                      (month_ends.run_month_end_orders, month_ends_sql.MONTH_END_ORDERS)])
def test_jobs_equal_reference_sql(spark, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), duck(data_dir(folder)), sql)


@pytest.fixture(scope="module")
def book(spark):
    order = lambda i, state="complete", customer="c1": dict(
        id=i, order_number=i.upper(), state=state, customer_id=customer, fulfillment_date=dt.date(2025, 3, 9), updated_at=day(3, 5), synced_at=day(3, 5))
    line = lambda i, o, cents, synced=6: dict(id=i, order_id=o, product_name="Rice", variant_name="5kg", variant_sku="R5", unit_quantity="2",
                                              subtotal_amount=cents, tax_amount=10, total_amount=cents + 10, updated_at=day(3, 4), synced_at=day(3, synced))
    fee = dict(order_id="o1", description=" Freight ", subtotal_amount=500, total_amount=550, updated_at=day(3, 1), synced_at=day(3, 1))
    value = lambda i, kind, key, v: dict(id=f"{i}-{key}", owner_id=i, type=kind, key=key, value=v, updated_at=day(3, 1), synced_at=day(3, 1))
    return [
        table(spark, "order_versions", order("o1"), order("o2"), order("o3", customer="c2"), order("o4", " Complete"), order("o5", "open")),
        # The second line was last synced before its order's last edit, so it has been removed.
        table(spark, "line_versions", line("l2", "o1", 1000), line("l1", "o1", 700), line("l3", "o1", 9900, 4), line("l4", "o2", 100), line("l5", "o3", 100)),
        table(spark, "fee_versions", fee | {"id": "f1"}),
        table(spark, "customer_versions", *[dict(id=c, name=c, updated_at=day(1, 1), synced_at=day(1, 1)) for c in ("c1", "c2")]),
        table(spark, "attribute_versions", value("c1", "customer", "accounting-customer-id", '" 7 "'), value("o2", "order", "accounting-invoice-id", '"INV-1"'),
              value("o3", "order", "accounting-invoice-id", '" "'))]


def test_drafts_list_live_lines_then_fees_and_name_what_is_missing(book):
    found = {r["order_id"]: r for r in billing.invoice_drafts(*book).collect()}
    assert set(found) == {"o1", "o3", "o4"}
    assert [(x["kind"], x["id"], x["description"], x["subtotal"], x["tax"]) for x in found["o1"]["lines"]] == [
        ("product", "l1", "Rice 5kg", Decimal("7.00"), Decimal("0.10")), ("product", "l2", "Rice 5kg", Decimal("10.00"), Decimal("0.10")),
        ("fee", "f1", "Freight", Decimal("5.00"), Decimal("0.50"))]
    assert (found["o1"]["total"], found["o1"]["missing"]) == (Decimal("22.70"), [])
    assert (found["o3"]["missing"], found["o4"]["missing"], found["o4"]["total"]) == (["customer"], ["lines"], Decimal("0.00"))


def test_gap_sets_orders_before_tax_against_invoices(spark, book):
    sold = table(spark, "invoice_lines", dict(line_id=1, customer_id=7, txn_date=dt.date(2025, 3, 30), amt=20.5),
                 dict(line_id=2, customer_id=7, txn_date=dt.date(2025, 3, 31), amt=-0.5), dict(line_id=3, customer_id=8, txn_date=dt.date(2025, 4, 1), amt=3.0))
    assert sorted(map(tuple, billing.billing_gap(*book, sold).collect()), key=str) == [
        (7, "2025-03", 3, 23.0, 20.0, -3.0), (8, "2025-04", 0, 0.0, 3.0, 3.0), (None, "2025-03", 1, 1.0, 0.0, -1.0)]


def test_month_ends_show_what_was_known_then(spark):
    version = lambda state, month, d: dict(id="o1", state=state, updated_at=day(month, d), synced_at=day(month, d))
    orders = table(spark, "order_versions", version("open", 1, 5), version("open", 1, 5), version("confirmed", 3, 2), version("complete", 3, 31), version("open", 6, 1))
    lines = table(spark, "line_versions", dict(id="l1", order_id="o1", total_amount=150, updated_at=day(1, 6), synced_at=day(1, 6)),
                  dict(id="l2", order_id="o1", total_amount=200, updated_at=day(2, 1), synced_at=day(3, 31)))
    found = month_ends.month_end_orders(orders, lines, dt.date(2024, 12, 1), dt.date(2025, 4, 1)).orderBy("month_end").collect()
    # In March the order's edit removes the first line, which stays in the reports of January and February.
    assert [(r["month_end"].isoformat(), r["state"], r["order_count"], r["line_count"], r["line_total"]) for r in found] == [
        ("2025-01-31", "open", 1, 1, Decimal("1.50")), ("2025-02-28", "open", 1, 1, Decimal("1.50")),
        ("2025-03-31", "complete", 1, 1, Decimal("2.00")), ("2025-04-30", "complete", 1, 1, Decimal("2.00"))]


def test_an_activity_touches_an_account_once(spark):
    links = lambda accounts=(), contacts=(): ([], list(accounts), list(contacts))
    act = lambda i, start, where, cancelled=None: dict(id=i, kind="activities", name=i, start_time=start, is_cancelled=cancelled, links=where)
    crm_rows = table(
        spark, "crm_records", *[dict(id=a, kind="accounts", name="Same name") for a in ("a1", "a2", "a3")],
        dict(id="p1", kind="contacts", name="Ann", links=links(["a1", "a2"])),
        act("t2", 50, links(["a1"], ["p1", "p1"])), act("t1", 50, links(["a1", "gone"])), act("t1", 50, links(["a1", "gone"])),
        act("t3", None, links(["a1"])), act("t4", 90, links(["a1"]), True), act("t5", None, None))
    found = crm.account_activity(crm_rows).orderBy("account_id").collect()
    at = dt.datetime(1970, 1, 1, 0, 0, 50)
    assert [tuple(r)[2:] for r in found] == [(3, "t1", at), (1, "t2", at), (0, None, None)]
