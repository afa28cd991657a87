"""Margins, as-of costs and item families on hand-worked rows and against reference SQL."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from orderlake.functions.text import label_of_prefix
from orderlake.operators.asof import in_force
from orderlake.plans import forecast, forecast_sql, margins, margins_sql
from tests.conftest import data_dir
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("job, sql", [(margins.run_sales_margin, margins_sql.SALES_MARGIN),
                                      (forecast.run_forecast_accuracy, forecast_sql.FORECAST_ACCURACY)])
def test_reports_equal_reference_sql(spark, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), duck(data_dir(folder)), sql)


def test_margin_of_hand_worked_lines(spark):
    day = lambda m, d: dt.date(2025, m, d)
    sales = spark.createDataFrame(
        [(1, 2026, 1, 7, day(7, 1), 2.0, 30.0),    # before the first cost
         (1, 2026, 1, 7, day(8, 5), 3.0, 60.0),    # costs 10 since July, the newer row has no cost
         (1, 2026, 1, 7, day(9, 1), -1.0, -20.0),  # a credit on the day of the next cost, 12 and not 11
         (1, 2026, 1, None, day(9, 1), 1.0, 5.0),
         (2, 2026, 1, 8, day(9, 1), 1.0, 5.0)],
        "customer_id long, txn_fy int, txn_fqtr int, item_id long, txn_date date, qty double, amt double")
    shipped = spark.createDataFrame(
        [(7, day(7, 2), 10.0), (7, day(8, 1), None), (7, day(9, 1), 11.0), (7, day(9, 1), 12.0), (None, day(1, 1), 1.0)],
        "item_id long, txn_date date, landed_cost double")
    found = {r["customer_id"]: r.asDict() for r in margins.sales_margin(sales, shipped).collect()}
    assert found[1] == {"customer_id": 1, "txn_fy": 2026, "txn_fqtr": 1, "revenue": 75.0, "costed_revenue": 40.0, "cost": 18.0, "profit": 22.0,
                        "profit_pct": 22 / 18 * 100, "uncosted_lines": 2}
    assert (found[2]["revenue"], found[2]["cost"], found[2]["profit_pct"], found[2]["uncosted_lines"]) == (5.0, 0.0, None, 1)


def test_entry_in_force_equals_a_plain_search(spark):
    rng = random.Random(4)
    when = lambda: dt.datetime(2025, 1, 1) + dt.timedelta(days=rng.randrange(500), hours=rng.randrange(3))
    key = lambda: rng.choice(["a", "a", "a", "b", "c", None])
    rows = [(i, key(), when() if i % 50 else None) for i in range(600)]
    entries = [(key(), when(), rng.choice([None, *range(9)])) for _ in range(60)]
    found = in_force(spark.createDataFrame(rows, "id int, k string, at timestamp"),
                     spark.createDataFrame(entries, "k string, since timestamp, v int"), ["k"], "at", "since", "v", "got").collect()
    assert len(found) == len(rows)
    for r in found:
        held = [(s, -1 if v is None else v) for k, s, v in entries if r["k"] is not None and k == r["k"] and r["at"] is not None and s <= r["at"]]
        assert r["got"] == (None if not held or max(held)[1] < 0 else max(held)[1])


def test_the_longest_prefix_names_an_item(spark):
    names = spark.createDataFrame([("rice 5kg",), ("rice flour 1kg",), ("rice",), ("ric",), (None,), ("brown rice",)], "n string")
    labels = {"rice": "Rice", "rice flour": "Flour", "b": "B"}
    assert [r[0] for r in names.select(label_of_prefix("n", labels)).collect()] == ["Rice", "Flour", "Rice", "ric", None, "B"]


def test_ledger_with_aliases_and_chosen_customers(spark):
    sales = spark.createDataFrame([("Ann", "Coconut Cream tin", dt.date(2025, 7, 2), 2.0), ("Bob", "Rice", dt.date(2025, 7, 2), 2.0)],
                                  "customer_name string, item_name string, txn_date date, qty_kg double")
    plan = spark.createDataFrame([("Ann", " coconut cream 5L", dt.date(2025, 8, 1), 4.0)],
                                 "customer_name string, item_name string, forecast_month date, forecast_qtykg double")
    found = forecast.forecast_actual_ledger(sales, plan, *forecast.LEDGER_WINDOW, forecast.ITEM_ALIASES, ["Ann"]).collect()
    assert sorted((r["item"], r["type"], r["kg"]) for r in found) == [("coconut cream 20kg", "actual", 2.0), ("coconut cream 20kg", "forecast", 4.0)]
