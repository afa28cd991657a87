"""Hand-worked cases for the operators, on small made-up rows built in the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orderlake.functions import calendar, text, values
from orderlake.operators import sync
from orderlake.plans import pricing
from orderlake.sources.tables import SCHEMAS, read_table

UTC = dt.timezone.utc


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("out")).first().out


def test_canonical_text(spark):
    got = [one(spark, text.canonical_text("v"), v) for v in (" NULL ", "007", "1e3", "12d", None)]
    assert got == ["", "7.00", "1000.00", "12d", ""]


def test_pack_names_fold_case_and_spelling(spark):
    assert one(spark, text.normalize_product_name("v"), "Paste 3*3 KG") == "paste 3x3"
    assert one(spark, text.normalize_product_name("v"), "3 x 3 kg") == "3x3"
    once = one(spark, text.normalize_product_name("v"), "Lime 3 X 3kg box")
    assert one(spark, text.normalize_product_name("v"), once) == once


def test_fiscal_and_quarter_bounds(spark):
    cols = calendar.fiscal_columns("d")
    row = spark.createDataFrame([(dt.date(2025, 11, 15),)], "d date").select(
        *[v.alias(k) for k, v in cols.items()]).first()
    assert (row.fiscal_year, row.fiscal_quarter, row.prior_quarter, row.prior_quarter_year, row.label) == \
        (2026, 2, 1, 2026, "Q2 2026")
    q = calendar.quarter_of(dt.date(2025, 11, 15))
    assert (q.first, q.last, q.calendar_label) == (dt.date(2025, 10, 1), dt.date(2025, 12, 31), "Oct - Dec '25")
    assert calendar.previous_quarter(calendar.quarter_of(dt.date(2025, 8, 1))).fiscal_label == "Q4 2025"


def test_local_time_offset_follows_daylight_saving(spark):
    winter = one(spark, values.local_iso("v", "Australia/Sydney"), dt.datetime(2025, 7, 1, tzinfo=UTC), "v timestamp")
    summer = one(spark, values.local_iso("v", "Australia/Sydney"), dt.datetime(2025, 12, 1, tzinfo=UTC), "v timestamp")
    assert winter == "2025-07-01T10:00:00+10:00"
    assert summer == "2025-12-01T11:00:00+11:00"


def test_reconcile_tolerance_is_exact(spark):
    src = spark.createDataFrame([("a", 100.00), ("b", 100.00), ("c", 5.0)], "order_id string, total double")
    tgt = spark.createDataFrame([("a", 100.01), ("b", 100.02), ("d", 1.0)], "order_id string, total double")
    got = {r.order_id: (r.status, r.delta) for r in sync.reconcile(src, tgt).collect()}
    assert got["a"][0] == "matched"
    assert got["b"] == ("mismatched", -0.02) or (got["b"][0] == "mismatched" and float(got["b"][1]) == -0.02)
    assert got["c"][0] == "source_only" and got["d"][0] == "target_only"


def test_duplicate_pages_keep_earliest_unarchived(spark):
    def t(m):
        return dt.datetime(2026, 3, 1, 9, m, tzinfo=UTC)

    pages = spark.createDataFrame([("k", "p1", t(0), True), ("k", "p2", t(5), False), ("k", "p3", t(10), False)],
                                  "key string, page_id string, created_time timestamp, archived boolean")
    rows = sync.find_duplicates(pages).collect()
    assert [(r.page_id, r.kept_page_id) for r in rows] == [("p3", "p2")]


def test_snapshot_diff_new_and_updated(spark):
    fresh = spark.createDataFrame([("a", "x"), ("b", "y"), ("c", None)], "id string, f string")
    base = spark.createDataFrame([("b", "y"), ("x", "z")], "id string, f string")
    id_map = spark.createDataFrame([("b", "pb"), ("c", "pc"), ("x", "px")], "source_id string, page_id string")
    got = {r.id: (r.change_type, r.changed_fields) for r in sync.snapshot_diff(fresh, base, id_map, ["f"]).collect()}
    assert got == {"a": ("new", []), "b": ("unchanged", []), "c": ("unchanged", [])}
    fresh2 = spark.createDataFrame([("c", "v")], "id string, f string")
    assert sync.snapshot_diff(fresh2, base, id_map, ["f"]).first().changed_fields == ["f"]


def test_margin_rule(spark):
    quotes = spark.createDataFrame([(1, 7, 115.0), (2, 7, 114.99), (3, 7, None)],
                                   "line_id long, item_id long, unit_price double")
    costs = spark.createDataFrame([(7, "case", 100.0, 15.0)],
                                  "item_id long, unit string, landed_cost double, min_margin_pct double")
    got = {r.line_id: r.verdict for r in pricing.margin_check(quotes, costs).collect()}
    assert got == {1: "pass", 2: "needs_approval", 3: "skipped"}


def _invoices(spark, rows):
    cols = "line_id long, customer_name string, item_name string, txn_date date, unit_price double"
    df = spark.createDataFrame(rows, cols)
    for c in ("invoice", "customer_id", "item_id", "txn_fy", "txn_fqtr", "qty", "amt", "qty_kg"):
        df = df.withColumn(c, F.lit(None))
    return df


def test_lower_median_and_trend(spark):
    d = dt.date(2025, 11, 1)
    lines = _invoices(spark, [(i, "Ann", "Kale", d, float(p)) for i, p in enumerate([1, 2, 3, 4])])
    costs = spark.createDataFrame([(9, "kale")], "item_id long, product string")
    assert pricing.peer_median(lines, costs, dt.date(2025, 11, 15)).first().median_unit_price == 2.0
    stable = _invoices(spark, [(1, "A", "K", dt.date(2025, 1, 1), 10.0), (2, "A", "K", dt.date(2025, 1, 2), 10.5)])
    rising = _invoices(spark, [(1, "A", "K", dt.date(2025, 1, 1), 10.0), (2, "A", "K", dt.date(2025, 1, 1), 10.51)])
    assert pricing.price_trend(stable).first().trend == "stable"
    assert pricing.price_trend(rising).first().trend == "rising"


def test_token_search_counts_substring_hits(spark):
    names = spark.createDataFrame([("Blood Orange 3x3",), ("Orange Juice",), ("Kale",)], "name string")
    req = spark.createDataFrame([("blood orange",), ("ka",)], "query string")
    got = {(r.query, r.rank): (r.name, r.hits) for r in pricing.token_search(names, req).collect()}
    assert got[("blood orange", 1)] == ("Blood Orange 3x3", 2)
    assert got[("blood orange", 2)] == ("Orange Juice", 1)
    assert got[("ka", 1)] == ("Kale", 1)


def test_vector_search_is_exact_cosine(spark):
    names = spark.createDataFrame([("Corner Providore",), ("Harbour Bistro",), ("Staff Canteen",)], "name string")
    req = spark.createDataFrame([("corner providore",), ("zzzz",)], "query string")
    got = {r.query: r for r in pricing.vector_search(names, req).collect()}
    assert got["corner providore"].status == "clear" and got["corner providore"].match == "Corner Providore"
    assert got["zzzz"].status == "none"
