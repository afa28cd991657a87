"""Payloads, relations and patches for the page store, and links written back from the warehouse."""

from __future__ import annotations

import datetime as dt
import glob
import json

from pyspark.sql import functions as F

from orderlake.plans import crm, pages
from orderlake.sources.tables import read_table
from tests.oracle import rows_of_spark

IDS = "source_id string, page_id string"


def _payloads(df):
    return {r.source_id: json.loads(r.payload) for r in df.collect()}


def test_every_property_has_a_field_in_the_current_state(spark, base):
    for entity, df in pages.current_state(spark, base).items():
        fields = {f for _, kind, *fs in pages.PROPERTIES[entity] if kind != "relation" for f in fs}
        assert fields <= set(df.columns)


def test_pages_carry_relations_and_orphans_are_flagged(spark):
    state = {
        "order": spark.createDataFrame([("o1", "N1", "c1", " Ann@Example.com "), ("o2", None, "c9", None)],
                                       "id string, order_number string, customer_id string, contact_email string"),
        "line": spark.createDataFrame([("l1", "o1", "S1", "Lime", 2.5), ("l2", "o7", None, " ", None)],
                                      "id string, order_id string, variant_sku string, product_name string, unit_quantity double"),
        "fee": spark.createDataFrame([("f1", "o1", "service", " ", 3.0), ("f2", None, "odd", "Ice", None)],
                                     "id string, order_id string, type string, description string, amount double")}
    maps = {"order": spark.createDataFrame([("o1", "p-o1")], IDS), "customer": spark.createDataFrame([("c1", "p-c1")], IDS),
            "contact": spark.createDataFrame([("ann@example.com", "p-ann")], IDS)}
    related = pages.related_state(state, maps)
    assert {r.id: r.orphans for df in related.values() for r in df.collect()} == {
        "o1": [], "o2": ["customer_page_id"], "l1": [], "l2": ["order_page_id"], "f1": [], "f2": ["order_page_id"]}
    built = _payloads(pages.build_property_pages(related["order"], related["line"], related["fee"]))
    order = {"type": "relation", "relation": "p-o1"}
    assert built["o1"]["Customer"]["relation"] == "p-c1" and built["o1"]["Contact"]["relation"] == "p-ann"
    assert built["o2"] == {}
    assert built["l1"] == {"Line": {"type": "title", "title": "S1 — Lime"}, "Product": {"type": "rich_text", "rich_text": "Lime"},
                           "SKU": {"type": "rich_text", "rich_text": "S1"}, "Quantity": {"type": "number", "number": 2.5}, "Order": order}
    assert built["l2"] == {"Line": {"type": "title", "title": pages.TITLE_PLACEHOLDER}}
    assert built["f1"] == {"Fee": {"type": "title", "title": "service"}, "Type": {"type": "select", "select": "service"},
                           "Amount": {"type": "number", "number": 3.0}, "Order": order}
    assert built["f2"] == {"Fee": {"type": "title", "title": "Ice"}}
    plan = pages.import_plan(pages.build_property_pages(related["order"], related["line"], related["fee"]), maps["order"])
    assert {r.source_id: r.action for r in plan.collect()}["o1"] == "skip"
    assert [r.source_id for r in pages.pending_rows(plan, maps["order"]).orderBy("source_id").collect()] == ["f1", "f2", "l1", "l2", "o2"]


def test_patches_hold_only_changed_fields(spark, tmp_path):
    def fees(amount, percentage):
        return spark.createDataFrame([("f1", "service", "Ice", amount, percentage), ("f2", "service", "Box", 1.0, None)],
                                     "id string, type string, description string, amount double, percentage double")

    root = str(tmp_path / "sync")
    page_ids = spark.createDataFrame([("f1", "p1"), ("f2", "p2")], IDS)
    pages.daily_sync(spark, {"fee": fees(1.0, 5.0)}, root)
    pages.daily_sync(spark, {"fee": fees(2.0, None)}, root, imported={"fee": page_ids})
    rows = [json.loads(line) for f in glob.glob(f"{root}/run-000000002-*/patches/fee/*.json") for line in open(f)]
    assert [(r["source_id"], r["page_id"], json.loads(r["payload"])) for r in rows] == [
        ("f1", "p1", {"Amount": {"type": "number", "number": 2.0}, "Percentage": {"type": "number"}})]


def test_merged_activities_keep_every_flat_column(spark, base):
    records = read_table(spark, base, "crm_records")
    flat = crm.flatten_activity_pages(records)
    one = flat.select("id").orderBy("id").limit(1)
    legacy = one.select("id", F.lit("Call").alias("type"), *[F.lit(c).alias(c) for c in crm.LEGACY_COLUMNS])
    merged = crm.merge_activity_exports(records, legacy)
    flat = flat.drop("type")
    assert rows_of_spark(merged.select(*flat.columns)) == rows_of_spark(flat)
    assert [r.note for r in merged.filter("activity_type = 'Call'").collect()] == ["note"]
    assert merged.filter("activity_type = ''").count() == flat.count() - 1


def test_a_sync_works_acknowledged_pages_out_once(spark, tmp_path):
    seen = spark.sparkContext.accumulator(0)

    def source(i):
        seen.add(1)
        return i

    orders = spark.createDataFrame([("a", "x"), ("b", "y")], "id string, state string")
    pages.daily_sync(spark, {"other": orders}, f"{tmp_path}/runs")
    acknowledged = orders.select(F.udf(source)("id").alias("source_id"), F.concat(F.lit("page-"), "id").alias("page_id"))
    counts = pages.daily_sync(spark, {"other": orders.filter("id = 'a'")}, f"{tmp_path}/runs", imported={"other": acknowledged}).first()
    assert (counts["unchanged"], counts["ghost"], seen.value) == (1, 1, 2)
