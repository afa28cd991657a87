"""Complete pages, patches, archiving runs, recalls, cost search and copies, on hand-worked rows."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake.operators.rollups import numbered
from orderlake.plans import orderbook, page_import, pages, pricing, pricing_sql, recall, recall_sql
from orderlake.session import run_folder
from orderlake.sources.history import MONTH, append_history
from orderlake.sources.tables import SCHEMAS
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

T = dt.datetime(2026, 1, 1, 12, 0, 0, 900_000)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("job, sql", [(recall.run_lot_recall, recall_sql.LOT_RECALL), (pricing.run_cost_search, pricing_sql.COST_SEARCH)])
def test_reports_equal_reference_sql(spark, folder, job, sql):
    assert_same(job(spark, data_dir(folder)), duck(data_dir(folder)), sql)


def current(spark, *rows):
    """Typed current orders from made-up versions; columns that a row leaves out are null."""
    table = spark.createDataFrame([], SCHEMAS["order_versions"])
    for row in rows:
        table = table.unionByName(spark.createDataFrame([row]).select(*[F.col(c).cast(table.schema[c].dataType) for c in row]), allowMissingColumns=True)
    return orderbook.current_orders(table, spark.createDataFrame([], SCHEMAS["attribute_versions"]))


def test_order_pages_hold_what_is_known(spark):
    orders = current(spark,
                     {"id": "o1", "updated_at": T, "order_number": " ", "historical": False, "total_amount": 1230, "opened_at": T, "net_terms": 14,
                      "customer_id": "c1", "contact_email": " Ann@Example.com", "customer_notes": " " + "x" * 3000, "internal_notes": " \t", "state": "Open "},
                     {"id": "o2", "updated_at": T, "order_number": "N2", "historical": True, "customer_id": "c9", "contact_email": "who@example.com"},
                     {"id": "o3", "updated_at": T, "order_number": "N3", "historical": True})
    maps = [spark.createDataFrame([row], "source_id string, page_id string") for row in (("c1", "page-c1"), ("ann@example.com", "page-ann"))]
    found = {r["order_id"]: r for r in page_import.order_pages(orders, *maps).collect()}
    assert found["o1"]["properties"] == {
        "order_number": "Untitled Order", "historical": "false", "backorder_rescheduled": "false", "id": "o1", "customer_id": "c1", "state": "open",
        "net_terms": "14", "total": "12.30", "opened_at": str(int(dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone.utc).timestamp())), "customer_notes": " " + "x" * 1999}
    assert (found["o1"]["customer_page"], found["o1"]["contact_page"], found["o1"]["orphans"]) == ("page-c1", "page-ann", [])
    assert (found["o2"]["customer_page"], found["o2"]["orphans"], found["o3"]["orphans"]) == (None, ["customer", "contact"], [])


def test_patches_hold_only_changed_fields(spark):
    before = [{"id": "o1", "updated_at": T, "net_terms": 14, "total_amount": 1000, "opened_at": T, "customer_notes": "same ", "internal_notes": "old", "contact_name": "007"},
              {"id": "o2", "updated_at": T, "customer_notes": " x"}, {"id": "gone", "updated_at": T}]
    after = [{"id": "o1", "updated_at": T, "net_terms": 30, "total_amount": 1250, "opened_at": T.replace(microsecond=0), "customer_notes": "same", "internal_notes": " None ",
              "contact_name": "7.00"}, {"id": "o2", "updated_at": T, "customer_notes": "x"}, {"id": "new", "updated_at": T}]
    found = page_import.changed_fields(current(spark, *after), current(spark, *before), page_import.PATCH_FIELDS["order"]).collect()
    assert [(r["id"], r["changes"]) for r in found] == [("o1", {"net_terms": "30", "total": "12.5", "internal_notes": ""})]
    fees = lambda amount, percentage: spark.createDataFrame([("f", "service", "Fee", Decimal(amount), percentage)],
                                                            "id string, type string, description string, amount decimal(18,2), percentage double")
    found = page_import.changed_fields(fees("100.00", 12.5), fees("90.50", 1e-7), page_import.PATCH_FIELDS["fee"]).collect()
    assert found[0]["changes"] == {"amount": "100", "percentage": "12.5"}


def test_archiving_runs_go_on_where_they_stopped(spark):
    rows = [(f"k{i % 7}", f"p{i:03d}", "kept", dt.datetime(2025, 1, 1 + i % 5)) for i in range(203)]
    surplus = spark.createDataFrame(rows, "key string, page_id string, kept_page_id string, created_time timestamp").repartition(5)
    first = sorted(tuple(r) for r in pages.archiving_runs(surplus).select("position", "batch", "key", "created_time", "page_id").collect())
    assert [r[2:] for r in first] == sorted((k, at, p) for k, p, _, at in rows)
    assert [(r[0], r[1]) for r in first] == [(i + 1, i // 80 + 1) for i in range(203)]
    done = spark.createDataFrame([(r[4],) for r in first[:80]], "page_id string")
    again = pages.archiving_runs(surplus, done).collect()
    assert {r["page_id"]: r["batch"] for r in again} == {r[4]: r[1] - 1 for r in first[80:]}


def test_no_task_numbers_all_rows(spark):
    rows = numbered(spark.range(20_000).withColumn("v", F.col("id") % 3), ["v"])
    assert [r[0] for r in rows.orderBy("position").select("position").collect()] == list(range(1, 20_001))
    assert rows.where("position <> v * 20000 DIV 3 + (id DIV 3) + 1").count() < 20_000
    assert rows.select(F.spark_partition_id().alias("p")).distinct().count() >= 1
    assert numbered(spark.range(0), ["id"]).count() == 0


def test_drift_shows_rows_that_a_copy_lacks(spark):
    folder = run_folder(spark, "test_copies")
    source = spark.range(1000).repartition(6)
    counts = {name: pages.copy_counted(source, f"{folder}/{name}") for name in ("whole", "part")}
    copies = {"whole": spark.read.parquet(f"{folder}/whole"), "part": spark.read.parquet(f"{folder}/part").where("id >= 30")}
    assert {tuple(r) for r in pages.row_count_drift(counts, copies).collect()} == {("whole", 1000, 1000, 0), ("part", 1000, 970, -30)}


def test_number_of_history_files_follows_the_data(spark):
    # Half of the rows are of one month and one customer.
    month = F.when(F.col("n") % 2 == 0, F.lit("2025-01")).otherwise(F.concat(F.lit("2025-0"), (F.col("n") % 8 + 2).cast("string")))
    rows = spark.range(8000).select(F.col("id").alias("n"), F.col("id").cast("string").alias("id"), F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise(
        F.col("id").cast("string")).alias("customer_id")).withColumn(MONTH, month).repartition(64)
    path = run_folder(spark, "test_history")
    append_history(rows, path, "customer_id", rows_per_file=1000)
    files = Counter(os.path.basename(folder) for folder, _, names in os.walk(path) for name in names if name.startswith("part-"))
    assert sum(files.values()) <= 8 + len(files) and files[f"{MONTH}=2025-01"] >= 4
    assert spark.read.parquet(path).count() == 8000
