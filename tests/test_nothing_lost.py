"""Cases in which rows, costs or changes could silently go missing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from orderlake.functions.values import json_text
from orderlake.plans import pages, pricing
from orderlake.sources.exports import read_keyed_csv
from orderlake.sources.history import ingest_order_history, read_history
from orderlake.sources.tables import read_table


def test_one_drifted_file_in_a_folder_is_rejected_alone(spark, base, tmp_path):
    fees = read_table(spark, base, "fee_versions").limit(20)
    folder = str(tmp_path / "fees")
    fees.coalesce(1).write.parquet(folder)
    fees.drop("total_amount").coalesce(1).write.mode("append").parquet(folder)
    res = ingest_order_history(spark, {"fee_versions": folder}, str(tmp_path / "history"))
    assert sorted(r.accepted for r in res) == [False, True]
    kept = read_history(spark, str(tmp_path / "history/fee_versions"), "fee_versions")
    assert kept.count() == 20 and kept.where("total_amount IS NULL").count() == 0


def test_every_cost_row_and_exact_trends(spark):
    lines = spark.createDataFrame([(1, "A", "Brie", dt.date(2025, 1, 1), 3.80), (2, "A", "Brie", dt.date(2025, 2, 1), 3.99)],
                                  "line_id long, customer_name string, item_name string, txn_date date, unit_price double")
    assert pricing.price_trend(lines).first().trend == "stable"
    costs = spark.createDataFrame([(7, "Brie", "kg", 2.0, 3.0, 15.0), (7, "Brie", "case", 9.0, 12.0, 15.0)],
                                  "item_id long, product string, unit string, landed_cost double, recommended_price double, min_margin_pct double")
    request = spark.createDataFrame([("a", 7)], "customer_key string, item_id long")
    row = pricing.pricing_sheet(request, lines, costs, dt.date(2025, 3, 1)).first()
    assert [c.unit for c in row.cost_inputs] == ["case", "kg"] and row.last_invoiced_price == 3.99


def test_json_values_keep_their_own_text(spark):
    values = ['"a\\"b"', " 1.50 ", "1e3", '{"b": 1, "a": [2]}', "true", "null", "not json", None]
    got = [r.o for r in spark.createDataFrame([(v,) for v in values], "v string").select(json_text("v").alias("o")).collect()]
    assert got == ['a"b', "1.50", "1e3", '{"b": 1, "a": [2]}', "true", None, None, None]


def test_each_sync_run_diffs_against_the_one_before(spark, tmp_path):
    def run(amount, imported=None):
        fees = spark.createDataFrame([("f1", "service", 'say "hi", ok ', amount, 1.0)],
                                     "id string, type string, description string, amount double, percentage double")
        return pages.daily_sync(spark, {"fee": fees}, str(tmp_path / "sync"), imported=imported).first()
    page = {"fee": spark.createDataFrame([("f1", "p1")], "source_id string, page_id string")}
    assert run(1.0).new == 1
    assert run(1.0).new == 1  # no page came back, so it is still to be imported
    assert run(2.0, page).updated == 1
    assert run(2.0).unchanged == 1
    assert run(3.0).updated == 1
    last = sorted((tmp_path / "sync").iterdir())[-1]
    row = read_keyed_csv(spark, f"{last}/snapshot_csv/fee", None, "id").first()
    assert row.description == 'say "hi", ok '
