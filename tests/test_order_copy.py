"""The stored copy of the order book: only touched partitions are rewritten, and a rerun changes nothing."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from orderlake.plans import order_copy
from orderlake.session import run_folder
from orderlake.sources.history import MONTH
from orderlake.sources.partitioned import keep_newest, read_partitions, upsert_partitions
from orderlake.sources.tables import SCHEMAS, column_names
from tests.oracle import rows_of_spark

SCHEMA = f"id string, n int, {MONTH} string"


def files(path):
    return {(folder, name): os.stat(os.path.join(folder, name)).st_mtime_ns
            for folder, _, names in os.walk(path) for name in names if name.startswith("part-")}


def test_copy_knows_what_changed(spark):
    path = run_folder(spark, "test_copy")
    day = lambda d: dt.datetime(2025, 1, d)
    orders = lambda *rows: spark.createDataFrame(rows, "id string, synced_at timestamp, state string, fulfillment_date date").unionByName(
        spark.createDataFrame([], SCHEMAS["order_versions"]), allowMissingColumns=True).select(column_names("order_versions"))
    order_copy.update_copy(path, orders(("a", day(1), "open", day(1).date()), ("b", day(1), "open", None)))
    found = order_copy.update_copy(path, orders(("b", day(2), "draft", None), ("b", day(3), "complete", day(9).date()), ("c", day(3), "open", None)))
    assert sorted((r["id"], r["state"], r[MONTH], r["change"]) for r in found.collect()) == [
        ("a", "open", "2025-01", "kept"), ("b", "complete", "2025-01", "replaced"), ("c", "open", "none", "added")]


def test_an_update_reads_the_orders_once(spark):
    path, read = run_folder(spark, "test_copy"), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    day = dt.datetime(2025, 1, 1)
    table = spark.createDataFrame([(i, day, None) for i in ("a", "b", None)], "id string, synced_at timestamp, fulfillment_date date").unionByName(
        spark.createDataFrame([], SCHEMAS["order_versions"]), allowMissingColumns=True).select(column_names("order_versions"))
    for times, change in ((1, "added"), (2, "replaced")):
        found = order_copy.update_copy(path, table.mapInArrow(counted, table.schema))
        assert sorted((r["id"], r["change"]) for r in found.collect()) == [("a", change), ("b", change)]
        assert read.value == 3 * times


def test_only_touched_months_are_rewritten(spark):
    path = run_folder(spark, "test_copy")
    upsert_partitions(path, SCHEMA, spark.createDataFrame([("a", 1, "2025-01"), ("b", 1, "2025-02"), ("c", 1, "2025-03"), ("d", 1, "2025-03")], SCHEMA), MONTH)
    before = files(path)
    # b moves and leaves its month empty, e is new.
    updates = spark.createDataFrame([("b", 2, "2025-03"), ("e", 2, "none")], SCHEMA)
    want = [("a", 1, "2025-01"), ("b", 2, "2025-03"), ("c", 1, "2025-03"), ("d", 1, "2025-03"), ("e", 2, "none")]
    for _ in range(2):
        upsert_partitions(path, SCHEMA, updates, MONTH)
        assert sorted(tuple(r) for r in read_partitions(spark, path, SCHEMA, MONTH).collect()) == want
    kept = {f for f, at in files(path).items() if before.get(f) == at}
    assert kept == {f for f in before if f[0].endswith("2025-01")} and kept
    assert read_partitions(spark, path, SCHEMA, MONTH, ["2025-02"]).count() == 0


def test_updates_that_stopped_half_way_can_run_again(spark):
    path = run_folder(spark, "test_copy")
    upsert_partitions(path, SCHEMA, spark.createDataFrame([("a", 1, "2025-01"), ("b", 1, "2025-02")], SCHEMA), MONTH)
    # As if the new month of b had been written and its old one had not.
    spark.createDataFrame([("b", 2, "2025-03")], SCHEMA).write.mode("append").partitionBy(MONTH).parquet(path)
    applied = upsert_partitions(path, SCHEMA, spark.createDataFrame([("b", 2, "2025-03")], SCHEMA), MONTH)
    assert [(r["id"], sorted(r["held_in"])) for r in applied.collect()] == [("b", ["2025-02", "2025-03"])]
    assert rows_of_spark(read_partitions(spark, path, SCHEMA, MONTH)) == [("a", 1, "2025-01"), ("b", 2, "2025-03")]


def test_older_versions_never_replace_newer_ones(spark):
    path, schema = run_folder(spark, "test_newest"), "id string, at int, part int"
    part = (F.ascii("id") % 2).cast("int")
    for rows in ([("a", 5), ("b", 1)], [("a", 3), ("b", 2)], [("b", 2)]):
        keep_newest(path, schema, spark.createDataFrame(rows, "id string, at int").withColumn("part", part), "part", ["id"], ["at"])
    assert sorted((r["id"], r["at"]) for r in read_partitions(spark, path, schema, "part").collect()) == [("a", 5), ("b", 2)]
