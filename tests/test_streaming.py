"""Streams equal their batch answers over split, reordered and replayed input with a restart."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from orderlake.operators.versions import BY_UPDATE, latest_version
from orderlake.plans import dispatch
from orderlake.sources.tables import SCHEMAS, read_table
from orderlake.streaming import dimension_sync as ds
from orderlake.streaming import orders_due as od
from tests.conftest import data_dir
from tests.oracle import rows_of_spark


def split_table(src_base: str, dst_base: str, name: str, parts: int) -> list[str]:
    """Cut a table into ``parts`` files written newest-first, plus a replay of the first cut."""
    table = pq.read_table(os.path.join(src_base, f"{name}.parquet"))
    n = table.num_rows
    cuts = [table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts) for i in range(parts)]
    cuts = list(reversed(cuts)) + [cuts[-1]]
    folder = os.path.join(dst_base, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    staged = []
    for i, cut in enumerate(cuts):
        path = os.path.join(dst_base, f"stage-{name}-{i:03d}.parquet")
        pq.write_table(cut, path)
        staged.append(path)
    return staged


def release(staged: list[str], dst_base: str, name: str, upto: int) -> None:
    folder = os.path.join(dst_base, f"{name}.parquet")
    for path in staged[:upto]:
        target = os.path.join(folder, os.path.basename(path))
        if not os.path.exists(target):
            shutil.copy(path, target)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="orderlake-stream-")


def test_dimension_copy_equals_batch_latest(spark, base, scratch):
    inputs = os.path.join(scratch, "in")
    staged = split_table(base, inputs, "customer_versions", 4)
    root = os.path.join(scratch, "sync")
    schema = SCHEMAS["customer_versions"]

    def run():
        q = ds.start_dimension_sync(ds.stream_table(spark, inputs, "customer_versions", max_files=1),
                                    root + "/copy", root + "/checkpoint", schema)
        q.awaitTermination()

    release(staged, inputs, "customer_versions", 2)
    run()
    first = ds.committed_batches(spark, root + "/copy")
    release(staged, inputs, "customer_versions", len(staged))
    run()
    run()
    assert len(ds.committed_batches(spark, root + "/copy")) > len(first) >= 1
    got = rows_of_spark(ds.current_copy(spark, root + "/copy", schema))
    want = rows_of_spark(latest_version(read_table(spark, base, "customer_versions"), order_by=BY_UPDATE))
    assert got == want


def test_replayed_batch_leaves_copy_unchanged(spark, base, scratch):
    schema = SCHEMAS["customer_versions"]
    batch = read_table(spark, base, "customer_versions")
    root = os.path.join(scratch, "copy")
    ds.upsert_batch(batch, 0, root, schema)
    ds.upsert_batch(batch, 1, root, schema)
    ds.upsert_batch(batch, 1, root, schema)
    assert rows_of_spark(ds.current_copy(spark, root, schema, before=1)) == \
        rows_of_spark(ds.current_copy(spark, root, schema))


def test_a_batch_writes_only_the_buckets_of_its_keys(spark, base, scratch, monkeypatch):
    schema, root = SCHEMAS["customer_versions"], os.path.join(scratch, "copy")
    monkeypatch.setattr(ds, "WHOLE_EVERY", 3)
    rows = read_table(spark, base, "customer_versions")
    ds.upsert_batch(rows, 0, root, schema, buckets=8)
    before = ds.bucket_folders(spark, root)
    one = latest_version(rows, order_by=BY_UPDATE).orderBy("id").limit(1)
    newer = one.withColumn("updated_at", one["updated_at"] + dt.timedelta(days=1)).withColumn("name", one["id"])
    ds.upsert_batch(newer, 1, root, schema, buckets=8)
    ds.upsert_batch(newer.limit(0), 2, root, schema, buckets=8)
    after = ds.bucket_folders(spark, root)
    assert len(before) == len(after) > 1 and sum(before[b] != after[b] for b in before) == 1
    want = rows_of_spark(latest_version(rows.unionByName(newer), order_by=BY_UPDATE))
    assert rows_of_spark(ds.current_copy(spark, root, schema)) == want
    ds.upsert_batch(newer.limit(0), 3, root, schema, buckets=8)  # writes the whole copy again
    assert all("batch=3" in path for path in ds.bucket_folders(spark, root).values())
    assert rows_of_spark(ds.current_copy(spark, root, schema)) == want


def test_orders_due_stream_emits_each_due_order_once(spark, scratch):
    """Orders arrive before the customers they name, newest versions first, with replays and restarts."""
    big = data_dir("sf0.1")
    inputs = os.path.join(scratch, "in")
    staged = {n: split_table(big, inputs, n, 3) for n in od.TABLES}
    root = os.path.join(scratch, "due")
    as_of = dispatch.DISPATCH_AS_OF

    def run(day=as_of):
        od.start_orders_due_stream(od.tagged_stream(spark, inputs, max_files=1), root + "/history",
                                   root + "/queue", root + "/checkpoint", day).awaitTermination()
        return [tuple(r) for r in od.read_queue(spark, root + "/queue").collect()]

    release(staged["order_versions"], inputs, "order_versions", len(staged["order_versions"]))
    assert run(as_of - dt.timedelta(days=3000)) == []
    early = run()  # nothing new has arrived, only the date has moved
    assert early
    for n in od.TABLES:
        release(staged[n], inputs, n, len(staged[n]))
    run()
    keys = run()
    assert len(keys) == len(set(keys)) and set(early) <= set(keys)
    o, c, a = (read_table(spark, big, n) for n in od.TABLES)
    due = dispatch.orders_due(o, c, a, as_of).join(
        dispatch.order_links(a).select("order_id", "link_version"), "order_id", "left")
    want = rows_of_spark(due.select(*od.DUE_COLUMNS))
    assert want and rows_of_spark(od.emitted_due(spark, root + "/history", root + "/queue", as_of)) == want


def test_dispatch_keeps_and_ranks_only_what_it_looks_at(spark, scratch):
    at, day = dt.datetime(2025, 11, 1), dispatch.DISPATCH_AS_OF
    rows = {
        "order_versions": ("id string, updated_at timestamp, state string, fulfillment_date date",
                           [("a", at, "confirmed", day), ("b", at, "confirmed", day), ("c", at, "confirmed", None), (None, at, "confirmed", day)]),
        "customer_versions": ("id string, updated_at timestamp", [("k", at), (None, at)]),
        "attribute_versions": ("owner_id string, updated_at timestamp, type string, key string, value string",
                               [("a", at, "order", dispatch.LINK_KEY, '"7"'), ("k", at, "customer", dispatch.PALLET_KEY, '"x"'),
                                ("b", at, "order", "other", '"7"'), ("b", at, "order", None, '"7"'), (None, at, "order", dispatch.LINK_KEY, '"7"')])}
    batch = spark.createDataFrame([("clock",)], "table string")
    for name, (schema, values) in rows.items():
        table = spark.createDataFrame([], SCHEMAS[name]).unionByName(spark.createDataFrame(values, schema), allowMissingColumns=True)
        batch = batch.unionByName(table.select(F.lit(name).alias("table"), F.struct("*").alias(name)), allowMissingColumns=True)
    od.land_batch(batch, 0, scratch + "/current")
    kept = ds.current_copy(spark, scratch + "/current/attribute_versions", SCHEMAS["attribute_versions"])
    assert {r["key"] for r in kept.collect()} == {dispatch.LINK_KEY, dispatch.PALLET_KEY}
    od.dispatch_tick(spark, scratch + "/current", scratch + "/queue", day)
    assert {tuple(r) for r in od.read_queue(spark, scratch + "/queue").collect()} == {("b", None), (None, None)}
    due = od.due_now(spark, scratch + "/current", day)
    assert "GreaterThanOrEqual(fulfillment_date" in due._jdf.queryExecution().sparkPlan().toString()
