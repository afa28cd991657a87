"""Dispatch as a stream: emit each due, unlinked order once per link version.

The order, customer and attribute version streams are read as one tagged stream. Each
micro-batch is merged into current tables, which hold the newest version of every order, customer
and attribute that dispatch looks at. Then a *tick* looks there for the due orders and appends the
ones not yet emitted with the same link version to the dispatch queue. It reads the orders of two
days and their links, however long the history is. A clock source gives every trigger a batch, so
orders that fall due as the date moves are emitted without new input. The queue is append-only and holds only
(order id, link version): a restart never emits a row twice, an order whose link is later
deleted is emitted again with the newer link version, and names or contacts that arrive
after an order was emitted still reach its row, which is read from the current state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.columns import filter_relative_dates
from orderlake.operators.versions import BY_UPDATE
from orderlake.plans.dispatch import (DISPATCH_AS_OF, DISPATCH_ORDER_COLUMNS, DUE_DAYS, LINK_KEY, PALLET_KEY, order_links, orders_due,
                                      unlinked_due)
from orderlake.session import checkpoint_root, prepare
from orderlake.sources.tables import SCHEMAS
from orderlake.streaming.dimension_sync import current_copy, stream_table, upsert_batch

# The tables and what names a record in each.
TABLES = {"order_versions": ("id",), "customer_versions": ("id",), "attribute_versions": ("owner_id", "type", "key")}
QUEUE_SCHEMA = "order_id string, link_version timestamp"
DUE_COLUMNS = ("order_id", "link_version", "order_number", "fulfillment_date", "customer_name", "contact_name",
               "contact_email")


def tagged_stream(spark: SparkSession, base: str, max_files: int | None = None) -> DataFrame:
    """The three version streams as one stream, each row in the struct column named by its table.

    One more row per trigger comes from a clock, so that a trigger without new input still has a batch.
    """
    parts = [stream_table(spark, base, n, max_files).select(F.lit(n).alias("table"), F.struct("*").alias(n))
             for n in TABLES]
    out = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load().select(F.lit("clock").alias("table"))
    for p in parts:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def _current(spark: SparkSession, root: str, name: str) -> DataFrame:
    return current_copy(spark, f"{root}/{name}", SCHEMAS[name])


def land_batch(batch: DataFrame, batch_id: int, current_root: str) -> None:
    """Merge one micro-batch's rows into the current tables, leaving out attributes that dispatch never looks at."""
    attribute = F.col("attribute_versions")
    batch = batch.filter(attribute.isNull() | attribute["key"].isin(LINK_KEY, PALLET_KEY)).persist()
    for n, keys in TABLES.items():
        upsert_batch(batch.filter(F.col("table") == n).select(f"{n}.*"), batch_id, f"{current_root}/{n}", SCHEMAS[n], keys)
    batch.unpersist()


def read_queue(spark: SparkSession, queue: str) -> DataFrame:
    from orderlake.streaming.dimension_sync import _fs
    fs, path = _fs(spark, queue)
    if not fs.exists(path):
        return spark.createDataFrame([], QUEUE_SCHEMA)
    return spark.read.schema(QUEUE_SCHEMA).parquet(queue)


def _around(orders: DataFrame, as_of: dt.date) -> DataFrame:
    """Current orders with a due date. There is one row per order, so dates can be looked up before anything is ranked."""
    return filter_relative_dates(orders, "fulfillment_date", as_of, *DUE_DAYS)


def due_now(spark: SparkSession, current_root: str, as_of: dt.date) -> DataFrame:
    """Orders due by the current tables, with their current link version."""
    o, c, a = (_current(spark, current_root, n) for n in TABLES)
    links = order_links(a).select("order_id", "link_version")
    return orders_due(_around(o, as_of), c, a, as_of).join(links, "order_id", "left").select(*DUE_COLUMNS)


def _same_emission(queue: DataFrame, due: DataFrame):
    """The queue's keys renamed, and the condition that one of them stands for a row of ``due``."""
    emitted = queue.select(F.col("order_id").alias("_o"), F.col("link_version").alias("_v"))
    return emitted, (due["order_id"] == emitted["_o"]) & due["link_version"].eqNullSafe(emitted["_v"])


def emitted_due(spark: SparkSession, current_root: str, queue: str, as_of: dt.date) -> DataFrame:
    """Due orders that were emitted with their current link version, as the current tables know them now."""
    due = due_now(spark, current_root, as_of)
    return due.join(*_same_emission(read_queue(spark, queue), due), "left_semi")


def dispatch_tick(spark: SparkSession, current_root: str, queue: str, as_of: dt.date | None = None) -> None:
    """Emit due orders not yet in the queue with their current link version; ``as_of`` defaults to today."""
    as_of = as_of or spark.range(1).select(F.current_date()).first()[0]
    o, a = (_current(spark, current_root, n) for n in ("order_versions", "attribute_versions"))
    # Both are looked at twice, and they are as small as two days of orders.
    o = _around(o, as_of).select("id", *BY_UPDATE, *DISPATCH_ORDER_COLUMNS).persist()
    a = a.join(o.select(F.col("id").alias("owner_id")), "owner_id", "left_semi").select(a.columns).persist()
    links = order_links(a).select("order_id", "link_version")
    due = unlinked_due(o, a, as_of).select(F.col("id").alias("order_id")).join(links, "order_id", "left")
    due.join(*_same_emission(read_queue(spark, queue), due), "left_anti").write.mode("append").parquet(queue)
    o.unpersist()
    a.unpersist()


def start_orders_due_stream(stream: DataFrame, current_root: str, queue: str, checkpoint: str,
                            as_of: dt.date | None = None, every: str | None = None):
    """Start the checkpointed stream: one run over what has arrived, or a trigger ``every`` interval ("1 hour").

    Without ``as_of`` each trigger looks for the orders due on its own date.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        land_batch(batch, batch_id, current_root)
        dispatch_tick(batch.sparkSession, current_root, queue, as_of)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def run_stream_orders_due(spark: SparkSession, base: str) -> DataFrame:
    """Run the dispatch stream over the landed tables into a fresh queue and return the orders it emitted."""
    import uuid
    prepare(spark)
    root = f"{checkpoint_root(spark)}/orders_due_stream/{uuid.uuid4().hex}"
    q = start_orders_due_stream(tagged_stream(spark, base), f"{root}/current", f"{root}/queue",
                                f"{root}/checkpoint", DISPATCH_AS_OF)
    q.awaitTermination()
    return emitted_due(spark, f"{root}/current", f"{root}/queue", DISPATCH_AS_OF)
