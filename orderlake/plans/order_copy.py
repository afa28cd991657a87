"""A stored copy of the order book, kept by fulfilment month and brought up to date by what changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.versions import latest_version
from orderlake.sources.history import MONTH, month_text
from orderlake.sources.partitioned import HELD_IN, read_partitions, upsert_partitions
from orderlake.sources.tables import SCHEMAS

COPY_SCHEMA = f"{SCHEMAS['order_versions']}, {MONTH} string"


def current_by_month(orders: DataFrame) -> DataFrame:
    """Newest version of every order with its fulfilment month ('none' if it has no date)."""
    return latest_version(orders).withColumn(MONTH, month_text(F.col("fulfillment_date")))


def update_copy(path: str, orders: DataFrame) -> DataFrame:
    """Bring the copy at ``path`` up to date with the newest versions in ``orders``.

    Returns the whole copy; ``change`` says whether an order was replaced, added or kept.
    """
    updates = upsert_partitions(path, COPY_SCHEMA, current_by_month(orders), MONTH)
    changed = updates.select("id", F.when(F.col(HELD_IN).isNull(), "added").otherwise("replaced").alias("change"))
    return read_partitions(orders.sparkSession, path, COPY_SCHEMA, MONTH).join(changed, "id", "left").fillna("kept", ["change"])
