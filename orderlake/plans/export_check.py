"""Reading the order export back as its importers do, to find the orders they couldn't use."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.columns import coerce_columns, filter_month, localize_timestamps, validate_records
from orderlake.plans.orderbook import LOCAL_ZONE, ORDER_STATES, current_orders
from orderlake.plans.pages import write_snapshot_csv
from orderlake.session import prepare, run_folder
from orderlake.sources.exports import read_keyed_csv
from orderlake.sources.tables import read_tables

EXPORT_COLUMNS = ("id", "updated_at", "order_number", "state", "customer_id", "fulfillment_date", "opened_at", "line_items_count", "total")
REQUIRED = ("order_number", "state", "customer_id", "fulfillment_date")
MONTH = "2026-02"


def checked_export(spark: SparkSession, path: str, month: str, required: Sequence[str] = REQUIRED) -> DataFrame:
    """The orders of one month in a CSV export, typed, with the fields that each one lacks as ``problems``.

    An order belongs to the month in which it was opened by local time, else to that of its fulfilment.
    """
    rows = read_keyed_csv(spark, path, None, "id", ["updated_at"])
    typed = coerce_columns(rows, {"state": ("enum", ORDER_STATES), "line_items_count": "int", "total": "double"})
    local = localize_timestamps(typed, ["opened_at"], LOCAL_ZONE)
    checked = validate_records(filter_month(local, month, date_field="opened_at_local_date"), required)
    return checked.select(F.col("id").alias("order_id"), "order_number", "state", F.col("opened_at_local_date").alias("opened_on"),
                          F.col("line_items_count").cast("int").alias("line_items_count"), "total", "problems")


def run_export_check(spark: SparkSession, base: str) -> DataFrame:
    """Export the current orders as CSV and check the month's orders in what was written."""
    prepare(spark)
    path = run_folder(spark, "order_export")
    write_snapshot_csv(current_orders(*read_tables(spark, base, "order_versions", "attribute_versions")).select(*EXPORT_COLUMNS), path)
    return checked_export(spark, path, MONTH)
