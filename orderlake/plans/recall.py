"""Recalls: who was sent goods of a lot, and how to reach them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.text import clean_enum, strip_ws
from orderlake.operators.versions import latest_of
from orderlake.session import prepare
from orderlake.sources.tables import read_table

CONTACT_COLUMNS = ("name", "billing_contact_email", "billing_contact_phone")


def lot_recall(picks: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per SKU, lot and customer: the orders that goods of the lot were dispatched with, and the contact.

    Orders in any state count. Those that are unknown or have no customer are kept under a null one.
    """
    sent = (picks.filter(clean_enum("status") == "dispatched").dropDuplicates(["seq"])
            .select(F.upper(strip_ws("sku")).alias("sku"), strip_ws("lot").alias("lot"), "order_id").distinct())
    buyer = latest_of(orders, ["customer_id"]).select(F.col("id").alias("order_id"), "customer_id")
    g = (sent.join(buyer, "order_id", "left").groupBy("sku", "lot", "customer_id")
         .agg(F.sort_array(F.collect_list("order_id")).alias("order_ids")))
    contact = latest_of(customers, CONTACT_COLUMNS).select(
        F.col("id").alias("customer_id"), F.col("name").alias("customer_name"), *CONTACT_COLUMNS[1:])
    return g.join(contact, "customer_id", "left").select(
        "sku", "lot", "customer_id", "customer_name", *CONTACT_COLUMNS[1:], F.size("order_ids").cast("long").alias("order_count"), "order_ids")


def run_lot_recall(spark: SparkSession, base: str) -> DataFrame:
    """Every lot that was dispatched, with the customers to call."""
    prepare(spark)
    return lot_recall(*(read_table(spark, base, n) for n in ("picks", "order_versions", "customer_versions")))
