"""Warehouse dispatch: which orders are due, the run sheet, and outbound warehouse orders.

Due orders are a small slice of the order book, so after the newest-version step every
later join (customers, attributes, lines) works on that slice; adaptive execution turns
those joins into broadcasts once it has measured the slice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.text import clean_enum, leading_number
from orderlake.functions.values import json_text, sales_order_id
from orderlake.operators.columns import filter_relative_dates
from orderlake.operators.versions import BY_SYNC, BY_UPDATE, latest_attribute_rows, latest_of
from orderlake.session import prepare, run_folder
from orderlake.sources.tables import read_table

# An order is due today and the day before its date.
DUE_DAYS = (0, 1)
DISPATCH_AS_OF = dt.date(2025, 11, 15)
LINK_KEY = "wms-sales-order-id"
PALLET_KEY = "pallet-status"

DISPATCH_COLUMNS = ("order_id", "order_number", "customer_name", "state", "fulfillment_date",
                    "fulfillment_type", "customer_id", "contact_id", "location_name",
                    "location_address_country_code", "location_address_region_code",
                    "location_address_city", "location_address_postal_code",
                    "location_address_line1", "location_address_line2", "location_address_line3",
                    "internal_notes", "invoice_notes", "customer_notes", "pallet_status",
                    "contact_name", "contact_email")


# Order, customer and line columns each dispatch job reads (the scans are pruned to these).
DISPATCH_ORDER_COLUMNS = ("order_number", "state", "fulfillment_date", "fulfillment_type", "customer_id",
                          "contact_id", "contact_name", "contact_email", "location_name",
                          "location_address_country_code", "location_address_region_code",
                          "location_address_city", "location_address_postal_code",
                          "location_address_line1", "location_address_line2", "location_address_line3",
                          "internal_notes", "invoice_notes", "customer_notes")
DISPATCH_CUSTOMER_COLUMNS = ("name", "billing_contact_name", "billing_contact_email")
RUN_SHEET_ORDER_COLUMNS = ("order_number", "customer_id", "fulfillment_date", "location_name",
                           "location_address_line1", "location_address_city",
                           "location_address_postal_code", "customer_notes", "internal_notes")
RUN_SHEET_LINE_COLUMNS = ("order_id", "product_name", "variant_name", "unit_quantity", "variant_unit")
OUTBOUND_LINE_COLUMNS = ("order_id", "variant_sku", "product_name", "variant_name", "unit_quantity",
                         "variant_unit")


def order_links(attrs: DataFrame) -> DataFrame:
    """Each order's latest warehouse link row with its sales order id and whether it is valid."""
    rows = latest_attribute_rows(attrs, "order", LINK_KEY, BY_UPDATE)
    return rows.select(F.col("owner_id").alias("order_id"),
                       sales_order_id("value").alias("sales_order_id"), "deleted_at",
                       F.col("updated_at").alias("link_version"),
                       (sales_order_id("value").isNotNull() & F.col("deleted_at").isNull()).alias("valid"))


def enrich_order_contacts(orders: DataFrame, customers: DataFrame, attrs: DataFrame) -> DataFrame:
    """Dispatch columns: customer name, pallet status, and contact fallbacks.

    The contact name falls back to the billing contact, then the customer name; the
    email falls back to the billing email.
    """
    c = customers.select(F.col("id").alias("_cid"), F.col("name").alias("customer_name"),
                         "billing_contact_name", "billing_contact_email")
    pallet = latest_attribute_rows(attrs, "customer", PALLET_KEY, BY_UPDATE).select(
        F.col("owner_id").alias("_pid"), json_text("value").alias("pallet_status"))
    j = (orders.join(c, orders["customer_id"] == c["_cid"], "left")
         .join(pallet, orders["customer_id"] == pallet["_pid"], "left"))
    return j.select(
        F.col("id").alias("order_id"), "order_number", "customer_name", "state", "fulfillment_date",
        "fulfillment_type", "customer_id", "contact_id", "location_name",
        "location_address_country_code", "location_address_region_code", "location_address_city",
        "location_address_postal_code", "location_address_line1", "location_address_line2",
        "location_address_line3", "internal_notes", "invoice_notes", "customer_notes", "pallet_status",
        F.coalesce("contact_name", "billing_contact_name", "customer_name").alias("contact_name"),
        F.coalesce("contact_email", "billing_contact_email").alias("contact_email"))


def unlinked_due(orders: DataFrame, attrs: DataFrame, as_of: dt.date) -> DataFrame:
    """Newest versions of the confirmed orders due on ``as_of`` or the day after with no valid warehouse link.

    A latest link that is soft-deleted, or has no id, makes the order due again.
    """
    newest = latest_of(orders, DISPATCH_ORDER_COLUMNS, order_by=BY_UPDATE).filter(clean_enum("state") == "confirmed")
    o = filter_relative_dates(newest, "fulfillment_date", as_of, *DUE_DAYS)
    valid = order_links(attrs).filter("valid").select(F.col("order_id").alias("id"))
    return o.join(valid, "id", "left_anti")


def orders_due(orders: DataFrame, customers: DataFrame, attrs: DataFrame, as_of: dt.date) -> DataFrame:
    """Dispatch columns of the due orders (see ``unlinked_due``)."""
    o = unlinked_due(orders, attrs, as_of)
    return enrich_order_contacts(o, latest_of(customers, DISPATCH_CUSTOMER_COLUMNS, order_by=BY_UPDATE), attrs)


def linked_orders(orders: DataFrame, customers: DataFrame, attrs: DataFrame) -> DataFrame:
    """Dispatch columns for every order that has ever had a warehouse link row."""
    ever = (attrs.filter((F.col("type") == "order") & (F.col("key") == LINK_KEY))
            .select(F.col("owner_id").alias("id")).distinct())
    o = latest_of(orders, DISPATCH_ORDER_COLUMNS, order_by=BY_UPDATE).join(ever, "id", "left_semi")
    return enrich_order_contacts(o, latest_of(customers, DISPATCH_CUSTOMER_COLUMNS, order_by=BY_UPDATE), attrs)


def run_sheet(orders: DataFrame, lines: DataFrame, customers: DataFrame, attrs: DataFrame,
              day: dt.date, excluded_customers=()) -> DataFrame:
    """The day's orders line by line, with address, notes and the raw pallet value.

    Orders without lines keep one row; orders of excluded or missing customers go. Lines
    are not ghost-filtered.
    """
    o = latest_of(orders, RUN_SHEET_ORDER_COLUMNS, order_by=BY_SYNC).filter(
        (F.col("fulfillment_date") == F.lit(day)) & F.col("customer_id").isNotNull())
    if excluded_customers:
        o = o.filter(~F.col("customer_id").isin(list(excluded_customers)))
    c = latest_of(customers, ["name"], order_by=BY_SYNC).select(F.col("id").alias("_cid"),
                                                           F.col("name").alias("customer_name"))
    pallet = latest_attribute_rows(attrs, "customer", PALLET_KEY, BY_UPDATE).select(
        F.col("owner_id").alias("_pid"), F.col("value").alias("pallet_status_raw"))
    ln = latest_of(lines, RUN_SHEET_LINE_COLUMNS, order_by=BY_SYNC).select(
        F.col("order_id").alias("_oid"), F.col("id").alias("line_id"), "product_name", "variant_name",
        "unit_quantity", "variant_unit")
    j = (o.join(c, o["customer_id"] == c["_cid"], "left")
         .join(pallet, o["customer_id"] == pallet["_pid"], "left")
         .join(ln, o["id"] == ln["_oid"], "left"))
    return j.select(F.col("id").alias("order_id"), "order_number", "customer_id", "customer_name",
                    "fulfillment_date", "location_name", "location_address_line1",
                    "location_address_city", "location_address_postal_code", "customer_notes",
                    "internal_notes", "pallet_status_raw", "line_id", "product_name", "variant_name",
                    "unit_quantity", "variant_unit")


def outbound_orders(due: DataFrame, lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One nested warehouse order per due order, and the orders set aside with a reason.

    A bad or zero quantity ships as 1 and is flagged. Orders without an order number or
    without items are set aside.
    """
    ln = latest_of(lines, OUTBOUND_LINE_COLUMNS, order_by=BY_SYNC).join(
        due.select(F.col("order_id").alias("_oid")), F.col("order_id") == F.col("_oid"), "left_semi")
    qty = leading_number("unit_quantity")
    bad = qty.isNull() | (qty == 0)
    items = ln.select("order_id", F.struct(
        F.col("id").alias("line_id"), F.col("variant_sku").alias("sku"),
        F.concat_ws(" ", "product_name", "variant_name").alias("name"),
        F.when(bad, F.lit(1.0)).otherwise(qty).alias("quantity"),
        F.col("variant_unit").alias("unit"), bad.alias("bad_quantity")).alias("item"))
    g = items.groupBy("order_id").agg(F.array_sort(F.collect_list("item")).alias("items"))
    g = g.select("order_id", F.transform("items", lambda x: x.dropFields("line_id")).alias("items"))
    j = due.join(g, "order_id", "left")
    reason = (F.when(F.col("order_number").isNull(), F.lit("missing order number"))
              .when(F.col("items").isNull(), F.lit("no items")))
    j = j.withColumn("reason", reason)
    out = j.filter(F.col("reason").isNull()).select(
        "order_id", F.col("order_number").alias("reference"), "customer_name",
        F.date_format("fulfillment_date", "yyyy-MM-dd").alias("delivery_date"),
        F.size("items").alias("item_count"), "items")
    rejected = j.filter(F.col("reason").isNotNull()).select("order_id", "order_number", "reason")
    return out, rejected


def write_queue(df: DataFrame, path: str) -> DataFrame:
    """Append rows to a queue table at ``path`` and return what was written."""
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# ---------------------------------------------------------------- jobs over landed tables

def _tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    prepare(spark)
    return [read_table(spark, base, n) for n in names]


def run_orders_due(spark: SparkSession, base: str) -> DataFrame:
    """Select due orders and write them to a fresh dispatch queue table."""
    o, c, a = _tables(spark, base, "order_versions", "customer_versions", "attribute_versions")
    return write_queue(orders_due(o, c, a, DISPATCH_AS_OF), run_folder(spark, "dispatch_queue"))


def run_linked_orders(spark: SparkSession, base: str) -> DataFrame:
    o, c, a = _tables(spark, base, "order_versions", "customer_versions", "attribute_versions")
    return linked_orders(o, c, a)


def run_run_sheet(spark: SparkSession, base: str) -> DataFrame:
    o, ln, c, a = _tables(spark, base, "order_versions", "line_versions", "customer_versions",
                          "attribute_versions")
    return run_sheet(o, ln, c, a, DISPATCH_AS_OF + dt.timedelta(days=1))


def run_outbound_orders(spark: SparkSession, base: str) -> DataFrame:
    """Build warehouse orders for the due orders, write the outbox and the set-aside orders."""
    o, ln, c, a = _tables(spark, base, "order_versions", "line_versions", "customer_versions",
                          "attribute_versions")
    out, rejected = outbound_orders(orders_due(o, c, a, DISPATCH_AS_OF), ln)
    folder = run_folder(spark, "warehouse_outbox")
    rejected.write.mode("append").parquet(folder + "/set_aside")
    payload = out.withColumn("payload", F.to_json(F.struct(*out.columns)))
    written = write_queue(payload, folder + "/outbox")
    return written.drop("payload")
