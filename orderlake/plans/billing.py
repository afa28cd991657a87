"""From the order book to the accounts: invoices still to be drafted, and what was sent but not billed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.text import allowed, plain_number, strip_ws
from orderlake.functions.values import MONEY, cents_to_money, exact
from orderlake.operators.versions import latest_attributes, latest_of, live_children, pivot_attributes
from orderlake.plans.orderbook import ORDER_STATES, month_of, write_segments
from orderlake.session import prepare, run_folder
from orderlake.sources.tables import read_tables

TABLES = ("order_versions", "line_versions", "fee_versions", "customer_versions", "attribute_versions")
DRAFT_LINE = "struct<kind:string,id:string,sku:string,description:string,quantity:double,subtotal:decimal(18,2),tax:decimal(18,2)>"


def _blank(c: str) -> Column:
    return F.coalesce(strip_ws(c), F.lit("")) == ""


def accounting_ids(customers: DataFrame, attrs: DataFrame) -> DataFrame:
    """``customer_id, accounting_customer_id`` of every customer, the latter as stored."""
    known = pivot_attributes(latest_of(customers, []), attrs, "customer", ["accounting-customer-id"])
    return known.select(F.col("id").alias("customer_id"), "accounting_customer_id")


def _complete_orders(orders: DataFrame, cols: list[str]) -> DataFrame:
    o = latest_of(orders, ["state", "customer_id", *cols])
    return o.filter(allowed("state", ORDER_STATES) == "complete").select("id", "updated_at", "customer_id", *cols)


def billing_gap(orders: DataFrame, lines: DataFrame, fees: DataFrame, customers: DataFrame, attrs: DataFrame,
                invoices: DataFrame) -> DataFrame:
    """Per accounting customer and month: the worth of completed orders against the invoiced amount.

    Orders count in the month of their fulfilment, with their live lines and their fees before tax.
    Those whose customer has no numeric accounting id are kept under a null one.
    """
    o = _complete_orders(orders, ["fulfillment_date"]).filter(F.col("fulfillment_date").isNotNull())
    items = latest_of(lines, ["order_id", "subtotal_amount"]).select("order_id", "subtotal_amount", "synced_at").unionByName(
        latest_of(fees, ["order_id", "subtotal_amount"]).select("order_id", "subtotal_amount", F.lit(None).cast("timestamp").alias("synced_at")))
    # Fees carry no clock here, as an edit of the order never removes them.
    live = (F.col("order_id") == F.col("id")) & (F.col("synced_at").isNull() | (F.col("synced_at") >= F.col("updated_at")))
    per_order = (o.join(items, live, "left").groupBy("id", "customer_id", month_of("fulfillment_date").alias("month"))
                 .agg(F.sum("subtotal_amount").alias("cents")))
    # Summed per customer before the customers are joined, so a customer with very many orders is a few rows by then.
    sent = (per_order.groupBy("customer_id", "month").agg(F.count("*").alias("order_count"), F.sum("cents").alias("cents"))
            .join(accounting_ids(customers, attrs), "customer_id", "left"))
    number = strip_ws("accounting_customer_id")
    nothing = F.lit(0).cast("decimal(34,6)")
    sides = sent.select(
        F.when(number.rlike("^[0-9]+$"), number.try_cast("long")).alias("accounting_customer_id"), "month", "order_count",
        (F.coalesce("cents", F.lit(0)).cast("decimal(30,0)") / 100).cast("decimal(34,6)").alias("ordered"), nothing.alias("invoiced"),
    ).unionByName(invoices.groupBy("customer_id", month_of("txn_date").alias("month")).agg(F.sum(exact("amt")).alias("amt")).select(
        F.col("customer_id").alias("accounting_customer_id"), "month", F.lit(0).cast("long").alias("order_count"), nothing.alias("ordered"),
        F.coalesce(F.col("amt").cast("decimal(34,6)"), nothing).alias("invoiced")))
    both = sides.groupBy("accounting_customer_id", "month").agg(
        F.sum("order_count").alias("order_count"), *[F.round(F.sum(c), 2).alias(c) for c in ("ordered", "invoiced")])
    return both.select("accounting_customer_id", "month", "order_count", F.col("ordered").cast("double").alias("ordered"),
                       F.col("invoiced").cast("double").alias("invoiced"), (F.col("invoiced") - F.col("ordered")).cast("double").alias("gap"))


def _draft_lines(lines: DataFrame, fees: DataFrame, orders: DataFrame) -> DataFrame:
    """Per order, its live lines by id and then its fees by id."""
    cols = ["order_id", "variant_sku", "product_name", "variant_name", "unit_quantity", "subtotal_amount", "tax_amount"]
    live = live_children(latest_of(lines, cols), orders)
    goods = live.select("order_id", F.lit(0).alias("part"), "id", F.struct(
        F.lit("product").alias("kind"), "id", F.col("variant_sku").alias("sku"), F.concat_ws(" ", "product_name", "variant_name").alias("description"),
        plain_number("unit_quantity").alias("quantity"), cents_to_money("subtotal_amount").alias("subtotal"),
        cents_to_money("tax_amount").alias("tax")).cast(DRAFT_LINE).alias("line"))
    charges = latest_of(fees, ["order_id", "description", "subtotal_amount", "total_amount"]).select(
        "order_id", F.lit(1).alias("part"), "id", F.struct(
            F.lit("fee").alias("kind"), "id", F.lit(None).alias("sku"), strip_ws("description").alias("description"), F.lit(None).alias("quantity"),
            cents_to_money("subtotal_amount").alias("subtotal"),
            cents_to_money(F.col("total_amount") - F.col("subtotal_amount")).alias("tax")).cast(DRAFT_LINE).alias("line"))
    return goods.unionByName(charges).groupBy("order_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("part", "id", "line"))), lambda x: x["line"]).alias("lines"),
        F.sum(F.coalesce("line.subtotal", F.lit(0)) + F.coalesce("line.tax", F.lit(0))).cast(MONEY).alias("total"))


def invoice_drafts(orders: DataFrame, lines: DataFrame, fees: DataFrame, customers: DataFrame, attrs: DataFrame) -> DataFrame:
    """A draft for every completed order that accounting has no invoice of.

    ``missing`` names what keeps a draft from being sent: the customer's accounting id, or any line.
    """
    billed = latest_attributes(attrs, "order", ["accounting-invoice-id"]).filter(~_blank("`accounting-invoice-id`"))
    due = (_complete_orders(orders, ["order_number"]).join(billed, F.col("id") == F.col("owner_id"), "left_anti"))
    drafts = (due.join(_draft_lines(lines, fees, due), due["id"] == F.col("order_id"), "left").drop("order_id")
              .join(accounting_ids(customers, attrs), "customer_id", "left"))
    found = F.coalesce("lines", F.array().cast(f"array<{DRAFT_LINE}>"))
    missing = F.array(F.when(_blank("accounting_customer_id"), F.lit("customer")), F.when(F.size(found) == 0, F.lit("lines")))
    return drafts.select(F.col("id").alias("order_id"), "order_number", "accounting_customer_id", found.alias("lines"),
                         F.coalesce("total", F.lit(0).cast(MONEY)).alias("total"), F.array_compact(missing).alias("missing"))


def run_billing_gap(spark: SparkSession, base: str) -> DataFrame:
    """What each customer was sent against what they were invoiced, month by month."""
    prepare(spark)
    return billing_gap(*read_tables(spark, base, *TABLES, "invoice_lines"))


def run_invoice_drafts(spark: SparkSession, base: str) -> DataFrame:
    """Write complete drafts to ``segment=ready``, set the others aside with their reasons, and return both."""
    prepare(spark)
    drafts = invoice_drafts(*read_tables(spark, base, *TABLES))
    path = run_folder(spark, "invoice_drafts")
    write_segments(drafts.withColumn("segment", F.when(F.size("missing") == 0, "ready").otherwise("set_aside")), path)
    return spark.read.schema(drafts.schema).parquet(path).select(drafts.columns)
