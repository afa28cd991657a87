"""Customer price lists: filling line prices as of the order, and auditing listed prices
against what each customer was last charged.

A price list holds one row per customer, variant and ``effective_from`` instant. Lines
take the newest entry in force when their order was opened; a price on the line itself
wins. The audit compares each customer's current listed price with the price on their
most recent order line for that variant, found with one aggregation (``max_by`` over the
order time), so a customer with a large share of all lines is reduced map-side instead of
being sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions.values import cents_to_money
from orderlake.operators.asof import in_force
from orderlake.operators.versions import latest_of, latest_version, live_children

PRICE_TOLERANCE = 0.005


def price_lines(lines: DataFrame, price_list: DataFrame, customer: str = "customer_id", variant: str = "variant_id",
                ordered_at: str = "opened_at", own_price: str = "unit_price") -> DataFrame:
    """Lines with ``list_price`` (the entry in force at ``ordered_at``), ``price`` (the
    line's own price, else the listed one) and ``price_source`` ('line', 'list' or null).
    """
    out = in_force(lines, price_list, [customer, variant], ordered_at, "effective_from", "price", "list_price")
    source = F.when(F.col(own_price).isNotNull(), F.lit("line")).when(F.col("list_price").isNotNull(), F.lit("list"))
    return out.select("*", F.coalesce(F.col(own_price), F.col("list_price")).alias("price"), source.alias("price_source"))


def last_order_prices(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Per customer and variant, the unit price on the live line of their most recently
    opened order (ties broken by line id), with that order's opening time."""
    o = latest_of(orders, ["customer_id", "opened_at"]).filter(F.col("customer_id").isNotNull())
    live = live_children(latest_of(lines, ["order_id", "variant_id", "unit_price_amount"]), o,
                         parent_cols=["customer_id", "opened_at"])
    live = live.filter(F.col("variant_id").isNotNull())
    at = F.struct(F.col("parent_opened_at"), F.col("id"))
    return (live.groupBy(F.col("parent_customer_id").alias("customer_id"), "variant_id")
                .agg(F.max_by(cents_to_money("unit_price_amount"), at).alias("last_order_price"),
                     F.max("parent_opened_at").alias("last_ordered_at")))


def price_list_audit(price_list: DataFrame, lines: DataFrame, orders: DataFrame,
                     tolerance: float = PRICE_TOLERANCE) -> DataFrame:
    """Each customer's current listed price per variant against their last order price.

    ``status`` is 'matched' within ``tolerance``, 'different', or 'never ordered'.
    """
    current = latest_version(price_list.select("customer_id", "variant_id", "effective_from", "price"),
                             ["customer_id", "variant_id"], ["effective_from"])
    last = last_order_prices(lines, orders)
    j = current.join(last, ["customer_id", "variant_id"], "left")
    delta = (F.col("price").cast("decimal(18,2)") - F.col("last_order_price")).cast("decimal(18,2)")
    status = (F.when(F.col("last_order_price").isNull(), F.lit("never ordered"))
              .when(F.abs(delta) <= F.lit(tolerance), F.lit("matched")).otherwise(F.lit("different")))
    return j.select("customer_id", "variant_id", "effective_from", F.col("price").alias("list_price"),
                    "last_order_price", "last_ordered_at", delta.alias("delta"), status.alias("status"))


def priced_order_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Live lines with their order's customer and opening time, ready for ``price_lines``."""
    o = latest_of(orders, ["customer_id", "opened_at"])
    live = live_children(latest_of(lines, ["order_id", "variant_id", "unit_price_amount"]), o,
                         parent_cols=["customer_id", "opened_at"])
    return live.select("id", "order_id", F.col("parent_customer_id").alias("customer_id"), "variant_id",
                       F.col("parent_opened_at").alias("opened_at"),
                       cents_to_money("unit_price_amount").alias("unit_price"))

