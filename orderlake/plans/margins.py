"""What sales earned, with every invoice line costed at the landed cost in force on its date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.values import exact
from orderlake.operators.asof import in_force
from orderlake.session import prepare
from orderlake.sources.tables import read_table


def costed_lines(sales: DataFrame, shipments: DataFrame) -> DataFrame:
    """Invoice lines with ``unit_cost``: the landed cost of the item's newest shipment up to the line's date.

    Lines without an item, or sold before its first costed shipment, have none.
    """
    costs = shipments.filter(F.col("landed_cost").isNotNull()).select("item_id", "txn_date", "landed_cost")
    return in_force(sales, costs, ["item_id"], "txn_date", "txn_date", "landed_cost", "unit_cost")


def sales_margin(sales: DataFrame, shipments: DataFrame) -> DataFrame:
    """Revenue, cost and profit per customer and fiscal quarter, by the stored fiscal columns.

    Profit compares only costed lines with their cost; the others are counted. Credit lines count with
    their negative quantity and amount.
    """
    lines = costed_lines(sales.select("customer_id", "txn_fy", "txn_fqtr", "item_id", "txn_date", "qty", "amt"), shipments)
    costed = F.col("unit_cost").isNotNull()
    g = lines.groupBy("customer_id", "txn_fy", "txn_fqtr").agg(
        F.sum(exact("amt")).alias("revenue"), F.sum(F.when(costed, exact("amt"))).alias("costed_revenue"),
        F.sum(exact(F.col("qty") * F.col("unit_cost"))).alias("cost"), F.count_if(~costed).alias("uncosted_lines"))
    money = {c: F.coalesce(F.round(F.col(c), 2), F.lit(0)).cast("decimal(24,2)") for c in ("revenue", "costed_revenue", "cost")}
    g = g.withColumn("profit", F.round(F.coalesce("costed_revenue", F.lit(0)) - F.coalesce("cost", F.lit(0)), 2)).withColumns(money)
    return g.select(
        "customer_id", "txn_fy", "txn_fqtr", *[F.col(c).cast("double").alias(c) for c in ("revenue", "costed_revenue", "cost", "profit")],
        F.when(F.col("cost") != 0, F.col("profit").cast("double") / F.col("cost").cast("double") * 100).alias("profit_pct"),
        "uncosted_lines")


def run_sales_margin(spark: SparkSession, base: str) -> DataFrame:
    """Margin per customer and fiscal quarter over the invoice and shipment tables."""
    prepare(spark)
    return sales_margin(read_table(spark, base, "invoice_lines"), read_table(spark, base, "shipment_lines"))
