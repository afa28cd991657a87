"""Landed cost of imported stock: containers, their charges and shipping terms.

Containers hold 3 to 30 items, so every per-container list is small; per-item answers
are top-k rank filters or run on distinct (item, date, agreement) rows, which stay
bounded however many lines a popular item has.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions.calendar import months_before
from orderlake.functions.text import strip_ws
from orderlake.functions.values import exact, rounded
from orderlake.operators.rollups import value_changes
from orderlake.session import prepare
from orderlake.sources.tables import read_table

AGREEMENT_AS_OF = dt.date(2026, 3, 31)


def charge_totals(charges: DataFrame) -> DataFrame:
    """Total charges per container (exact sum, rounded to 2 places)."""
    return charges.groupBy("container_number").agg(
        rounded(F.sum(exact("amount")), 2).alias("charges_total"))


def container_costs(charges: DataFrame) -> DataFrame:
    """Per container: total charges and one summed (charge_type, amount) entry per type."""
    by_type = charges.groupBy("container_number", "charge_type").agg(F.sum(exact("amount")).alias("a"))
    g = by_type.groupBy("container_number").agg(
        rounded(F.sum("a"), 2).alias("total"),
        F.array_sort(F.collect_list(F.struct(F.col("charge_type"), rounded("a", 2).alias("amount"))))
        .alias("charges"))
    return g


def top_charges(charges: DataFrame, k: int = 3) -> DataFrame:
    """Each container's ``k`` largest charge types by summed amount."""
    by_type = charges.groupBy("container_number", "charge_type").agg(F.sum(exact("amount")).alias("a"))
    w = Window.partitionBy("container_number").orderBy(F.col("a").desc(), F.col("charge_type"))
    r = by_type.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    return r.select("container_number", "rank", "charge_type", rounded("a", 2).alias("amount"))


def landed_cost(shipments: DataFrame, charges: DataFrame, k: int = 3) -> DataFrame:
    """For every shipped item, its latest row in each of its ``k`` newest containers."""
    rows = shipments.filter(F.col("item_id").isNotNull())
    order = F.struct("txn_date", "landed_cost", "unit_price", "item_name", "shipping_agreement", "unit_name")
    best = rows.groupBy("item_id", "container_number").agg(
        F.max_by(F.struct("txn_date", "item_name", "unit_price", "landed_cost", "shipping_agreement"),
                 order).alias("b"))
    w = Window.partitionBy("item_id").orderBy(F.col("b.txn_date").desc(), F.col("container_number").desc())
    top = best.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    j = top.join(charge_totals(charges), "container_number", "left")
    return j.select("item_id", "rank", "container_number", "b.txn_date", "b.item_name", "b.unit_price",
                    "b.landed_cost", "b.shipping_agreement",
                    F.col("charges_total").alias("container_charges"))


def container_breakdown(shipments: DataFrame, charges: DataFrame) -> DataFrame:
    """Per container: item rows, date span, the first stated agreement and total charges.

    The agreement is taken from the newest row (then by item name) whose agreement is not
    blank. Containers known only from charges still appear.
    """
    stated = F.when(strip_ws("shipping_agreement") != "", F.col("shipping_agreement"))
    s = shipments.select(
        "container_number", F.lit(1).alias("row"), "txn_date",
        F.when(stated.isNotNull(), F.struct(
            (-F.unix_date("txn_date")).alias("d"), F.col("item_name"), stated.alias("a"))).alias("pick"),
        F.lit(None).cast("decimal(24,6)").alias("amount"))
    c = charges.select("container_number", F.lit(0).alias("row"), F.lit(None).cast("date").alias("txn_date"),
                       F.lit(None).cast(s.schema["pick"].dataType).alias("pick"), exact("amount").alias("amount"))
    g = s.unionByName(c).groupBy("container_number").agg(
        F.sum("row").cast("bigint").alias("item_rows"), F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"), F.min("pick").alias("pick"),
        F.sum("amount").alias("charges"))
    return g.select("container_number", "item_rows", "first_date", "last_date",
                    F.col("pick.a").alias("agreement"), rounded("charges", 2).alias("charges_total"))


def agreement_changes(shipments: DataFrame, as_of: dt.date, months: int = 24, k: int = 100,
                      latest: int = 3) -> DataFrame:
    """Per item: how often its shipping agreement changed, the last change and the newest ones.

    Items are keyed by id, else by lower-cased name. The date filter runs before the
    comparison with the previous row. The ``k`` most recently changed items are kept.
    """
    since = months_before(as_of, months)
    rows = (shipments.filter(F.col("txn_date") >= F.lit(since))
            .select(F.coalesce(F.col("item_id").cast("string"), F.lower("item_name")).alias("item_key"), "txn_date", "shipping_agreement"))
    changes = value_changes(rows, "item_key", "txn_date", "shipping_agreement")
    g = changes.groupBy("item_key").agg(
        F.count(F.lit(1)).alias("change_count"), F.max("txn_date").alias("last_change_date"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list(F.array("from", "to"))))).alias("agreements"),
        F.slice(F.sort_array(F.collect_list(F.struct(
            "txn_date", "to", F.concat(F.col("from"), F.lit(" -> "), F.col("to")).alias("t"))), asc=False), 1, latest)
        .alias("recent"))
    out = g.select("item_key", "change_count", "last_change_date", "agreements",
                   F.transform("recent", lambda x: x["t"]).alias("latest_changes"))
    return out.orderBy(F.col("last_change_date").desc(), F.col("item_key")).limit(k)


# ---------------------------------------------------------------- jobs over landed tables

def _sc(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    return read_table(spark, base, "shipment_lines"), read_table(spark, base, "container_charges")


def run_container_costs(spark: SparkSession, base: str) -> DataFrame:
    return container_costs(_sc(spark, base)[1])


def run_top_charges(spark: SparkSession, base: str) -> DataFrame:
    return top_charges(_sc(spark, base)[1])


def run_landed_cost(spark: SparkSession, base: str) -> DataFrame:
    return landed_cost(*_sc(spark, base))


def run_container_breakdown(spark: SparkSession, base: str) -> DataFrame:
    return container_breakdown(*_sc(spark, base))


def run_agreement_changes(spark: SparkSession, base: str) -> DataFrame:
    return agreement_changes(_sc(spark, base)[0], AGREEMENT_AS_OF)
