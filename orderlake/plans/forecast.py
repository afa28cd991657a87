"""Sales against forecast on a July-to-June fiscal calendar.

Quarter bounds come from one ``as_of`` date and reach the plans as literals, so the date
filters fold into the Parquet scans. Actual and forecast sides are stacked and grouped
once on the report key instead of being full-outer joined: one shuffle, with map-side
partial sums that also absorb the hot buyer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.calendar import (Quarter, as_date, fiscal_columns, previous_quarter,
                                          quarter_end, quarter_of)
from orderlake.functions.text import label_of_prefix, strip_ws
from orderlake.functions.values import exact, rounded
from orderlake.session import prepare
from orderlake.sources.tables import read_table

REPORT_AS_OF = dt.date(2025, 11, 15)
LEDGER_WINDOW = (dt.date(2025, 7, 1), dt.date(2025, 12, 31))
# How an item's name begins, and the name that all such items go by.
ITEM_ALIASES = {"coconut cream": "coconut cream 20kg"}


def _in(c: str, q: Quarter) -> Column:
    return F.col(c).between(F.lit(q.first), F.lit(q.last))


def _sum_if(cond: Column, value: str) -> Column:
    return F.sum(F.when(cond, exact(value)))


def _r(c: Column, places: int) -> Column:
    return rounded(F.coalesce(c, F.lit(0)), places)


def fiscal_calendar(sales: DataFrame, date_col: str = "txn_date", key: str = "line_id") -> DataFrame:
    """Fiscal year, quarter, the quarter just before and a label for every row."""
    cols = fiscal_columns(date_col)
    return sales.select(key, *[v.alias(k) for k, v in cols.items()])


def fiscal_actuals(sales: DataFrame, as_of) -> DataFrame:
    """Revenue per customer for the current and prior fiscal quarter, by stored fiscal columns."""
    cur = quarter_of(as_date(as_of))
    pri = previous_quarter(cur)

    def is_q(q: Quarter) -> Column:
        return (F.col("txn_fy") == q.fiscal_year) & (F.col("txn_fqtr") == q.fiscal_quarter)

    rows = sales.filter(is_q(cur) | is_q(pri))
    g = rows.groupBy("customer_id").agg(
        F.min("customer_name").alias("customer_name"),
        _sum_if(is_q(cur), "amt").alias("cur"), _sum_if(is_q(pri), "amt").alias("pri"))
    return g.select("customer_id", "customer_name", _r(F.col("cur"), 2).alias("current_qtr_revenue"),
                    _r(F.col("pri"), 2).alias("prior_qtr_revenue"))


def forecast_vs_actual(sales: DataFrame, forecast: DataFrame, as_of) -> DataFrame:
    """Per customer: actual revenue, forecast quantity and revenue for two fiscal quarters.

    Customers from either side are kept, zeros filling the missing side.
    """
    cur = quarter_of(as_date(as_of))
    pri = previous_quarter(cur)
    a = (sales.filter(_in("txn_date", pri) | _in("txn_date", cur))
         .select("customer_id", F.col("customer_name").alias("a_name"),
                 F.lit(None).cast("string").alias("f_name"),
                 F.when(_in("txn_date", cur), exact("amt")).alias("ca"),
                 F.when(_in("txn_date", pri), exact("amt")).alias("pa"),
                 *[F.lit(None).cast("decimal(24,6)").alias(c) for c in ("cq", "cr", "pq", "pr")]))
    f = (forecast.filter(_in("forecast_month", pri) | _in("forecast_month", cur))
         .select("customer_id", F.lit(None).cast("string").alias("a_name"),
                 F.col("customer_name").alias("f_name"),
                 *[F.lit(None).cast("decimal(24,6)").alias(c) for c in ("ca", "pa")],
                 F.when(_in("forecast_month", cur), exact("forecast_qty")).alias("cq"),
                 F.when(_in("forecast_month", cur), exact("forecast_revenue")).alias("cr"),
                 F.when(_in("forecast_month", pri), exact("forecast_qty")).alias("pq"),
                 F.when(_in("forecast_month", pri), exact("forecast_revenue")).alias("pr")))
    g = a.unionByName(f).groupBy("customer_id").agg(
        F.min("a_name").alias("a_name"), F.min("f_name").alias("f_name"),
        *[F.sum(c).alias(c) for c in ("ca", "cq", "cr", "pa", "pq", "pr")])
    return g.select(
        "customer_id", F.coalesce("a_name", "f_name").alias("customer_name"),
        _r(F.col("ca"), 2).alias("current_actual_revenue"),
        _r(F.col("cq"), 2).alias("current_forecast_qty"),
        _r(F.col("cr"), 2).alias("current_forecast_revenue"),
        _r(F.col("pa"), 2).alias("prior_actual_revenue"),
        _r(F.col("pq"), 2).alias("prior_forecast_qty"),
        _r(F.col("pr"), 2).alias("prior_forecast_revenue"))


def forecast_vs_actual_by_product(sales: DataFrame, forecast: DataFrame, as_of) -> DataFrame:
    """Kilograms sold against forecast per customer and item for the prior fiscal quarter.

    Items only forecast are dropped; items are matched exactly as stored.
    """
    pri = previous_quarter(quarter_of(as_date(as_of)))
    a = (sales.filter(_in("txn_date", pri))
         .select("customer_id", "item_name", F.lit(True).alias("is_actual"),
                 exact("qty_kg").alias("akg"), F.lit(None).cast("decimal(24,6)").alias("fkg")))
    f = (forecast.filter(_in("forecast_month", pri) & F.col("item_name").isNotNull())
         .select("customer_id", "item_name", F.lit(False).alias("is_actual"),
                 F.lit(None).cast("decimal(24,6)").alias("akg"), exact("forecast_qtykg").alias("fkg")))
    g = (a.unionByName(f).groupBy("customer_id", "item_name")
         .agg(F.max("is_actual").alias("has_actual"), F.sum("akg").alias("akg"),
              F.sum("fkg").alias("fkg")))
    return g.filter("has_actual").select(
        "customer_id", "item_name", F.lit(pri.fiscal_label).alias("quarter_label"),
        rounded("akg", 3).alias("actual_kg"), _r(F.col("fkg"), 3).alias("forecast_kg"))


def quarter_review(sales: DataFrame, forecast: DataFrame, as_of) -> DataFrame:
    """Kilograms sold and forecast per customer and item for this and the previous calendar quarter."""
    cur = quarter_of(as_date(as_of))
    pri = previous_quarter(cur)
    a = (sales.filter(_in("txn_date", pri) | _in("txn_date", cur))
         .select("customer_id", "item_name",
                 F.when(_in("txn_date", cur), exact("qty_kg")).alias("ca"),
                 F.when(_in("txn_date", pri), exact("qty_kg")).alias("pa"),
                 F.lit(None).cast("decimal(24,6)").alias("cf"),
                 F.lit(None).cast("decimal(24,6)").alias("pf")))
    f = (forecast.filter(_in("forecast_month", pri) | _in("forecast_month", cur))
         .select("customer_id", "item_name",
                 F.lit(None).cast("decimal(24,6)").alias("ca"),
                 F.lit(None).cast("decimal(24,6)").alias("pa"),
                 F.when(_in("forecast_month", cur), exact("forecast_qtykg")).alias("cf"),
                 F.when(_in("forecast_month", pri), exact("forecast_qtykg")).alias("pf")))
    g = a.unionByName(f).groupBy("customer_id", "item_name").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("ca", "cf", "pa", "pf")])
    g = g.filter(F.col("ca") + F.col("cf") + F.col("pa") + F.col("pf") > 0)
    return g.select("customer_id", "item_name", F.lit(cur.calendar_label).alias("current_label"),
                    F.lit(pri.calendar_label).alias("prior_label"),
                    rounded("ca", 3).alias("current_actual_kg"),
                    rounded("cf", 3).alias("current_forecast_kg"),
                    rounded("pa", 3).alias("prior_actual_kg"),
                    rounded("pf", 3).alias("prior_forecast_kg"))


def item_family(aliases: Mapping[str, str] = ITEM_ALIASES) -> Column:
    """Item name trimmed and lower-cased, with differently named packs of one product under one name."""
    return label_of_prefix(F.lower(strip_ws("item_name")), aliases)


def _kilograms(sales: DataFrame, forecast: DataFrame, customer: str, item: Column) -> DataFrame:
    """Sold and forecast kilograms stacked, per ``customer``, item, quarter end and type."""
    a = sales.filter(F.col("qty_kg") > 0).select(
        customer, item.alias("item"), quarter_end("txn_date").alias("quarter_end"), F.lit("actual").alias("type"), exact("qty_kg").alias("kg"))
    f = forecast.filter(F.col("forecast_qtykg").isNotNull()).select(
        customer, item.alias("item"), quarter_end("forecast_month").alias("quarter_end"), F.lit("forecast").alias("type"),
        exact("forecast_qtykg").alias("kg"))
    return a.unionByName(f)


def forecast_actual_ledger(sales: DataFrame, forecast: DataFrame, first: dt.date, last: dt.date,
                           aliases: Mapping[str, str] | None = None, customers: Sequence[str] = ()) -> DataFrame:
    """Forecast and actual kilograms stacked by customer name, item, quarter end and type.

    ``aliases`` gives items that begin alike one name, and ``customers`` keeps only those customer names.
    """
    a = sales.filter(F.col("txn_date").between(F.lit(first), F.lit(last)))
    f = forecast.filter(F.col("forecast_month").between(F.lit(first), F.lit(last)))
    if customers:
        a, f = (side.filter(F.col("customer_name").isin(list(customers))) for side in (a, f))
    return (_kilograms(a, f, "customer_name", item_family(aliases or {})).groupBy("customer_name", "item", "quarter_end", "type")
            .agg(rounded(F.sum("kg"), 3).alias("kg")))


def forecast_accuracy(sales: DataFrame, forecast: DataFrame, aliases: Mapping[str, str] = ITEM_ALIASES) -> DataFrame:
    """Forecast against actual kilograms per customer, item family and calendar quarter, from either side.

    Credits and lines without a weight don't count as sold; every forecast row counts.
    """
    g = _kilograms(sales, forecast, "customer_id", item_family(aliases)).groupBy("customer_id", "item", "quarter_end").agg(
        *[F.coalesce(F.sum(F.when(F.col("type") == kind, F.col("kg"))), F.lit(0)).alias(kind) for kind in ("forecast", "actual")])
    return g.select("customer_id", "item", "quarter_end", rounded("forecast", 3).alias("forecast_kg"),
                    rounded("actual", 3).alias("actual_kg"), rounded(F.col("actual") - F.col("forecast"), 3).alias("gap_kg"))


def publish_report_view(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Register a report under ``name`` for SQL users and return the named view."""
    df.createOrReplaceTempView(name)
    return spark.table(name)


def publish_report_views(spark: SparkSession, sales: DataFrame, forecast: DataFrame, as_of) -> dict[str, DataFrame]:
    """Register the fiscal actuals and both forecast comparisons for ``as_of`` as named
    views, so that analysts can query them with parameterised SQL
    (``spark.sql("... WHERE customer_id = :id", args={"id": ...})``)."""
    reports = {"fiscal_actuals": fiscal_actuals(sales, as_of),
               "forecast_vs_actual": forecast_vs_actual(sales, forecast, as_of),
               "forecast_vs_actual_by_product": forecast_vs_actual_by_product(sales, forecast, as_of)}
    return {name: publish_report_view(spark, name, df) for name, df in reports.items()}


def forecast_report(spark: SparkSession, base: str, as_of) -> DataFrame:
    """The customer forecast report for ``as_of``, published as the view ``forecast_vs_actual``."""
    prepare(spark)
    df = forecast_vs_actual(read_table(spark, base, "invoice_lines"),
                            read_table(spark, base, "forecast_months"), as_of)
    return publish_report_view(spark, "forecast_vs_actual", df)


# ---------------------------------------------------------------- jobs over landed tables

def _sf(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    return read_table(spark, base, "invoice_lines"), read_table(spark, base, "forecast_months")


def run_fiscal_calendar(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return fiscal_calendar(read_table(spark, base, "invoice_lines"))


def run_fiscal_actuals(spark: SparkSession, base: str) -> DataFrame:
    prepare(spark)
    return fiscal_actuals(read_table(spark, base, "invoice_lines"), REPORT_AS_OF)


def run_forecast_vs_actual(spark: SparkSession, base: str) -> DataFrame:
    return forecast_report(spark, base, REPORT_AS_OF)


def run_forecast_vs_actual_by_product(spark: SparkSession, base: str) -> DataFrame:
    return forecast_vs_actual_by_product(*_sf(spark, base), REPORT_AS_OF)


def run_quarter_review(spark: SparkSession, base: str) -> DataFrame:
    return quarter_review(*_sf(spark, base), REPORT_AS_OF)


def run_forecast_actual_ledger(spark: SparkSession, base: str) -> DataFrame:
    return forecast_actual_ledger(*_sf(spark, base), *LEDGER_WINDOW)


def run_forecast_accuracy(spark: SparkSession, base: str) -> DataFrame:
    return forecast_accuracy(*_sf(spark, base))
