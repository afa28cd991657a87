"""Whether customers buy more or less than they did."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.calendar import months_before, previous_quarter, quarter_of
from orderlake.functions.values import exact
from orderlake.operators.rollups import period_sums
from orderlake.session import prepare
from orderlake.sources.tables import read_table

GROWTH_AS_OF = dt.date(2026, 3, 31)


def customer_growth(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Invoiced amount per customer in the quarter of ``as_of``, the one before and the same one a year earlier.

    Every customer who was ever invoiced has a row. ``yearly_change_pct`` is null without sales a year earlier.
    """
    now = quarter_of(as_of)
    periods = {"quarter": now, "quarter_before": previous_quarter(now), "year_before": quarter_of(months_before(now.first, 12))}
    g = period_sums(sales.select("customer_id", "txn_date", exact("amt").alias("sold")), ["customer_id"], "txn_date", ["sold"],
                    {name: (q.first, q.last) for name, q in periods.items()})
    change = F.when(F.col("sold_year_before") > 0, (F.col("sold_quarter") - F.col("sold_year_before")).cast("double")
                    / F.col("sold_year_before").cast("double") * 100)
    return g.select("customer_id", *[F.round(f"sold_{name}", 2).cast("double").alias(f"sold_{name}") for name in periods],
                    F.round(change, 1).alias("yearly_change_pct"))


def run_customer_growth(spark: SparkSession, base: str) -> DataFrame:
    """Quarterly sales per customer against the quarter and the year before."""
    prepare(spark)
    return customer_growth(read_table(spark, base, "invoice_lines"), GROWTH_AS_OF)
