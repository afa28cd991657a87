"""The order book as it stood at past month ends, rebuilt from what had been synced by then."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.text import allowed
from orderlake.functions.values import MONEY
from orderlake.operators.versions import known_spans
from orderlake.plans.orderbook import ORDER_STATES
from orderlake.session import prepare
from orderlake.sources.tables import read_tables

FIRST_MONTH, LAST_MONTH = dt.date(2024, 7, 1), dt.date(2026, 4, 1)


def month_end_orders(orders: DataFrame, lines: DataFrame, first: dt.date = FIRST_MONTH, last: dt.date = LAST_MONTH) -> DataFrame:
    """Orders, live lines and their value per month end and state, from the rows synced up to each month end.

    Every version is known for a span of month ends. A span adds to the month where it begins and takes
    away after the month where it ends, so the work follows the versions and not versions times months.
    """
    months = (last.year - first.year) * 12 + last.month - first.month + 1
    month = (F.year("synced_at") - first.year) * 12 + F.month("synced_at") - first.month
    seen = F.greatest(month, F.lit(0))
    o = known_spans(orders.filter(month < months), seen, months, ["state"]).select(
        F.col("id").alias("oid"), allowed("state", ORDER_STATES).alias("state"), F.col("updated_at").alias("edited_at"),
        F.col("since").alias("order_since"), F.col("until").alias("order_until"))
    ln = known_spans(lines.filter(month < months), seen, months, ["order_id", "total_amount"])
    live = o.join(ln, (F.col("oid") == F.col("order_id")) & (F.col("synced_at") >= F.col("edited_at"))
                  & (F.col("since") < F.col("order_until")) & (F.col("order_since") < F.col("until")))

    def steps(df: DataFrame, since, until, counts: dict) -> DataFrame:
        ends = F.array(F.struct(since.alias("month"), F.lit(1).alias("sign")), F.struct(until.alias("month"), F.lit(-1).alias("sign")))
        rows = df.select("state", F.explode(ends).alias("end"), *[c.alias(n) for n, c in counts.items()])
        return rows.groupBy("state", "end.month").agg(*[F.sum(F.col(n) * F.col("end.sign")).alias(n) for n in counts])

    zero, one = F.lit(0).cast("decimal(20,0)"), F.lit(1).cast("long")
    of_orders = steps(o, F.col("order_since"), F.col("order_until"), {"order_count": one, "line_count": one * 0, "cents": zero})
    of_lines = steps(live, F.greatest("since", "order_since"), F.least("until", "order_until"),
                     {"order_count": one * 0, "line_count": one, "cents": F.col("total_amount").cast("decimal(20,0)")})
    # From here on there is at most a row per state and month.
    later = of_orders.unionByName(of_lines).filter(F.col("month") < months).withColumn("at", F.explode(F.sequence("month", F.lit(months - 1))))
    g = later.groupBy("at", "state").agg(*[F.sum(c).alias(c) for c in ("order_count", "line_count", "cents")])
    return g.filter(F.col("order_count") > 0).select(
        F.last_day(F.add_months(F.lit(first), F.col("at"))).alias("month_end"), "state", "order_count", "line_count",
        (F.coalesce("cents", zero) / 100).cast(MONEY).alias("line_total"))


def run_month_end_orders(spark: SparkSession, base: str) -> DataFrame:
    """The order book at every month end from July 2024 to April 2026."""
    prepare(spark)
    return month_end_orders(*read_tables(spark, base, "order_versions", "line_versions"))
