"""Period sums, value changes and batch slices.

``period_sums`` is one aggregation with a map-side partial step per group key, so a hot
customer is summed in every task before the shuffle. ``value_changes`` compares each row
with the one before it within its key, after removing repeated rows. ``batch_slice`` takes
the next batch of a work table in a total order, and ``runs`` numbers all batches.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import run_folder


def period_sums(df: DataFrame, keys: Sequence[str], date_col: str, measures: Sequence[str],
                periods: Mapping[str, tuple[dt.date, dt.date]], keep_empty: bool = True) -> DataFrame:
    """One sum per measure and inclusive period, as ``<measure>_<period>`` columns.

    With ``keep_empty`` every group of ``df`` appears, with zeros where it has no rows in a
    period. Without it only rows inside some period are read, so the date filter reaches
    the scan, and groups with no such rows are absent.
    """
    day = F.to_date(F.col(date_col))
    within = {p: day.between(F.lit(a), F.lit(b)) for p, (a, b) in periods.items()}
    src = df
    if not keep_empty:
        any_period = F.lit(False)
        for cond in within.values():
            any_period = any_period | cond
        src = df.filter(any_period)
    aggs = [F.coalesce(F.sum(F.when(cond, F.col(m))), F.lit(0)).alias(f"{m}_{p}")
            for m in measures for p, cond in within.items()]
    return src.groupBy(*keys).agg(*aggs)


def value_changes(df: DataFrame, key: Sequence[str] | str, order_by: Sequence[str] | str,
                  value: str) -> DataFrame:
    """Rows where ``value`` differs from the value before it within the key, as
    ``from`` and ``to`` with the ordering columns of the later row.

    Repeated rows count once. A null on either side is not a change. Rows with equal
    ordering columns are ordered by the value, so the result does not depend on the order
    in which rows arrive.
    """
    keys = [key] if isinstance(key, str) else list(key)
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    rows = df.select(*keys, *order, value).distinct()
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc_nulls_first() for c in order],
                                          F.col(value).asc_nulls_first())
    seq = rows.select(*keys, *order, F.lag(value).over(w).alias("from"), F.col(value).alias("to"))
    return seq.filter(F.col("from").isNotNull() & F.col("to").isNotNull() & (F.col("from") != F.col("to")))


def numbered(df: DataFrame, order_by: Sequence[str], name: str = "position") -> DataFrame:
    """``df`` with every row's number in ``order_by`` order, from 1 on.

    The order is made total with the remaining columns, nulls last. Rows are dealt to tasks by ranges of
    that order and written once; a row's number is its place within its range plus the size of the
    ranges before it, so no task ever holds more than its range.
    """
    order = [*order_by, *[c for c in df.columns if c not in set(order_by) and df.schema[c].dataType.typeName() not in ("map", "variant")]]
    order = [F.col(c).asc_nulls_last() for c in order]
    spark, path = df.sparkSession, run_folder(df.sparkSession, "numbered")
    df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    ranges = spark.read.schema(df.withColumn("_range", F.lit(0)).schema).parquet(path)
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range.
    sizes = ranges.groupBy("_range").count().select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranges.withColumn("_place", place).join(F.broadcast(sizes), "_range").select(*df.columns, (F.col("_place") + F.col("_before")).alias(name))


def batch_slice(df: DataFrame, order_by: Sequence[str], offset: int = 0, limit: int | None = None) -> DataFrame:
    """The batch of a work table that starts after ``offset`` rows in ``order_by`` order.

    Consecutive batches neither overlap nor skip rows. A ``limit`` of 0 or None takes every remaining row.
    """
    rows = numbered(df, order_by, "_position").filter(F.col("_position") > offset)
    return (rows.filter(F.col("_position") <= offset + limit) if limit else rows).drop("_position")


def runs(df: DataFrame, order_by: Sequence[str], size: int) -> DataFrame:
    """``df`` with every row's ``position`` in order and the number of its ``batch`` of ``size`` rows, both from 1 on."""
    return numbered(df, order_by).withColumn("batch", F.ceil(F.col("position") / size))
