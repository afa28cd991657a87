"""As-of lookup: the entry of a price or cost list that was in force at each row's time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def in_force(rows: DataFrame, entries: DataFrame, keys: Sequence[str], at: str, since: str, value: str,
             name: str, period: str = "month") -> DataFrame:
    """``rows`` with ``name``: the ``value`` of the newest of ``entries`` that is not later than the row.

    ``at`` is the time of a row and ``since`` that of an entry, a date or a timestamp each. Of entries
    with the same keys and time the greatest value counts. A row with a null key or time, or without an
    earlier entry, has null.

    Rows and entries are stacked on one timeline per key and ``period``, along which the last entry is
    carried forward, so no row is joined with every earlier entry, and a key that most rows share is
    split over as many tasks as there are periods. A row before the first entry of its period takes the
    last one of the nearest period that has any.
    """
    keys = list(keys)
    known = (entries.select(*keys, F.col(since).alias("_time"), F.col(value).alias("_value")).na.drop(subset=[*keys, "_time"])
             .groupBy(*keys, "_time").agg(F.max("_value").alias("_value")))
    period_of = F.date_trunc(period, F.col("_time").cast("timestamp")).alias("_period")
    # A struct tells an entry without a value from no entry.
    entry = F.struct(F.col("_value").alias("v")).alias("_entry")
    line = (rows.withColumns({"_time": F.col(at), "_row": F.lit(True)})
            .unionByName(known.select(*keys, "_time", entry), allowMissingColumns=True).withColumn("_period", period_of))
    so_far = Window.partitionBy(*keys, "_period").orderBy("_time").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    carried = line.withColumn("_entry", F.last("_entry", ignorenulls=True).over(so_far)).filter("_row")
    last = known.groupBy(*keys, period_of).agg(F.max_by("_value", "_time").alias("_value"))
    later = F.lead("_period").over(Window.partitionBy(*keys).orderBy("_period"))
    last = last.select(*[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], F.col("_period").alias("_from"), later.alias("_to"),
                       F.struct(F.col("_value").alias("v")).alias("_before"))
    found = (F.col("_period") > F.col("_from")) & (F.col("_to").isNull() | (F.col("_period") <= F.col("_to")))
    for i, k in enumerate(keys):
        found = found & (F.col(k) == F.col(f"_k{i}"))
    return carried.join(last, found, "left").select(*rows.columns, F.coalesce("_entry", "_before")["v"].alias(name))
