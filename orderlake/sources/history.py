"""Append-only history tables: landing raw version extracts, partitioned by month.

Each extract is checked against its declared schema from the file footer before any data
is read; a file whose columns or types differ is rejected whole. Orders are partitioned
by the month of their fulfilment date; lines and fees by the month of their order's
newest version, so one order's rows land together. Every load appends; nothing is
deduplicated, trimmed or coerced, and a rerun into a fresh location gives the same rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.versions import latest_version
from orderlake.sources.tables import SCHEMAS, check_file_schemas, struct_of

MONTH = "fulfillment_month"
NO_MONTH = "none"
# Rows per written file.
ROWS_PER_FILE = 1_000_000


@dataclass
class LoadResult:
    table: str
    path: str
    accepted: bool
    problems: list[str]


def month_text(c) -> F.Column:
    return F.coalesce(F.date_format(c, "yyyy-MM"), F.lit(NO_MONTH))


def order_months(orders: DataFrame) -> DataFrame:
    """Month of each order's newest version (greatest synced_at, then updated_at)."""
    return latest_version(orders).select(F.col("id").alias("_oid"),
                                         month_text(F.col("fulfillment_date")).alias(MONTH))


def with_month(name: str, df: DataFrame, months: DataFrame) -> DataFrame:
    if name == "order_versions":
        return df.withColumn(MONTH, month_text(F.col("fulfillment_date")))
    j = df.join(months, df["order_id"] == months["_oid"], "left").drop("_oid")
    return j.withColumn(MONTH, F.coalesce(F.col(MONTH), F.lit(NO_MONTH)))


def append_history(df: DataFrame, path: str, cluster_by: str | None = None, rows: int | None = None,
                   rows_per_file: int = ROWS_PER_FILE) -> None:
    """Append rows to a month-partitioned history table, clustered within each file.

    Rows are dealt to tasks by ranges of month, ``cluster_by`` and record id, one task per
    ``rows_per_file`` of them, so the number of files follows the size of the data (at most one more per
    month), and a busy month is split by key. ``rows`` is the number of rows where it is known.
    """
    order = [MONTH, *([cluster_by] if cluster_by else []), *(["id"] if "id" in df.columns else [])]
    tasks = max(1, -(-(df.count() if rows is None else rows) // rows_per_file))
    df.repartitionByRange(tasks, *order).sortWithinPartitions(*order).write.mode("append").partitionBy(MONTH).parquet(path)


def read_history(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Scan a history table back with its declared schema plus the month column."""
    return spark.read.schema(SCHEMAS[name] + f", {MONTH} string").parquet(path)


def ingest_order_history(spark: SparkSession, extracts: dict[str, str], history_root: str) -> list[LoadResult]:
    """Validate and append order, line and fee extracts to their history tables.

    ``extracts`` maps a table name (order_versions, line_versions, fee_versions) to the
    extract's path; each is appended under ``history_root/<name>``. The month of a line or
    fee comes from the order extract of the same load, or 'none' when its order is unknown.
    """
    results, frames = [], {}
    for name, path in extracts.items():
        checked = check_file_schemas(spark, path, name)
        results += [LoadResult(name, file, not problems, problems) for file, problems in checked.items()]
        if good := [file for file, problems in checked.items() if not problems]:
            frames[name] = spark.read.schema(struct_of(name)).parquet(*good)
    if "order_versions" in frames:
        months = order_months(frames["order_versions"])
    else:
        months = spark.createDataFrame([], f"_oid string, {MONTH} string")
    for name, df in frames.items():
        cluster = "customer_id" if name == "order_versions" else "order_id"
        # Counted on the extract, whose file footers know the number.
        append_history(with_month(name, df, months), f"{history_root}/{name}", cluster, df.count())
    return results


def history_table(spark: SparkSession, df: DataFrame, path: str, date_col: str,
                  cluster_col: str | None = None) -> DataFrame:
    """Append versions to a table partitioned by the month of ``date_col`` (undated rows
    under 'none'), sorted by ``cluster_col`` within each file, and scan the whole table back.

    Reads of one month prune to its folder; reads of one customer skip row groups by
    their min/max statistics.
    """
    append_history(df.withColumn(MONTH, month_text(F.col(date_col))), path, cluster_col)
    return spark.read.parquet(path)
