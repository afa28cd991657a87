"""Keyed tables stored in partitions, brought up to date by rewriting only the partitions that change."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.sync import upsert_by_key
from orderlake.operators.versions import latest_version
from orderlake.session import run_folder

HELD_IN = "held_in"


def bucket(key: str, buckets: int) -> Column:
    """The partition of a key in a table that is split by key hash."""
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def read_partitions(spark: SparkSession, path: str, schema: str, partition: str, only: Collection | None = None,
                    key: str = "id") -> DataFrame:
    """The table at ``path``, or only some of its partitions; empty if it was never written."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop):
        return spark.createDataFrame([], schema)
    table = spark.read.schema(schema).parquet(path)
    if only is not None:
        table = table.filter(F.col(partition).isin(list(only)))
    # A partition that lost rows and received none also holds a row without a key.
    return table.filter(F.col(key).isNotNull())


def _overwrite(table: DataFrame, path: str, partition: str) -> None:
    (table.repartition(partition).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path))


def upsert_partitions(path: str, schema: str, updates: DataFrame, partition: str, key: str = "id") -> DataFrame:
    """Replace or add the rows of ``updates`` (one per key) in the table at ``path``.

    A row may change its partition. Rewritten are the partitions that hold one of the keys and those
    that receive one; the files of all others stay as they are. Running the same updates again, also
    after a run that was stopped half-way, leads to the same rows.

    ``updates`` is worked out once and stored. The stored rows are returned, with the partitions that held
    their key before in ``held_in``, which is null for a new key.
    """
    spark = updates.sparkSession
    held = read_partitions(spark, path, schema, partition, key=key).groupBy(key).agg(F.collect_set(partition).alias(HELD_IN))
    folder = run_folder(spark, "partition_updates")
    found = updates.join(held, key, "left")
    found.write.parquet(folder)
    updates = spark.read.schema(found.schema).parquet(folder)
    # At most one value per partition of the table.
    receiving, holding = map(set, updates.agg(F.collect_set(partition), F.flatten(F.collect_set(HELD_IN))).first())
    merged = upsert_by_key(read_partitions(spark, path, schema, partition, receiving | holding, key), updates, key)
    # A partition that only loses rows may end up empty, and without any row it would not be written.
    losing = spark.createDataFrame([(p,) for p in holding - receiving], updates.select(partition).schema)
    _overwrite(merged.unionByName(losing, allowMissingColumns=True), path, partition)
    return updates


def keep_newest(path: str, schema: str, rows: DataFrame, partition: str, keys: Sequence[str], order_by: Sequence[str]) -> None:
    """Merge versions into a table of newest versions whose ``partition`` follows from the key.

    A late row that is older than the stored one changes nothing, and neither does a repeated row. Only
    the partitions of the given rows are read and written.
    """
    touched = [r[0] for r in rows.select(partition).distinct().collect()]
    if touched:
        stored = read_partitions(rows.sparkSession, path, schema, partition, touched, keys[0])
        _overwrite(latest_version(stored.unionByName(rows.select(*stored.columns)), keys, order_by), path, partition)
