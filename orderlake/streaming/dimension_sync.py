"""Keeping a keyed copy of a dimension current from its version stream.

Each micro-batch is merged with the previous copy by the same newest-version rule as the
batch jobs, so a late row that is older by the clocks never replaces the copy, a replayed
batch changes nothing, and the final copy equals the batch answer however the stream was
split. The copy is split into buckets by key hash, and a batch writes only the buckets of its
own keys, to a folder named by batch id; the copy is the newest folder of every bucket. No path
is overwritten while it is read, a replay after a failure rewrites only its own folder, and each
batch starts from files, which cuts the lineage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators.versions import BY_UPDATE, latest_version
from orderlake.session import checkpoint_root, prepare
from orderlake.sources.partitioned import bucket
from orderlake.sources.tables import SCHEMAS, table_path

DONE_MARKER = "_SUCCESS"
BUCKET = "bucket"
BUCKETS = 32
# Every so many batches all buckets are written, so a reader never looks further back.
WHOLE_EVERY = 64


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _numbered(fs, folder, prefix: str) -> dict:
    """Sub-folders named ``prefix=number``, by number."""
    if not fs.exists(folder):
        return {}
    found = [s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith(f"{prefix}=")]
    return {int(p.getName().split("=", 1)[1]): p for p in found}


def _done(spark: SparkSession, fs, batch) -> bool:
    return fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(batch, DONE_MARKER))


def committed_batches(spark: SparkSession, copy_root: str) -> list[int]:
    """Ids of the batches that changed the copy and finished writing, in ascending order."""
    fs, root = _fs(spark, copy_root)
    return sorted(i for i, batch in _numbered(fs, root, "batch").items() if _done(spark, fs, batch))


def bucket_folders(spark: SparkSession, copy_root: str, before: int | None = None) -> dict[int, str]:
    """The newest committed folder of every bucket that has one."""
    fs, root = _fs(spark, copy_root)
    newest: dict[int, str] = {}
    for i, batch in sorted(_numbered(fs, root, "batch").items(), reverse=True):
        if (before is None or i < before) and _done(spark, fs, batch):
            newest = {b: path.toString() for b, path in _numbered(fs, batch, BUCKET).items()} | newest
            if i % WHOLE_EVERY == 0:
                break
    return newest


def current_copy(spark: SparkSession, copy_root: str, schema: str, before: int | None = None,
                 only: Sequence[int] | None = None) -> DataFrame:
    """The copy as the committed batches left it (optionally those older than ``before``), or some of its buckets."""
    folders = [path for b, path in bucket_folders(spark, copy_root, before).items() if only is None or b in only]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def upsert_batch(batch: DataFrame, batch_id: int, copy_root: str, schema: str,
                 keys: Sequence[str] = ("id",), order_by: Sequence[str] = BY_UPDATE, buckets: int = BUCKETS) -> None:
    """Merge one micro-batch into the buckets of its keys and commit them under its batch id.

    The first key decides the bucket. A batch without rows writes nothing, unless it is one that writes the whole copy.
    """
    spark = batch.sparkSession
    place = bucket(keys[0], buckets)
    whole = batch_id % WHOLE_EVERY == 0
    touched = None if whole else [r[0] for r in batch.select(place).distinct().collect()]
    if whole or touched:
        previous = current_copy(spark, copy_root, schema, batch_id, touched)
        merged = latest_version(previous.unionByName(batch.select(*previous.columns)), list(keys), order_by)
        (merged.withColumn(BUCKET, place).repartition(BUCKET).write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy(BUCKET).parquet(f"{copy_root}/batch={batch_id}"))


def start_dimension_sync(stream: DataFrame, copy_root: str, checkpoint: str, schema: str,
                         keys: Sequence[str] = ("id",), order_by: Sequence[str] = BY_UPDATE,
                         available_now: bool = True):
    """Start the checkpointed stream that keeps ``copy_root`` current."""
    writer = (stream.writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: upsert_batch(df, bid, copy_root, schema, keys, order_by)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_table(spark: SparkSession, base: str, name: str, max_files: int | None = None) -> DataFrame:
    """A landed table (a file or a folder of files) as a file stream with its declared schema."""
    path = table_path(base, name)
    glob = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(glob)


def run_stream_dimension_sync(spark: SparkSession, base: str) -> DataFrame:
    """Sync the customer dimension from its version stream into a fresh keyed copy."""
    import uuid
    prepare(spark)
    root = f"{checkpoint_root(spark)}/dimension_sync/{uuid.uuid4().hex}"
    schema = SCHEMAS["customer_versions"]
    q = start_dimension_sync(stream_table(spark, base, "customer_versions"), f"{root}/copy",
                             f"{root}/checkpoint", schema)
    q.awaitTermination()
    return current_copy(spark, f"{root}/copy", schema)
