"""Session setup shared by every job.

All timestamps in the order book are instants; the session time zone is pinned to
UTC so that date extraction and formatting never depend on the machine's zone.
Shared storage for checkpoints and written outputs comes from the cluster's
``spark.checkpoint.dir`` setting; a private folder is created only when the
session has none (local runs and tests).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings for large runs: adaptive execution re-plans joins from runtime sizes
# (a small shuffle side becomes a broadcast only after it has been measured),
# splits skewed partitions and coalesces small ones.
SCALE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
}

OUTPUT_DIR_CONF = "spark.orderlake.output.dir"


def build_session(master: str | None = None, app_name: str = "orderlake",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create or reuse a session with the job defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SCALE_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job relies on to an existing session."""
    for key, value in SCALE_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster, set up once if missing."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        # Only a single-machine session may fall back to a private folder: on a cluster a
        # machine-local path is invisible to the executors and lost with the driver.
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="orderlake-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Where jobs write their tables: a configured folder, else under the checkpoint folder."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not root:
        root = checkpoint_root(spark) + "/orderlake-output"
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; a rerun never overwrites an earlier run."""
    return f"{output_root(spark)}/{job}/{uuid.uuid4().hex}"
