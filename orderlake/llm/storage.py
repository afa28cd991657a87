"""Intermediate tables of the corpus operators.

A table that several later steps read is written once to the shared checkpoint folder and
read back, so that a lost executor costs one task and not the whole lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.session import run_folder


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of this run and return the table read from there."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
