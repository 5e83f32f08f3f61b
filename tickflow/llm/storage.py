"""Reading tables and cutting lineage through the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tickflow.session import shared_root


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """``<base>/<name>.parquet``, read by Spark from whatever store holds it."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, name: str) -> str:
    """The path of a folder under the shared root that no other run uses."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a table and read back.

    Later steps then start from files that outlive lost executors, and work
    that several of them share is done once.
    """
    spark = df.sparkSession
    path = new_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
