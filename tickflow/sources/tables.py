"""Stored tables of the tick data, one Parquet file or folder each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TICK_TOPIC = "market.ticks"


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """``<base>/<name>.parquet``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, *keys: str, tasks: int | None = None) -> DataFrame:
    """Hash-spread a scan that may keep fewer than ``tasks`` tasks busy.

    Spark cuts a small table into a split for each core, but a Parquet row
    group is read by one task, so a single one of them may do all the parsing.
    Only when there are many more splits than cores are they of full size and
    hold rows each; such a scan is left as it is. What is shuffled therefore
    never exceeds two splits for each task. By default there are as many tasks
    as the session runs at once.
    """
    tasks = tasks or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() > 2 * tasks:
        return df
    return df.repartition(tasks, *keys)
