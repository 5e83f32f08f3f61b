"""What the live event-time jobs report when ticks arrive late.

The live topic job reads one-minute micro-batches (by broker time) with a
ten-minute watermark on the ticks' own timestamps, so a tick that arrives
after its window closed is left out of that window. These jobs compute the final
output of a live run from the stored inputs in one batch pass (see
:mod:`tickflow.operators.watermark`); :mod:`tickflow.streaming` runs the
same analyses live.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import windows as W
from tickflow.operators.watermark import counted_window_sums
from tickflow.plans.analyses import event_ticks

BATCH = "1 minute"
DELAY = "10 minutes"


def utc_day(ts: Column) -> Column:
    """The UTC day holding ``ts``, as epoch seconds (order-preserving bucket)."""
    return F.floor(F.unix_seconds(ts) / F.lit(86400))


def arrival_batches(ticks: DataFrame, batch: str = BATCH) -> DataFrame:
    """Tag each tick with the micro-batch that read it: broker time floored to ``batch``."""
    return ticks.withColumn("batch", F.window("arrival", batch).start)


def counted_sums(ticks: DataFrame, windows: W.Windows, delay: str = DELAY) -> DataFrame:
    """Window sums per symbol over the ticks that the live job counts."""
    return counted_window_sums(arrival_batches(ticks), windows, "batch", delay, bucket=utc_day(F.col("batch")))


def counted(spark: SparkSession, base: str, windows: W.Windows) -> DataFrame:
    return counted_sums(event_ticks(spark, base), windows)


def moving_average_of(sums: DataFrame) -> DataFrame:
    return W.flatten(sums.select("window", "symbol", (F.col("sum_close") / F.lit(10.0)).alias("avg_close")))


def top_profit_of(sums: DataFrame) -> DataFrame:
    profit = (F.col("sum_close") - F.col("sum_open") + F.lit(0.0)).alias("profit")
    return W.window_leader(sums.select("window", "symbol", profit), "profit")


def top_volume_of(sums: DataFrame) -> DataFrame:
    return W.window_leader(sums.select("window", "symbol", F.col("sum_abs_volume").alias("volume")), "volume")


def stream_moving_average_late(spark: SparkSession, base: str) -> DataFrame:
    return moving_average_of(counted(spark, base, W.SLIDING))


def stream_top_profit_late(spark: SparkSession, base: str) -> DataFrame:
    return top_profit_of(counted(spark, base, W.SLIDING))


def stream_top_volume_late(spark: SparkSession, base: str) -> DataFrame:
    return top_volume_of(counted(spark, base, W.TUMBLING))
