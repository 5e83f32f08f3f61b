"""Stored results of the three analyses, and replacing those that missed ticks.

A result row holds the number of ticks it was computed from: those of its
symbol for a moving average, those of the whole window for a leader. A row is
out of date exactly if a recount gives another number, so corrections need no
record of what was dropped, and correcting twice changes nothing.

The table is partitioned by the day of the window. Only days with a wrong row
are written again, each replaced as a whole.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import windows as W

COLUMNS = ["analysis", "window_start", "window_end", "symbol", "value"]
STORED_SCHEMA = "analysis string, window_start timestamp, window_end timestamp, symbol string, value double, n_ticks long, day date"
WINDOW = ["window_start", "window_end"]


def analysis_rows(sliding: DataFrame, tumbling: DataFrame) -> DataFrame:
    """Result rows with n_ticks from the window sums per symbol of either kind of window."""

    def rows(analysis: str, results: DataFrame, value: F.Column) -> DataFrame:
        return results.select(F.lit(analysis).alias("analysis"), *WINDOW, "symbol", value.alias("value"), "n_ticks")

    def leaders(analysis: str, sums: DataFrame, measure: F.Column) -> DataFrame:
        counts = sums.groupBy(*WINDOW).agg(F.sum("n_ticks").alias("n_ticks"))
        best = W.window_leader(sums.select(*WINDOW, "symbol", measure.alias("value")), "value")
        return rows(analysis, best.join(counts, WINDOW), F.col("value"))

    averages = rows("moving_average", sliding, F.col("sum_close") / F.lit(10.0))
    profits = leaders("top_profit", sliding, F.col("sum_close") - F.col("sum_open") + F.lit(0.0))
    return averages.unionByName(profits).unionByName(leaders("top_volume", tumbling, F.col("sum_abs_volume")))


def store_results(rows: DataFrame, path: str) -> None:
    """Write result rows with n_ticks to the table at ``path``, replacing the days that they have."""
    by_day = rows.withColumn("day", F.to_date("window_start"))
    writer = by_day.repartition("day", "analysis").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("day").parquet(path)


def read_results(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED_SCHEMA).parquet(path)


def correct_results(spark: SparkSession, recount: DataFrame, path: str, work: str) -> DataFrame:
    """Put right the rows of the table at ``path`` that missed ticks; return them as they now are.

    ``recount`` has the result rows over all ticks. The corrections and the
    days they change are first written below ``work``, so nothing reads the
    days being replaced. If the job stops at any point, running it again
    finishes the work.
    """
    # A window has one leader, whoever it is, but a moving average for each symbol.
    symbol = F.when(F.col("analysis") == "moving_average", F.struct("symbol"))
    slot = F.struct("analysis", "window_start", symbol.alias("of"))

    right = recount.withColumn("slot", slot)
    live = read_results(spark, path).select(slot.alias("slot"), F.col("n_ticks").alias("counted"))
    wrong = right.join(live, "slot", "left").where(~F.col("n_ticks").eqNullSafe(F.col("counted")))
    run = f"{work}/{uuid.uuid4().hex}"
    wrong.select(*recount.columns).write.parquet(f"{run}/corrections")
    corrections = spark.read.schema(recount.schema).parquet(f"{run}/corrections")

    days = corrections.select(F.to_date("window_start").alias("day")).distinct()
    old = read_results(spark, path).join(days, "day", "left_semi").withColumn("slot", slot)
    kept = old.join(corrections.select(slot.alias("slot")), "slot", "left_anti").select(*recount.columns)
    kept.unionByName(corrections).write.parquet(f"{run}/days")
    store_results(spark.read.schema(recount.schema).parquet(f"{run}/days"), path)
    return corrections.select(*COLUMNS)
