"""Corrects the live event-time results once late ticks have arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import windows as W
from tickflow.operators.results import analysis_rows, correct_results, store_results
from tickflow.plans.analyses import event_ticks
from tickflow.plans.late import counted_sums
from tickflow.session import run_folder


def live_results(ticks: DataFrame) -> DataFrame:
    """What the live job reports: ticks that came after their window closed are missing."""
    sums = [W.flatten(counted_sums(ticks, windows)) for windows in (W.SLIDING, W.TUMBLING)]
    return analysis_rows(*sums)


def all_results(ticks: DataFrame) -> DataFrame:
    """The same results over all ticks."""
    return analysis_rows(W.window_totals(ticks, W.SLIDING), W.window_totals(ticks, W.TUMBLING))


def late_tick_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Store the live results, replace those that missed late ticks and return the new ones."""
    run = run_folder(spark, "late-corrections")
    decoded = event_ticks(spark, base)
    decoded.write.parquet(f"{run}/ticks")
    ticks = spark.read.schema(decoded.schema).parquet(f"{run}/ticks")
    store_results(live_results(ticks), f"{run}/results")
    return correct_results(spark, all_results(ticks), f"{run}/results", f"{run}/work")
