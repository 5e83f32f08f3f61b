"""The three analyses, their building blocks and their text reports, as batch jobs.

Event-clock jobs window decoded topic ticks on their own ``ts``; arrival-clock
jobs on the broker timestamp, as a live job sees the ticks arrive; history
jobs on the archive and the topic together, so windows across the hand-over
are complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import reports as R
from tickflow.operators import windows as W
from tickflow.operators.backtest import leader_trades
from tickflow.operators.staging import written_report
from tickflow.plans.decoding import (
    decode_ticks_arrival_clock,
    decode_ticks_event_clock,
    flatten_archive_ticks,
)
from tickflow.session import run_folder

TICK_COLUMNS = ["symbol", "timestamp", "ts", "close", "high", "open", "low", "volume"]


def event_ticks(spark: SparkSession, base: str) -> DataFrame:
    return decode_ticks_event_clock(spark, base)


def arrival_ticks(spark: SparkSession, base: str) -> DataFrame:
    return decode_ticks_arrival_clock(spark, base)


def history_ticks(spark: SparkSession, base: str) -> DataFrame:
    """Archive and live ticks together; a tick present in both counts twice."""
    live = event_ticks(spark, base).select(*TICK_COLUMNS)
    return flatten_archive_ticks(spark, base).select(*TICK_COLUMNS).unionByName(live)


# Event clock -----------------------------------------------------------------


def window_close_sum(spark: SparkSession, base: str) -> DataFrame:
    return W.window_close_sum(event_ticks(spark, base))


def window_open_close_sums(spark: SparkSession, base: str) -> DataFrame:
    return W.window_open_close_sums(event_ticks(spark, base))


def window_totals(spark: SparkSession, base: str) -> DataFrame:
    return W.window_totals(event_ticks(spark, base))


def moving_average(spark: SparkSession, base: str) -> DataFrame:
    """Sliding 10-minute sum of close divided by 10, per symbol, every 5 minutes."""
    return W.moving_average(event_ticks(spark, base))


def moving_mean(spark: SparkSession, base: str) -> DataFrame:
    return W.moving_mean(event_ticks(spark, base))


def window_profit(spark: SparkSession, base: str) -> DataFrame:
    return W.window_profit(event_ticks(spark, base))


def window_profit_custom(
    spark: SparkSession,
    base: str,
    length: str = "15 minutes",
    slide: str = "5 minutes",
    offset: str = "2 minutes",
) -> DataFrame:
    """Window profit with caller-chosen length, slide and offset, validated up front."""
    windows = W.Windows(length, slide, offset)
    return W.window_profit(event_ticks(spark, base), windows)


def window_volume(spark: SparkSession, base: str) -> DataFrame:
    return W.window_volume(event_ticks(spark, base))


def window_volume_single_sign(spark: SparkSession, base: str) -> DataFrame:
    return W.window_volume_single_sign(event_ticks(spark, base))


def top_profit(spark: SparkSession, base: str) -> DataFrame:
    return W.top_profit(event_ticks(spark, base))


def top_volume(spark: SparkSession, base: str) -> DataFrame:
    return W.top_volume(event_ticks(spark, base))


def top_volume_single_sign(spark: SparkSession, base: str) -> DataFrame:
    return W.top_volume_single_sign(event_ticks(spark, base))


# Arrival clock ---------------------------------------------------------------


def arrival_moving_average(spark: SparkSession, base: str) -> DataFrame:
    return W.moving_average(arrival_ticks(spark, base))


def arrival_window_profit(spark: SparkSession, base: str) -> DataFrame:
    return W.window_profit(arrival_ticks(spark, base))


def arrival_window_volume(spark: SparkSession, base: str) -> DataFrame:
    return W.window_volume(arrival_ticks(spark, base))


def arrival_top_profit(spark: SparkSession, base: str) -> DataFrame:
    return W.top_profit(arrival_ticks(spark, base))


def arrival_top_volume(spark: SparkSession, base: str) -> DataFrame:
    return W.top_volume(arrival_ticks(spark, base))


# Archive and live together ---------------------------------------------------


def history_moving_average(spark: SparkSession, base: str) -> DataFrame:
    return W.moving_average(history_ticks(spark, base))


def history_top_profit(spark: SparkSession, base: str) -> DataFrame:
    return W.top_profit(history_ticks(spark, base))


def history_top_volume(spark: SparkSession, base: str) -> DataFrame:
    return W.top_volume(history_ticks(spark, base))


def leader_backtest(spark: SparkSession, base: str) -> DataFrame:
    """What buying each reported profit leader until the next report brought, beside the whole market."""
    return leader_trades(history_ticks(spark, base))


# Text ------------------------------------------------------------------------


def render_ticks(spark: SparkSession, base: str) -> DataFrame:
    return R.render_ticks(arrival_ticks(spark, base))


def batch_preview(spark: SparkSession, base: str) -> DataFrame:
    return R.batch_preview(arrival_ticks(spark, base))


def report_moving_average(spark: SparkSession, base: str) -> DataFrame:
    lines = R.report_moving_average(moving_average(spark, base))
    return written_report(lines, run_folder(spark, "report-moving-average"))


def report_top_profit(spark: SparkSession, base: str) -> DataFrame:
    lines = R.report_top_profit(top_profit(spark, base))
    return written_report(lines, run_folder(spark, "report-top-profit"))


def report_top_volume(spark: SparkSession, base: str) -> DataFrame:
    lines = R.report_top_volume(top_volume(spark, base))
    return written_report(lines, run_folder(spark, "report-top-volume"))
