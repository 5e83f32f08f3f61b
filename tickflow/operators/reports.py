"""Text output: tick rendering, batch previews and report lines.

The wording is fixed character for character, so log scrapers that read the
reports keep working. Numbers are written as Java
doubles (see :func:`tickflow.functions.numbers.java_double_text`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.functions.numbers import java_double_text, round_half_up

# Report templates of the three analyses (prefix, separator before the number).
MOVING_AVERAGE_PREFIX = "Moving Average Closing price of "
MOVING_AVERAGE_SEPARATOR = " is "
TOP_PROFIT_PREFIX = "Stock with highest profit in last interval is "
TOP_PROFIT_SEPARATOR = " with a profit of "
TOP_VOLUME_PREFIX = "Stock with highest volume trade in last interval is "
TOP_VOLUME_SEPARATOR = " , with volume "


def _text(c: Column) -> Column:
    """A string as Java concatenation prints it: null becomes ``null``."""
    return F.coalesce(c, F.lit("null"))


def tick_line(
    symbol: Column, timestamp: Column, close: Column, high: Column, open_: Column, low: Column, volume: Column
) -> Column:
    """``StockInfo{symbol='S', timestamp='T', priceData=PriceData{close=C, ...}}``."""
    return F.concat(
        F.lit("StockInfo{symbol='"),
        _text(symbol),
        F.lit("', timestamp='"),
        _text(timestamp),
        F.lit("', priceData=PriceData{close="),
        java_double_text(close),
        F.lit(", high="),
        java_double_text(high),
        F.lit(", open="),
        java_double_text(open_),
        F.lit(", low="),
        java_double_text(low),
        F.lit(", volume="),
        java_double_text(volume),
        F.lit("}}"),
    )


def render_ticks(ticks: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every tick as its one-line text form, next to the ``keep`` columns."""
    keep = ["topic", "partition", "offset"] if keep is None else keep
    line = tick_line(*[F.col(c) for c in ("symbol", "timestamp", "close", "high", "open", "low", "volume")])
    return ticks.select(*keep, line.alias("line"))


def first_of_batch(ticks: DataFrame, rows: int = 10) -> DataFrame:
    """The first ``rows`` rows of every ``batch_time`` by partition then offset, with their ``rank``."""
    order = Window.partitionBy("batch_time").orderBy("partition", "offset")
    return ticks.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= rows)


def batch_preview(ticks: DataFrame, rows: int = 10, batch: str = "1 minute") -> DataFrame:
    """The first ``rows`` ticks of every arrival batch, by partition then offset.

    A batch is the broker time floored to ``batch``. The top-k is a
    ``row_number() <= rows`` filter, which Spark plans as a partial
    window-group limit before the shuffle, so a busy minute sends at most
    ``rows`` candidates per map task, not all of its ticks.
    """
    first = first_of_batch(ticks.withColumn("batch_time", F.window("arrival", batch).start), rows)
    line = tick_line(*[F.col(c) for c in ("symbol", "timestamp", "close", "high", "open", "low", "volume")])
    return first.select("batch_time", "rank", "partition", "offset", line.alias("line"))


def report_line(prefix: str, separator: str, symbol: Column, value: Column, scale: int | None = 6) -> Column:
    """``prefix + symbol + separator + value`` with the value as a Java double."""
    number = value if scale is None else round_half_up(value, scale)
    return F.concat(F.lit(prefix), _text(symbol), F.lit(separator), java_double_text(number))


def _report(rows: DataFrame, measure: str, prefix: str, separator: str) -> DataFrame:
    line = report_line(prefix, separator, F.col("symbol"), F.col(measure))
    return rows.select("window_start", "window_end", "symbol", line.alias("line"))


def report_moving_average(moving_average: DataFrame) -> DataFrame:
    return _report(moving_average, "avg_close", MOVING_AVERAGE_PREFIX, MOVING_AVERAGE_SEPARATOR)


def report_top_profit(top_profit: DataFrame) -> DataFrame:
    return _report(top_profit, "profit", TOP_PROFIT_PREFIX, TOP_PROFIT_SEPARATOR)


def report_top_volume(top_volume: DataFrame) -> DataFrame:
    return _report(top_volume, "volume", TOP_VOLUME_PREFIX, TOP_VOLUME_SEPARATOR)
