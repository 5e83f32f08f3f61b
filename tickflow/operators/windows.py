"""Windowed analyses over flat ticks.

Windows are epoch-aligned and half-open, ``[k*slide + offset, ... + length)``,
computed with ``F.window`` on the ``ts`` column. A sliding window puts each
tick in ``ceil(length / slide)`` windows; a tumbling one (slide == length) in
exactly one. One result row per window and symbol that has ticks: there is no
gap filling. Symbols are compared exactly; a null symbol is a key of its own.

All sums come from one partial + final hash aggregation keyed by window and
symbol, so a hot symbol is pre-aggregated on the map side before the shuffle.
The per-window leader is a second aggregation over those (small) rows that
takes ``min(struct(-measure, symbol, measure))``: largest measure first, ties
to the smallest symbol with null first. It is also partial + final and works
on append-mode streams; no window's rows are gathered in one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.numbers import round_half_up

RESULT_KEY = ["window_start", "window_end", "symbol"]


def _minutes(text: str) -> float:
    value, unit = text.split()
    scale = {"second": 1 / 60, "minute": 1, "hour": 60, "day": 1440}[unit.rstrip("s")]
    return float(value) * scale


@dataclass(frozen=True)
class Windows:
    """A window length, slide and start offset, as interval strings."""

    length: str = "10 minutes"
    slide: str = "5 minutes"
    offset: str = "0 minutes"

    def __post_init__(self) -> None:
        length, slide = _minutes(self.length), _minutes(self.slide)
        if length <= 0 or slide <= 0:
            raise ValueError(f"window length and slide must be positive: {self}")
        if slide > length:
            raise ValueError(f"window slide {self.slide!r} is longer than its length {self.length!r}")

    @property
    def minutes(self) -> float:
        return _minutes(self.length)

    def column(self, ts: str | Column = "ts") -> Column:
        """``F.window`` over ``ts``; the offset is taken modulo the slide."""
        slide_min = _minutes(self.slide)
        offset_min = _minutes(self.offset) % slide_min
        start = f"{int(round(offset_min * 60))} seconds"
        return F.window(ts, self.length, self.slide, start)


SLIDING = Windows("10 minutes", "5 minutes")
TUMBLING = Windows("10 minutes", "10 minutes")


def windowed(ticks: DataFrame, windows: Windows = SLIDING, ts: str = "ts") -> DataFrame:
    """One row per tick and window containing it, with ``window_start``/``window_end``.

    Used where a per-window filter must run before aggregating (late data).
    """
    return ticks.withColumn("window", windows.column(ts)).select(
        "*", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end")
    )


def flatten(per_window: DataFrame) -> DataFrame:
    """Replace the ``window`` struct by ``window_start`` and ``window_end``."""
    rest = [c for c in per_window.columns if c != "window"]
    return per_window.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *rest
    )


def window_aggregate(
    ticks: DataFrame, windows: Windows, aggs: list[Column], pre_windowed: bool, flat: bool = True
) -> DataFrame:
    if pre_windowed:
        grouped = ticks.groupBy("window", "symbol")
    else:
        grouped = ticks.groupBy(windows.column("ts").alias("window"), "symbol")
    out = grouped.agg(*aggs)
    return flatten(out) if flat else out


def window_totals(
    ticks: DataFrame, windows: Windows = SLIDING, pre_windowed: bool = False
) -> DataFrame:
    """Tick count and the sums of open, close, signed and absolute volume."""
    return window_aggregate(
        ticks,
        windows,
        [
            F.count(F.lit(1)).alias("n_ticks"),
            F.sum("open").alias("sum_open"),
            F.sum("close").alias("sum_close"),
            F.sum("volume").alias("sum_volume"),
            F.sum(F.abs("volume")).alias("sum_abs_volume"),
        ],
        pre_windowed,
    )


def window_close_sum(ticks: DataFrame, windows: Windows = SLIDING, pre_windowed: bool = False) -> DataFrame:
    return window_aggregate(ticks, windows, [F.sum("close").alias("sum_close")], pre_windowed)


def window_open_close_sums(
    ticks: DataFrame, windows: Windows = SLIDING, pre_windowed: bool = False
) -> DataFrame:
    return window_aggregate(
        ticks, windows, [F.sum("open").alias("sum_open"), F.sum("close").alias("sum_close")], pre_windowed
    )


def moving_average(
    ticks: DataFrame, windows: Windows = SLIDING, divisor: float | None = 10.0, pre_windowed: bool = False
) -> DataFrame:
    """Sum of close divided by a fixed ``divisor`` (10): the reported moving average.

    That equals the mean only for windows holding exactly ``divisor`` ticks;
    ``divisor=None`` gives the true mean instead (see :func:`moving_mean`).
    """
    measure = F.avg("close") if divisor is None else F.sum("close") / F.lit(float(divisor))
    return window_aggregate(ticks, windows, [measure.alias("avg_close")], pre_windowed)


def moving_mean(ticks: DataFrame, windows: Windows = SLIDING, pre_windowed: bool = False) -> DataFrame:
    """Arithmetic mean of close and the number of ticks behind it."""
    return window_aggregate(
        ticks,
        windows,
        [F.avg("close").alias("mean_close"), F.count(F.lit(1)).alias("n_ticks")],
        pre_windowed,
    )


def window_profit(ticks: DataFrame, windows: Windows = SLIDING, pre_windowed: bool = False) -> DataFrame:
    """Sum of close minus sum of open; zero is written as ``0.0``, never ``-0.0``."""
    return window_aggregate(
        ticks, windows, [(F.sum("close") - F.sum("open") + F.lit(0.0)).alias("profit")], pre_windowed
    )


def window_volume(ticks: DataFrame, windows: Windows = TUMBLING, pre_windowed: bool = False) -> DataFrame:
    """Sum of absolute signed volumes: buys and sells both count as traded."""
    return window_aggregate(ticks, windows, [F.sum(F.abs("volume")).alias("volume")], pre_windowed)


def window_volume_single_sign(
    ticks: DataFrame, windows: Windows = TUMBLING, pre_windowed: bool = False
) -> DataFrame:
    """Volume from a pairwise merge of absolute values: a lone tick keeps its sign.

    ``abs`` applies only when two ticks are merged, so a symbol with exactly
    one tick in the window reports its signed volume.
    """
    out = window_aggregate(
        ticks,
        windows,
        [
            F.sum("volume").alias("_signed"),
            F.sum(F.abs("volume")).alias("_abs"),
            F.count(F.lit(1)).alias("n_ticks"),
        ],
        pre_windowed,
    )
    volume = F.when(F.col("n_ticks") == 1, F.col("_signed")).otherwise(F.col("_abs")) + F.lit(0.0)
    return out.select(*RESULT_KEY, volume.alias("volume"), "n_ticks")


def window_leader(per_symbol: DataFrame, measure: str, scale: int | None = 6) -> DataFrame:
    """The symbol with the largest ``measure`` in each window.

    The measure is rounded to ``scale`` places (halves away from zero) before
    ranking so that ties do not depend on summation order. Ties go to the
    smallest symbol in code-point order, a null symbol first.
    """
    value = F.col(measure) if scale is None else round_half_up(F.col(measure), scale)
    keys = ["window"] if "window" in per_symbol.columns else ["window_start", "window_end"]
    candidate = F.struct((F.lit(0.0) - value).alias("k"), F.col("symbol"), value.alias("v"))
    ranked = per_symbol.where(F.col(measure).isNotNull()).select(*keys, candidate.alias("c"))
    best = ranked.groupBy(*keys).agg(F.min("c").alias("best"))
    out = best.select(
        *keys, F.col("best.symbol").alias("symbol"), (F.col("best.v") + F.lit(0.0)).alias(measure)
    )
    return flatten(out) if keys == ["window"] else out


def top_profit(ticks: DataFrame, windows: Windows = SLIDING, scale: int | None = 6) -> DataFrame:
    """Most profitable symbol per window (the smallest loss if all lose)."""
    return window_leader(window_profit(ticks, windows), "profit", scale)


def top_volume(ticks: DataFrame, windows: Windows = TUMBLING, scale: int | None = 6) -> DataFrame:
    """Most traded symbol per window by the sum of absolute volumes."""
    return window_leader(window_volume(ticks, windows), "volume", scale)


def top_volume_single_sign(ticks: DataFrame, windows: Windows = TUMBLING, scale: int | None = 6) -> DataFrame:
    """Volume leader where a lone tick keeps its signed volume."""
    per_symbol = window_volume_single_sign(ticks, windows).drop("n_ticks")
    return window_leader(per_symbol, "volume", scale)
