"""Streaming forms of the analyses.

The same window operators run on a streaming DataFrame with a watermark on
``ts`` and append output, so each window is emitted once, when the watermark
passes its end, and never revised.

A watermark only advances when rows arrive, so an idle or finished input
would keep its last windows open forever. Heartbeats fix that: rows with a
time but no symbol or prices, unioned in after decoding. They move the
watermark, and are dropped after aggregating (``count(close) > 0``), because
a filter placed right after ``withWatermark`` is pushed below it and would
stop the watermark from moving.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow.operators import windows as W
from tickflow.operators.reports import report_moving_average, report_top_profit, report_top_volume

FLAT_TICK_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
    ]
)
TICK_COLUMNS = [f.name for f in FLAT_TICK_SCHEMA.fields]

# A heartbeat time beyond any real tick: it closes every open window.
END_OF_INPUT = dt.datetime(2999, 1, 1, tzinfo=dt.timezone.utc)

ANALYSES = ("moving_average", "top_profit", "top_volume")


def heartbeat_rows(spark: SparkSession, at: dt.datetime) -> DataFrame:
    """One heartbeat: a time and nothing else. No Python worker has to start for it."""
    fields = [(F.lit(at) if f.name == "ts" else F.lit(None)).cast(f.dataType).alias(f.name) for f in FLAT_TICK_SCHEMA.fields]
    return spark.range(1).select(*fields)


def read_heartbeats(spark: SparkSession, folder: str) -> DataFrame:
    """Heartbeat files dropped into ``folder``, as a stream."""
    return spark.readStream.schema(FLAT_TICK_SCHEMA).option("recursiveFileLookup", "true").parquet(folder)


def rate_heartbeats(spark: SparkSession, rows_per_second: int = 1) -> DataFrame:
    """Wall-clock heartbeats from the ``rate`` source, for live queries."""
    rate = spark.readStream.format("rate").options(rowsPerSecond=rows_per_second, numPartitions=1).load()
    return rate.select(
        *[
            (F.col("timestamp") if f.name == "ts" else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in FLAT_TICK_SCHEMA.fields
        ]
    )


def with_processing_clock(ticks: DataFrame, interval: str = "1 minute") -> DataFrame:
    """Stamp ticks with the micro-batch they were read in (the processing clock).

    A batch that runs at ``T`` holds what arrived during the interval before
    it, so it is stamped ``floor(T, interval) - interval``.
    """
    batch_start = F.window(F.current_timestamp(), interval).start - F.expr(f"INTERVAL {interval}")
    return ticks.withColumn("ts", batch_start)


def with_heartbeats(ticks: DataFrame, heartbeats: DataFrame | None) -> DataFrame:
    flat = ticks.select(*TICK_COLUMNS)
    return flat if heartbeats is None else flat.unionByName(heartbeats.select(*TICK_COLUMNS))


def watermarked(ticks: DataFrame, delay: str, clock: DataFrame | None = None) -> DataFrame:
    """``ticks`` with a watermark on ``ts``, which never passes the newest row of ``clock`` if there is one.

    Spark takes the lowest watermark of streams that are put together. ``ticks``
    should hold the clock's rows too, or the watermark stops at the newest tick.
    """
    marked = ticks.withWatermark("ts", delay)
    return marked if clock is None else marked.unionByName(clock.select(*ticks.columns).withWatermark("ts", delay))


def _real(per_window: DataFrame) -> DataFrame:
    """Drop heartbeat-only groups after aggregating."""
    return per_window.where(F.col("_n") > 0).drop("_n")


def moving_average_stream(
    ticks: DataFrame, delay: str, windows: W.Windows = W.SLIDING, clock: DataFrame | None = None
) -> DataFrame:
    agg = W.window_aggregate(
        watermarked(ticks, delay, clock),
        windows,
        [(F.sum("close") / F.lit(10.0)).alias("avg_close"), F.count("close").alias("_n")],
        pre_windowed=False,
        flat=False,
    )
    return W.flatten(_real(agg))


def top_profit_stream(
    ticks: DataFrame, delay: str, windows: W.Windows = W.SLIDING, clock: DataFrame | None = None
) -> DataFrame:
    agg = W.window_aggregate(
        watermarked(ticks, delay, clock),
        windows,
        [(F.sum("close") - F.sum("open") + F.lit(0.0)).alias("profit"), F.count("close").alias("_n")],
        pre_windowed=False,
        flat=False,
    )
    return W.window_leader(_real(agg), "profit")


def top_volume_stream(
    ticks: DataFrame, delay: str, windows: W.Windows = W.TUMBLING, clock: DataFrame | None = None
) -> DataFrame:
    agg = W.window_aggregate(
        watermarked(ticks, delay, clock),
        windows,
        [F.sum(F.abs("volume")).alias("volume"), F.count("close").alias("_n")],
        pre_windowed=False,
        flat=False,
    )
    return W.window_leader(_real(agg), "volume")


def analysis_stream(
    ticks: DataFrame, analysis: str, delay: str, windows: W.Windows | None = None, clock: DataFrame | None = None
) -> DataFrame:
    """One of the three analyses on a (heartbeat-carrying) tick stream."""
    builders = {
        "moving_average": moving_average_stream,
        "top_profit": top_profit_stream,
        "top_volume": top_volume_stream,
    }
    if windows is None:
        return builders[analysis](ticks, delay, clock=clock)
    return builders[analysis](ticks, delay, windows, clock)


def report_stream(
    ticks: DataFrame, analysis: str, delay: str, windows: W.Windows | None = None, clock: DataFrame | None = None
) -> DataFrame:
    """An analysis stream turned into its report lines."""
    rows = analysis_stream(ticks, analysis, delay, windows, clock)
    reporters = {
        "moving_average": report_moving_average,
        "top_profit": report_top_profit,
        "top_volume": report_top_volume,
    }
    return reporters[analysis](rows)
