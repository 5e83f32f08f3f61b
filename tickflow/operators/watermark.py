"""What a watermarked streaming aggregation counts, computed over a table.

A streaming aggregation with ``withWatermark("ts", delay)`` processes its
input in micro-batches. Before batch ``b`` the watermark is the largest
``ts`` of all earlier batches minus ``delay`` (none before the first batch),
and a tick of batch ``b`` is dropped from every window whose end is at or
before that watermark. A tick can therefore miss a closed window and still
count in an overlapping open one.

Given which batch each tick arrived in, :func:`counted_windows` yields the
(tick, window) pairs the live query keeps, so a backfill or an audit can
reproduce what the live job reported without replaying it batch by batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickflow.operators.windows import Windows, windowed


def watermark_per_batch(
    ticks: DataFrame, batch: str, delay: str, bucket: Column | None = None
) -> DataFrame:
    """One row per batch with ``watermark``: the watermark in force while it ran.

    The running maximum over earlier batches is taken in two levels when an
    order-preserving ``bucket`` of the batch key is given (a day for minute
    batches): inside each bucket, then across bucket maxima. No task then
    sees more than one bucket of batch summaries.
    """
    if bucket is None:
        per_batch = ticks.groupBy(batch).agg(F.max("ts").alias("_max_ts"))
        earlier = Window.orderBy(batch).rowsBetween(Window.unboundedPreceding, -1)
        prior = per_batch.withColumn("_prior", F.max("_max_ts").over(earlier))
    else:
        per_batch = ticks.groupBy(bucket.alias("_bucket"), F.col(batch)).agg(F.max("ts").alias("_max_ts"))
        inside = Window.partitionBy("_bucket").orderBy(batch).rowsBetween(Window.unboundedPreceding, -1)
        per_bucket = per_batch.groupBy("_bucket").agg(F.max("_max_ts").alias("_bucket_max"))
        across = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        earlier_buckets = per_bucket.select("_bucket", F.max("_bucket_max").over(across).alias("_before"))
        prior = (
            per_batch.withColumn("_inside", F.max("_max_ts").over(inside))
            .join(earlier_buckets, "_bucket")
            .withColumn("_prior", F.greatest("_inside", "_before"))
        )
    return prior.select(batch, (F.col("_prior") - F.expr(f"INTERVAL {delay}")).alias("watermark"))


def counted_window_sums(
    ticks: DataFrame,
    windows: Windows,
    batch: str,
    delay: str,
    bucket: Column | None = None,
) -> DataFrame:
    """Per window and symbol, the sums over the ticks a live watermarked query counts.

    Ticks are first reduced to per (batch, window, symbol) sums together
    with each group's largest ``ts``. Both the watermarks and the kept sums
    are then derived from that one aggregate, whose shuffle Spark reuses, so
    the input is read and decoded once.
    Columns: ``window``, ``symbol``, ``n_ticks``, ``sum_open``, ``sum_close``,
    ``sum_volume``, ``sum_abs_volume``.
    """
    per_batch = windowed(ticks, windows).groupBy(batch, "window", "symbol").agg(
        F.count(F.lit(1)).alias("n_ticks"),
        F.sum("open").alias("sum_open"),
        F.sum("close").alias("sum_close"),
        F.sum("volume").alias("sum_volume"),
        F.sum(F.abs("volume")).alias("sum_abs_volume"),
        F.max("ts").alias("ts"),
    )
    marks = watermark_per_batch(per_batch, batch, delay, bucket)
    kept = per_batch.join(marks, batch, "left").where(
        F.col("watermark").isNull() | (F.col("window.end") > F.col("watermark"))
    )
    return kept.groupBy("window", "symbol").agg(
        *[F.sum(c).alias(c) for c in ("n_ticks", "sum_open", "sum_close", "sum_volume", "sum_abs_volume")]
    )


def counted_windows(
    ticks: DataFrame,
    windows: Windows,
    batch: str,
    delay: str,
    bucket: Column | None = None,
) -> DataFrame:
    """Ticks expanded to the windows a live watermarked query counts them in.

    The result carries ``window`` (and its bounds) and can be aggregated with
    ``pre_windowed=True`` by every analysis in :mod:`tickflow.operators.windows`.
    """
    marks = watermark_per_batch(ticks, batch, delay, bucket)
    expanded = windowed(ticks, windows)
    kept = expanded.join(marks, batch, "left")
    return kept.where(F.col("watermark").isNull() | (F.col("window_end") > F.col("watermark"))).drop(
        "watermark"
    )
