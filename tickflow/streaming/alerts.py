"""Alerts for prices that jump from one tick of a symbol to the next.

Ticks of a symbol come from several topic partitions, so a batch may hold
ticks older than some of the batch before. A tick is therefore judged only
when a heartbeat says that everything older has been read. Until then it is
carried over to the next batch, together with the last judged tick of every
symbol. Alerts so depend on the ticks alone, not on how they were batched.

What is carried over lies in two folders that are written in turn. A batch
reads the one and replaces the other, so it can be repeated after a failure.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickflow.streaming.runner import start_batches

ORDER = ["arrival", "partition", "offset"]
JUMP = 0.05
SPAN = "hour"
ALERT_SCHEMA = (
    "topic string, partition int, offset long, arrival timestamp, symbol string, previous_close double, close double"
)
#: kind is ``tick`` for one still to be judged, ``last`` for a symbol's last judged one, ``clock`` for a heartbeat.
ROW_SCHEMA = "kind string, topic string, partition int, offset long, arrival timestamp, symbol string, close double"
ROW = [field.split()[0] for field in ROW_SCHEMA.split(", ")]


def with_previous_close(ticks: DataFrame) -> DataFrame:
    """Add previous_close, the close of the symbol's tick just before; null for its first.

    Ticks are put in order within an hour, and the last ones of the hours
    among themselves, so a busy symbol is spread over many tasks.
    """
    spans = ticks.withColumn("_span", F.date_trunc(SPAN, "arrival"))
    lasts = spans.groupBy("symbol", "_span").agg(F.max(F.struct(*ORDER, "close"))["close"].alias("_last"))
    before = F.lag("_last").over(Window.partitionBy("symbol").orderBy("_span"))
    lasts = lasts.select("symbol", "_span", before.alias("_before"))
    within = F.lag("close").over(Window.partitionBy("symbol", "_span").orderBy(*ORDER))
    joined = spans.join(lasts, ["symbol", "_span"])
    return joined.withColumn("previous_close", F.coalesce(within, "_before")).drop("_span", "_before")


def jumps(ticks: DataFrame, share: float = JUMP) -> DataFrame:
    """The ticks whose close differs from the one before by more than ``share`` of it."""
    change = F.abs(F.col("close") - F.col("previous_close"))
    return with_previous_close(ticks).where(change > share * F.abs("previous_close"))


def alert_handler(run: str, delay: str, share: float = JUMP) -> Callable[[DataFrame, int], None]:
    """Judge what is older than the newest heartbeat by ``delay``, and carry the rest over."""
    columns = [field.split()[0] for field in ALERT_SCHEMA.split(", ")]

    def handle(batch: DataFrame, batch_id: int) -> None:
        carried = batch.sparkSession.read.schema(ROW_SCHEMA).parquet(f"{run}/carried/{(batch_id + 1) % 2}")
        rows = batch.select(*ROW).unionByName(carried).where("kind = 'clock' OR symbol IS NOT NULL").persist()
        try:
            clock = rows.where("kind = 'clock'").agg(F.max("arrival").alias("arrival"))
            until = F.lit(clock.first()["arrival"]).cast("timestamp") - F.expr(f"INTERVAL {delay}")
            ticks = rows.where("kind != 'clock'")
            # A symbol's last judged tick stays judged, whatever the clock says.
            ready = F.coalesce((F.col("kind") == "last") | (F.col("arrival") < until), F.lit(False))
            judged = ticks.where(ready)
            alerts = jumps(judged, share).where("kind = 'tick'").select(*columns)
            alerts.write.mode("overwrite").parquet(f"{run}/alerts/batch-{batch_id:09d}")
            last = judged.groupBy("symbol").agg(F.max(F.struct(*ORDER, "topic", "close")).alias("last"))
            last = last.select(F.lit("last").alias("kind"), "symbol", "last.*")
            kept = ticks.where(~ready).unionByName(last)
            kept = kept.unionByName(clock.withColumn("kind", F.lit("clock")), allowMissingColumns=True)
            kept.select(*ROW).write.mode("overwrite").parquet(f"{run}/carried/{batch_id % 2}")
        finally:
            rows.unpersist()

    return handle


def start_alerts(rows: DataFrame, run: str, delay: str, trigger: dict | None = None):
    """Write the alerts of a stream of ticks and heartbeats (see ``ROW_SCHEMA``) to ``<run>/alerts``."""
    return start_batches(rows, alert_handler(run, delay), f"{run}/checkpoints/alerts", trigger)
