"""Running streaming queries to completion on a checkpoint.

Every query writes through a sink that is exactly-once with its checkpoint
(the file sink, or ``foreachBatch`` with writes keyed by batch id), so a
query stopped at any point and restarted on the same checkpoint neither
loses nor repeats output.
"""

from __future__ import annotations

import contextlib
import datetime as dt
import signal
import threading
import time
import uuid
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickflow.streaming.jobs import END_OF_INPUT, heartbeat_rows


def start_file_sink(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    fmt: str = "parquet",
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append ``stream`` to a file sink; the sink's log makes replays idempotent."""
    writer = (
        stream.writeStream.format(fmt)
        .outputMode("append")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_batches(
    stream: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run ``handle(batch, batch_id)`` for every micro-batch."""
    return (
        stream.writeStream.foreachBatch(handle)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query; re-raise the first failure after stopping the rest."""
    try:
        for q in queries:
            q.awaitTermination()
    finally:
        for q in queries:
            if q.isActive:
                q.stop()


def run_until_stopped(queries: list[StreamingQuery], patience: float = 600) -> None:
    """Run until the process is told to terminate or a query ends; then stop all between two batches.

    A batch that takes longer than ``patience`` seconds to finish is
    interrupted, and repeated at the next start. A query's failure is raised
    again. Call it from the main thread, which is the one that gets signals.
    """
    told = threading.Event()
    before = signal.signal(signal.SIGTERM, lambda *_: told.set())
    try:
        while all(q.isActive for q in queries) and not told.wait(1):
            pass
        deadline = time.monotonic() + patience
        for q in queries:
            while q.isActive and q.status["isTriggerActive"] and time.monotonic() < deadline:
                time.sleep(0.05)
            q.stop()
    finally:
        signal.signal(signal.SIGTERM, before)
    for q in queries:
        if q.exception():
            raise q.exception()


def drop_heartbeat(spark: SparkSession, folder: str, at: dt.datetime = END_OF_INPUT) -> None:
    """Write one heartbeat file into a heartbeat folder."""
    heartbeat_rows(spark, at).coalesce(1).write.mode("append").parquet(
        f"{folder}/hb-{uuid.uuid4().hex[:8]}"
    )


def run_until_closed(
    spark: SparkSession,
    start: Callable[[], list[StreamingQuery]],
    heartbeat_folder: str,
    heartbeat_runs: int | None = None,
) -> None:
    """Drain the input, then close every window with end-of-input heartbeats.

    ``start`` (re)starts the queries on their checkpoints with an
    ``availableNow`` trigger. The first run reads all available input; a
    heartbeat run then moves the watermark past every window, and the
    trailing batch without data that Spark runs after it emits them. With
    those batches turned off, a second heartbeat run does that instead
    (``heartbeat_runs`` defaults to whichever applies). Each run is a
    restart on the same checkpoints, so no window is lost or repeated. The
    checkpoints must not be reused for live data afterwards.
    """
    if heartbeat_runs is None:
        enabled = spark.conf.get("spark.sql.streaming.noDataMicroBatches.enabled", "true")
        heartbeat_runs = 1 if enabled == "true" else 2
    await_all(start())
    for second in range(heartbeat_runs):
        drop_heartbeat(spark, heartbeat_folder, END_OF_INPUT + dt.timedelta(seconds=second))
        await_all(start())


@contextlib.contextmanager
def stream_settings(
    spark: SparkSession, state_partitions: int | None = None, others: dict[str, str] | None = None
) -> Iterator[None]:
    """Settings for queries started inside the block, restored afterwards.

    Queries run only batches that carry data: between data batches there is
    no need for extra batches that merely evict state, since the final
    heartbeats close every window anyway. ``state_partitions`` sets the
    shuffle (and state-store) partition count a new checkpoint is created with.
    """
    settings = {"spark.sql.streaming.noDataMicroBatches.enabled": "false", **(others or {})}
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    saved = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
