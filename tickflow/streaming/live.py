"""The processing-clock live mode: windows on the running job's own clock.

Each tick is stamped with the micro-batch that read it (see
:func:`tickflow.streaming.jobs.with_processing_clock`), and a ``rate``
heartbeat keeps the watermark moving with the wall clock, so a window closes
and reports on time even when no tick arrives.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators.decode import accepted, classify_messages
from tickflow.operators.windows import Windows
from tickflow.session import run_folder, use_utc
from tickflow.streaming.app import make_dirs
from tickflow.streaming.jobs import ANALYSES, rate_heartbeats, report_stream, with_heartbeats, with_processing_clock
from tickflow.streaming.runner import start_file_sink

# Default durations: one-minute batches, 10-minute windows.
LIVE_WINDOWS = {
    "moving_average": Windows("10 minutes", "5 minutes"),
    "top_profit": Windows("10 minutes", "5 minutes"),
    "top_volume": Windows("10 minutes", "10 minutes"),
}


def start_processing_clock_reports(
    spark: SparkSession,
    messages: Callable[[], DataFrame],
    run: str,
    trigger: str = "1 minute",
    windows: dict[str, Windows] | None = None,
) -> list:
    """Start the three report queries on the processing clock; return them running."""
    windows = windows or LIVE_WINDOWS
    queries = []
    for name in ANALYSES:
        ticks = with_processing_clock(accepted(classify_messages(messages(), clock="arrival")), trigger)
        stream = with_heartbeats(ticks, rate_heartbeats(spark))
        lines = report_stream(stream, name, "0 seconds", windows[name])
        queries.append(
            start_file_sink(
                lines,
                f"{run}/reports/{name}",
                f"{run}/checkpoints/{name}",
                trigger={"processingTime": trigger},
            )
        )
    return queries


def await_reported(queries: list, longest: dt.timedelta, timeout: float) -> None:
    """Wait until every query has read its input and closed the windows open at that time.

    A batch without messages shows that the input is drained. A batch whose
    watermark, which follows the wall clock, is a window's length later has
    written the last lines.
    """
    deadline = time.monotonic() + timeout
    for query in queries:
        closed = None
        while True:
            if query.exception():
                raise query.exception()
            if time.monotonic() > deadline:
                raise TimeoutError("messages are left unread or windows open")
            progress = query.lastProgress
            if progress and closed is None:
                if not sum(s.numInputRows for s in progress.sources if "RateStream" not in s.description):
                    closed = dt.datetime.fromisoformat(progress.timestamp) + longest
            elif progress and dt.datetime.fromisoformat(progress.eventTime["watermark"]) >= closed:
                break
            time.sleep(0.2)


def run_processing_clock_reports(
    spark: SparkSession,
    messages: Callable[[], DataFrame],
    trigger: str = "1 second",
    windows: dict[str, Windows] | None = None,
    timeout: float = 600,
) -> DataFrame:
    """Run the live mode until all input is read and reported; return the lines it wrote.

    Raises ``TimeoutError`` if that takes more than ``timeout`` seconds.
    """
    use_utc(spark)
    run = run_folder(spark, "processing-clock")
    for name in ANALYSES:
        make_dirs(spark, f"{run}/reports/{name}")
    queries = start_processing_clock_reports(spark, messages, run, trigger, windows)
    try:
        longest = max((windows or LIVE_WINDOWS).values(), key=lambda w: w.minutes).minutes
        await_reported(queries, dt.timedelta(minutes=longest), timeout)
    finally:
        for q in queries:
            q.stop()
    parts = [
        spark.read.parquet(f"{run}/reports/{name}").select(
            F.lit(name).alias("analysis"), "window_start", "window_end", "symbol", "line"
        )
        for name in ANALYSES
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
