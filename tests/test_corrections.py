"""Late ticks: which stored results they change, and how the stored table is put right."""

from __future__ import annotations

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from tests import brute_force as ref
from tickflow.operators.results import COLUMNS, correct_results, read_results, store_results
from tickflow.plans import analyses, corrections


def _lost(ticks):
    """Replays the minutes in order: ((window, minutes), symbol) of every tick dropped from a window."""
    lost, latest = Counter(), None
    minute = lambda t: ref.micros(ref.as_utc(t["arrival"])) // 60_000_000
    for m in sorted({minute(t) for t in ticks}):
        batch = [t for t in ticks if minute(t) == m]
        for t in batch:
            for slide in (5, 10):
                for start in ref.window_starts(t["ts"], 10, slide):
                    if latest is not None and start + 600_000_000 <= latest - 600_000_000:
                        lost[(start, slide), t["symbol"]] += 1
        newest = max(ref.micros(t["ts"]) for t in batch)
        latest = newest if latest is None else max(latest, newest)
    return lost


def test_windows_that_lost_ticks_are_corrected(spark, small):
    found = corrections.late_tick_corrections(spark, small).collect()
    rows = analyses.event_ticks(spark, small).collect()
    lost = _lost([dict(r.asDict(), ts=ref.as_utc(r["ts"])) for r in rows])
    want = {("moving_average", start, symbol) for (start, slide), symbol in lost if slide == 5}
    want |= {("top_profit", start, None) for (start, slide), _ in lost if slide == 5}
    want |= {("top_volume", start, None) for (start, slide), _ in lost if slide == 10}
    start = lambda r: ref.micros(ref.as_utc(r["window_start"]))
    got = [(r.analysis, start(r), r.symbol if r.analysis == "moving_average" else None) for r in found]
    assert len(got) == len(want) > 0 and set(got) == want


def test_corrected_table_equals_all_ticks_and_stays(spark, small):
    path, work = tempfile.mkdtemp(prefix="tickflow-results-"), tempfile.mkdtemp(prefix="tickflow-results-")
    ticks = analyses.event_ticks(spark, small)
    store_results(corrections.live_results(ticks), path)
    right = corrections.all_results(ticks)
    before = read_results(spark, path).count()
    assert correct_results(spark, right, path, work).count() > 0

    rounded = [F.round(c, 6).alias(c) if c == "value" else F.col(c) for c in COLUMNS]
    table = [r for r in read_results(spark, path).select(*rounded).collect()]
    parts = {
        "moving_average": analyses.moving_average(spark, small).withColumnRenamed("avg_close", "value"),
        "top_profit": analyses.top_profit(spark, small).withColumnRenamed("profit", "value"),
        "top_volume": analyses.top_volume(spark, small).withColumnRenamed("volume", "value"),
    }
    want = [r for name, part in parts.items() for r in part.withColumn("analysis", F.lit(name)).select(*rounded).collect()]
    assert len(table) >= before and Counter(table) == Counter(want)
    assert correct_results(spark, right, path, work).count() == 0
    assert Counter(read_results(spark, path).select(*rounded).collect()) == Counter(want)
