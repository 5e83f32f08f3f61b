"""Streaming jobs: late data, restarts, end-of-input closing, and batch equality."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tests import brute_force as ref
from tests.test_windows import golden_ticks
from tickflow.operators import windows as W
from tickflow.operators.watermark import counted_windows
from tickflow.streaming import jobs
from tickflow.streaming.runner import await_all, drop_heartbeat, start_file_sink

UTC = dt.timezone.utc


def _folder():
    return tempfile.mkdtemp(prefix="tickflow-stream-")


def _emitted(spark, path):
    if not os.path.isdir(os.path.join(path, "_spark_metadata")):
        return set()
    return {
        (ref.as_utc(r["window_start"]).strftime("%H:%M"), r["symbol"], r["profit"])
        for r in spark.read.parquet(path).collect()
    }


def test_late_ticks_and_restart(spark):
    """Each step adds a file and restarts the query on the same checkpoint."""
    root = _folder()
    inbox, out, cp = f"{root}/in", f"{root}/out", f"{root}/cp"
    os.makedirs(inbox)

    def step(df, name):
        df.coalesce(1).write.parquet(f"{inbox}/{name}")
        stream = spark.readStream.schema(jobs.FLAT_TICK_SCHEMA).option("recursiveFileLookup", "true").parquet(inbox)
        await_all([start_file_sink(jobs.top_profit_stream(stream, "0 seconds"), out, cp)])
        return _emitted(spark, out)

    first = step(golden_ticks(spark), "a")
    assert first == {("23:55", "ETH", 20.0), ("00:00", "BTC", 25.0)}
    late = [("00:02:00", "ETH", 0, 1000, 1), ("00:07:00", "ETH", 0, 100, 1)]
    assert step(golden_ticks(spark, late), "b") == first
    beat = jobs.heartbeat_rows(spark, dt.datetime(2024, 1, 1, 1, 0, tzinfo=UTC))
    final = step(beat, "c")
    assert final - first == {("00:05", "ETH", 90.0), ("00:10", "XRP", -0.5)}


def test_stream_equals_batch_after_heartbeats(spark):
    root = _folder()
    inbox, beats, out, cp = f"{root}/in", f"{root}/hb", f"{root}/out", f"{root}/cp"
    os.makedirs(beats)
    golden_ticks(spark).write.parquet(inbox)

    def start():
        ticks = spark.readStream.schema(jobs.FLAT_TICK_SCHEMA).parquet(inbox)
        stream = jobs.moving_average_stream(jobs.with_heartbeats(ticks, jobs.read_heartbeats(spark, beats)), "0 seconds")
        return [start_file_sink(stream, out, cp)]

    await_all(start())
    drop_heartbeat(spark, beats)
    await_all(start())
    drop_heartbeat(spark, beats, jobs.END_OF_INPUT + dt.timedelta(seconds=1))
    await_all(start())
    batch = W.moving_average(golden_ticks(spark))
    streamed = spark.read.parquet(out)
    assert streamed.count() == batch.count() == 10
    assert streamed.exceptAll(batch).count() == 0


def test_counted_windows_reproduce_the_scenario(spark):
    """The batch replay of the watermark rule gives the scenario's final output."""
    ticks = golden_ticks(spark).withColumn("batch", F.lit(1))
    late = golden_ticks(spark, [("00:02:00", "ETH", 0, 1000, 1), ("00:07:00", "ETH", 0, 100, 1)])
    all_ticks = ticks.unionByName(late.withColumn("batch", F.lit(2)))
    kept = counted_windows(all_ticks, W.SLIDING, "batch", "0 seconds")
    top = W.window_leader(W.window_profit(kept, pre_windowed=True), "profit")
    got = {(ref.as_utc(r["window_start"]).strftime("%H:%M"), r["symbol"], r["profit"]) for r in top.collect()}
    assert ("00:05", "ETH", 90.0) in got
    assert ("00:00", "BTC", 25.0) in got


def _replay_brute_force(ticks, batch_of, delay_us, length, slide, value):
    """Walk the batches in order, keeping (tick, window) pairs whose window ends after the watermark."""
    from collections import defaultdict

    by_batch = defaultdict(list)
    for t in ticks:
        by_batch[batch_of(t)].append(t)
    sums, latest = defaultdict(float), None
    for b in sorted(by_batch):
        mark = None if latest is None else latest - delay_us
        for t in by_batch[b]:
            for start in ref.window_starts(t["ts"], length, slide):
                if mark is None or start + length * 60_000_000 > mark:
                    sums[(start, t["symbol"])] += value(t)
        top = max(ref.micros(t["ts"]) for t in by_batch[b])
        latest = top if latest is None else max(latest, top)
    return sums


def test_minute_batch_replay_matches_brute_force(spark, small):
    from tickflow.plans import analyses, late

    ticks = [dict(r.asDict(), ts=ref.as_utc(r["ts"])) for r in analyses.event_ticks(spark, small).collect()]
    def minute(t):
        return ref.micros(ref.as_utc(t["arrival"])) // 60_000_000

    sums = _replay_brute_force(ticks, minute, 600_000_000, 10, 5, lambda t: t["close"])
    got = {
        (ref.micros(ref.as_utc(r["window_start"])), r["symbol"]): r["avg_close"]
        for r in late.stream_moving_average_late(spark, small).collect()
    }
    assert set(got) == set(sums)
    for k, v in sums.items():
        assert abs(got[k] - v / 10) <= 1e-9 * abs(v) + 1e-12


def test_file_feed_matches_brute_force_and_restarts(spark, small):
    from tickflow.operators.lines import accepted_lines, classify_lines
    from tickflow.plans.file_feed import export_files, feed_sums
    from tickflow.sources.tables import table

    lines = table(spark, small, "tick_lines").select("file", "line_no", "value")
    names = sorted(r.file for r in lines.select("file").distinct().collect())[:8]
    lines = lines.where(F.col("file").isin(names))
    # A made-up late line in the last file: its first window has closed.
    late = '{"symbol":"LATE","timestamp":"2025-03-03 00:07:00","priceData":{"close":1,"high":1,"open":1,"low":1,"volume":1}}'
    lines = lines.unionByName(spark.createDataFrame([(names[-1], 10**6, late)], lines.schema))
    ticks = [dict(r.asDict(), ts=ref.as_utc(r["ts"])) for r in accepted_lines(classify_lines(lines)).collect()]
    want = _replay_brute_force(ticks, lambda t: t["file"], 600_000_000, 10, 5, lambda t: t["close"])
    assert not any(symbol == "LATE" for _, symbol in want)
    run = _folder()
    export_files(lines, f"{run}/files")
    for _ in range(2):  # the second run finds no new files
        rows = feed_sums(spark, run, W.SLIDING).collect()
        got = {(ref.micros(ref.as_utc(r["window"]["start"])), r["symbol"]): r["sum_close"] for r in rows}
        assert len(rows) == len(got) and set(got) == set(want)
        assert all(abs(got[k] - v) <= 1e-9 * abs(v) + 1e-9 for k, v in want.items())
    assert spark.read.parquet(f"{run}/quarantine").count() == classify_lines(lines).where("reason IS NOT NULL").count()


def test_exported_files_keep_their_name_once(spark):
    from tickflow.plans.file_feed import export_files

    run = _folder()
    rows = [("dt=2025-03-03/a b.jsonl", 1, "x"), ("dt=2025-03-03/a b.jsonl", 2, ""), ("007", 1, "y")]
    export_files(spark.createDataFrame(rows, "file string, line_no long, value string"), f"{run}/files")
    stored = spark.read.option("recursiveFileLookup", "true").parquet(f"{run}/files")
    assert stored.columns == ["line_no", "value"]
    back = spark.read.schema("line_no long, value string, file string").parquet(f"{run}/files")
    assert sorted((r.file, r.line_no, r.value) for r in back.collect()) == sorted(rows)


def _leaders(sums):
    """The best symbol of each window: largest rounded sum, then the smallest symbol, null first."""
    best = {}
    for (start, symbol), value in sums.items():
        rank = (-round(value, 6), symbol is not None, symbol or "")
        best[start] = min(best.get(start, (rank, symbol)), (rank, symbol), key=lambda b: b[0])
    return {start: symbol for start, (_, symbol) in best.items()}


def test_live_file_feed_matches_brute_force_and_restarts(spark, small):
    """JSON-lines files read one by one; a restart finds nothing new."""
    from tickflow.operators.lines import accepted_lines, classify_lines
    from tickflow.plans.file_feed import folder_results
    from tickflow.sources.files import read_tick_files, write_tick_files
    from tickflow.sources.tables import table

    lines = table(spark, small, "tick_lines")
    names = sorted(r.file for r in lines.select("file").distinct().collect())[:8]
    lines = lines.where(F.col("file").isin(names))
    ticks = [dict(r.asDict(), ts=ref.as_utc(r["ts"])) for r in accepted_lines(classify_lines(lines)).collect()]
    replay = lambda slide, value: _replay_brute_force(ticks, lambda t: t["file"], 600_000_000, 10, slide, value)
    averages = replay(5, lambda t: t["close"])
    leaders = {"top_profit": _leaders(replay(5, lambda t: t["close"] - t["open"])), "top_volume": _leaders(replay(10, lambda t: abs(t["volume"])))}

    run = _folder()
    write_tick_files(lines, f"{run}/feed")
    stored = {(r.file, r.line_no, r.value) for r in read_tick_files(spark, f"{run}/feed").collect()}
    assert stored == {(r.file, r.line_no, r.value or "") for r in lines.collect()}
    for _ in range(2):  # the second run finds no new files
        rows = folder_results(spark, f"{run}/feed", run).collect()
        start = lambda r: ref.micros(ref.as_utc(r["window_start"]))
        got = {(start(r), r.symbol): r.value for r in rows if r.analysis == "moving_average"}
        assert set(got) == set(averages)
        assert all(abs(got[k] - v / 10) <= 1e-9 * abs(v) + 1e-9 for k, v in averages.items())
        for name, want in leaders.items():
            assert {start(r): r.symbol for r in rows if r.analysis == name} == want
        assert len(rows) == len(averages) + sum(map(len, leaders.values()))
    assert spark.read.parquet(f"{run}/quarantine").count() == classify_lines(lines).where("reason IS NOT NULL").count()


def _ticks(spark, rows):
    """Made-up ticks: file, minute of the hour, close."""
    hour = dt.datetime(2025, 3, 3, tzinfo=UTC)
    rows = [(f, "AAA", hour + dt.timedelta(minutes=m), 0.0, float(c), 1.0) for f, m, c in rows]
    return spark.createDataFrame(rows, "file string, symbol string, ts timestamp, open double, close double, volume double")


def _counted(spark, run, batch):
    rows = spark.read.parquet(f"{run}/counted/batch-{batch:09d}").collect()
    return sorted((ref.as_utc(r["window"]["start"]).strftime("%H:%M"), r["sum_close"]) for r in rows)


def test_waiting_files_are_read_in_one_batch(spark, small):
    from tickflow.plans.file_feed import folder_results
    from tickflow.sources.files import write_tick_files
    from tickflow.sources.tables import table

    lines = table(spark, small, "tick_lines")
    names = sorted(r.file for r in lines.select("file").distinct().collect())[:5]
    run = _folder()
    write_tick_files(lines.where(F.col("file").isin(names)), f"{run}/feed")
    folder_results(spark, f"{run}/feed", run)
    # The last two batches close the windows.
    assert sorted(n for n in os.listdir(f"{run}/checkpoints/sums/commits") if n.isdigit()) == ["0", "1", "2"]
    # One heartbeat is enough for that, so the sums are restarted only once.
    assert len(os.listdir(f"{run}/heartbeats")) == 1


def test_heartbeats_need_no_python_worker(spark):
    at = dt.datetime(2024, 1, 1, 1, 0, tzinfo=UTC)
    beat = jobs.heartbeat_rows(spark, at)
    assert "RDD" not in beat._jdf.queryExecution().analyzed().toString()
    assert [(ref.as_utc(r["ts"]), r["symbol"], r["close"]) for r in beat.collect()] == [(at, None, None)]
    assert beat.dtypes == spark.createDataFrame([], jobs.FLAT_TICK_SCHEMA).dtypes
