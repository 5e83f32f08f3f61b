"""The live application: backlogs after downtime, the staged clock and the preview."""

from __future__ import annotations

import datetime as dt
import json
import tempfile
import time
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tickflow.operators import reports as R
from tickflow.operators import windows as W
from tickflow.operators.decode import accepted, classify_messages
from tickflow.schema import MESSAGE_SCHEMA
from tickflow.sources.kafka import arrival_stamped, read_topic_table
from tickflow.streaming import app
from tickflow.streaming.clock import read_all
from tickflow.streaming.jobs import read_heartbeats
from tickflow.streaming.runner import await_all, drop_heartbeat


def _messages(spark, start, minutes, first_offset=0):
    """Made-up ticks, one a minute from ``start``, as the broker would store them."""
    rows = []
    for i in range(minutes):
        price = {"close": 100 + first_offset + i, "open": 100, "volume": 1}
        body = json.dumps({"symbol": "AAA-USD", "priceData": price}).encode()
        rows.append((None, body, "t", 0, first_offset + i, start + dt.timedelta(minutes=i), 1))
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _expected(ticks, until):
    """Report lines of the windows that are closed at ``until``."""
    reports = {
        "moving_average": R.report_moving_average(W.moving_average(ticks)),
        "top_profit": R.report_top_profit(W.top_profit(ticks)),
        "top_volume": R.report_top_volume(W.top_volume(ticks)),
    }
    return sorted(
        (name, r.window_start, r.line)
        for name, lines in reports.items()
        for r in lines.where(F.col("window_end") <= F.lit(until)).collect()
    )


def _reported(spark, run):
    return sorted((r.analysis, r.window_start, r.line) for r in app.read_reports(spark, run).collect())


def _run(spark):
    run = tempfile.mkdtemp(prefix="tickflow-live-")
    app.prepare_run(spark, run)
    return run


def test_backlog_after_downtime_is_reported_once(spark):
    """The clock stands hours past the backlog when the job starts again."""
    run, topic, clock = _run(spark), tempfile.mkdtemp(), tempfile.mkdtemp()
    start = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)

    def run_once():
        beats = read_heartbeats(spark, clock)
        app.start_ingest(read_topic_table(spark, topic, streaming=True), run, beats=beats).awaitTermination()
        await_all(app.start_outputs(spark, run, live_heartbeats=True))

    _messages(spark, start, 23).write.mode("append").parquet(topic)
    drop_heartbeat(spark, clock, start + dt.timedelta(minutes=23))
    run_once()
    assert _reported(spark, run)
    _messages(spark, start + dt.timedelta(minutes=23), 60, 23).write.mode("append").parquet(topic)
    end = start + dt.timedelta(hours=5)
    drop_heartbeat(spark, clock, end)
    run_once()
    ticks = accepted(classify_messages(read_topic_table(spark, topic), clock="arrival"))
    assert ticks.count() == 83
    assert _reported(spark, run) == _expected(ticks, end)


@pytest.mark.parametrize("files_per_batch", [1, None])
def test_backlog_is_reported_alike_for_any_batch_size(spark, files_per_batch):
    """One partition is read to its end before the other begins, hours behind it; the real clock runs."""
    run, topic = _run(spark), tempfile.mkdtemp()
    now = dt.datetime.now(dt.timezone.utc)
    for partition, hours in ((0, 1), (0, 4), (1, 5), (1, 3)):
        messages = _messages(spark, now - dt.timedelta(hours=hours), 20, 100 * hours).coalesce(1)
        messages.withColumn("partition", F.lit(partition)).write.mode("append").parquet(topic)
    want = _expected(accepted(classify_messages(read_topic_table(spark, topic), clock="arrival")), now)
    messages = read_topic_table(spark, topic, streaming=True, max_files_per_trigger=files_per_batch)
    queries = app.start_live(spark, messages, run, "1 second")
    try:
        deadline = time.time() + 90
        while time.time() < deadline and all(q.isActive for q in queries):
            time.sleep(1)
            try:
                if len(_reported(spark, run)) >= len(want):
                    break
            except Exception:  # a batch folder is being replaced
                continue
    finally:
        for q in queries:
            q.stop()
    assert _reported(spark, run) == want


def test_clock_waits_for_messages_left_unread():
    def source(end, latest, rows=5):
        return SimpleNamespace(endOffset=end, latestOffset=str(latest), numInputRows=rows)

    assert read_all(source('{"t":{"0":7,"1":3}}', '{"t":{"1":3,"0":7}}'))
    assert not read_all(source('{"t":{"0":7,"1":3}}', '{"t":{"0":7,"1":4}}'))
    assert read_all(source('{"logOffset":2}', None, rows=0)) and not read_all(source('{"logOffset":2}', None))


def test_messages_stamped_by_producers_count_when_read(spark):
    """Stamped hours before they are read, long after the windows of that time closed."""
    run, topic, clock = _run(spark), tempfile.mkdtemp(), tempfile.mkdtemp()
    now = dt.datetime.now(dt.timezone.utc)

    def run_once(beat=None):
        if beat:
            drop_heartbeat(spark, clock, beat)
        messages = arrival_stamped(read_topic_table(spark, topic, streaming=True))
        app.start_ingest(messages, run, beats=read_heartbeats(spark, clock)).awaitTermination()
        await_all(app.start_outputs(spark, run, live_heartbeats=True))

    run_once(now)
    late = _messages(spark, now - dt.timedelta(hours=2), 10)
    late.withColumn("timestampType", F.lit(0)).write.mode("append").parquet(topic)
    run_once(now + dt.timedelta(hours=1))
    run_once()  # a restart reports nothing twice
    found = app.read_reports(spark, run)
    assert found.where("analysis = 'top_volume'").count() == 1
    averages = found.where("analysis = 'moving_average'")
    assert averages.where(F.col("window_end") > F.lit(now)).count() == averages.count() == 2
    assert all(r.line.endswith(str(sum(range(100, 110)) / 10)) for r in averages.collect())


def test_commits_follow_the_staged_batches(spark):
    """Stopped in mid-input, the log holds what was staged, and the next run continues there."""
    run, topic = _run(spark), tempfile.mkdtemp()
    start = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    assert app.committed_start(spark, run, "t") is None
    for first, end in ((0, 7), (7, 12)):
        _messages(spark, start, end - first, first).write.mode("append").parquet(topic)
        app.start_ingest(read_topic_table(spark, topic, streaming=True), run).awaitTermination()
        app.start_commits(spark, run, "g").awaitTermination()
        assert json.loads(app.committed_start(spark, run, "t")) == {"t": {"0": end}}
    assert app.committed_start(spark, run, "other") is None


def test_preview_of_a_minute_read_in_two_batches(spark, capsys):
    run = _run(spark)
    start = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    messages = _messages(spark, start, 24).withColumn("timestamp", F.lit(start))
    ticks = accepted(classify_messages(messages, clock="arrival"))
    handle = app.preview_handler(run, echo=True)
    handle(ticks.where("offset % 2 = 0"), 0)
    handle(ticks.where("offset % 2 = 1"), 1)
    got = app.read_preview(spark, run).orderBy("rank").collect()
    assert [(r["rank"], r["offset"]) for r in got] == [(i + 1, i) for i in range(10)]
    assert capsys.readouterr().out.count("StockInfo{") == 20


def test_application_equals_batch(spark, small):
    from tickflow.plans import analyses, streams

    live = streams.tick_analysis_app(spark, small)
    ticks = analyses.arrival_ticks(spark, small)
    assert sorted((r.analysis, r.window_start, r.line) for r in live.select("analysis", "window_start", "line").collect()) == _expected(
        ticks, dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)
    )
    restarted = streams.resume_after_restart(spark, small)
    assert restarted.count() == live.count()
    assert restarted.exceptAll(live).count() == 0
    preview = streams.live_batch_preview(spark, small)
    batch = analyses.batch_preview(spark, small)
    assert preview.count() == batch.count() > 0
    assert preview.exceptAll(batch).count() == 0


def test_processing_clock_reports_every_message(spark, small):
    """However long it takes, all messages count: moving averages add up to the closes."""
    from tickflow.plans import analyses, streams

    lines = streams.live_processing_clock_reports(spark, small).where("analysis = 'moving_average'")
    averages = lines.select(F.regexp_extract("line", r" is (\S+)$", 1).cast("double").alias("v")).agg(F.sum("v")).first()[0]
    closes = analyses.arrival_ticks(spark, small).agg(F.sum("close")).first()[0]
    assert abs(averages - 2 * closes / 10) <= 1e-6 * closes


def test_restarted_run_reads_a_day_at_once(spark, small, tmp_path, monkeypatch):
    """Batches follow the days of the topic, however many files it comes in."""
    from tickflow.plans import streams
    from tickflow.sources.tables import table

    messages = table(spark, small, "tick_messages")
    messages.repartition(3).write.parquet(str(tmp_path / "tick_messages.parquet"))
    run = _run(spark)
    monkeypatch.setattr(streams, "run_folder", lambda *_: run)
    reported = streams.resume_after_restart(spark, str(tmp_path)).count()
    assert reported == streams.tick_analysis_app(spark, small).count()
    days = messages.where("topic = 'market.ticks'").select(F.to_date("timestamp")).distinct().count()
    assert 2 <= sum(p.name.isdigit() for p in Path(run, "checkpoints/ingest/commits").iterdir()) <= days
