"""Price alerts against plain Python, however the ticks are batched, and stopping between batches."""

from __future__ import annotations

import datetime as dt
import os
import random
import signal
import tempfile
import time

from tests import brute_force as ref
from tickflow.plans import analyses, streams
from tickflow.streaming import app
from tickflow.streaming.alerts import ROW_SCHEMA, alert_handler
from tickflow.streaming.runner import run_until_stopped, start_batches

START = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def _alerts(ticks):
    """(partition, offset, previous close) of the jumps among (arrival, partition, offset, symbol, close)."""
    found, last = set(), {}
    for _, partition, offset, symbol, close in sorted(ticks, key=lambda t: t[:3]):
        before = last.get(symbol)
        if symbol is not None and before is not None and abs(close - before) > 0.05 * abs(before):
            found.add((partition, offset, before))
        last[symbol] = close
    return found


def _found(spark, run):
    rows = [(r.partition, r.offset, r.previous_close) for r in app.read_alerts(spark, run).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_alerts_of_the_topic(spark, small):
    ticks = analyses.arrival_ticks(spark, small).collect()
    want = _alerts([(ref.as_utc(r.arrival), r.partition, r.offset, r.symbol, r.close) for r in ticks])
    rows = streams.price_jump_alerts(spark, small).collect()
    assert {(r.partition, r.offset, r.previous_close) for r in rows} == want and len(rows) == len(want) > 0


def test_batches_and_repeats_do_not_matter(spark):
    # Made-up ticks of three partitions that are read at different speeds; null symbols mix several prices.
    pick = random.Random(5)
    ticks = [
        (START + dt.timedelta(minutes=pick.randrange(300)), p, i, pick.choice(["A", "A", "B", None]), pick.choice([0.0, 100.0, 104.0, 105.0, -100.0]))
        for p in range(3)
        for i in range(60)
    ]
    for batches in (1, 4):
        run, unread = tempfile.mkdtemp(prefix="tickflow-alerts-"), ticks
        app.prepare_run(spark, run)
        handle = alert_handler(run, "1 minute")
        for n in range(batches + 1):
            # Everything older than the heartbeat has been read, and some that is newer.
            beat = START + dt.timedelta(minutes=300 * n // batches, days=n == batches)
            read = [t for t in unread if t[0] < beat or t[2] % 7 < n]
            unread = [t for t in unread if t not in read]
            rows = [("tick", "t", p, i, at, symbol, close) for at, p, i, symbol, close in read]
            batch = spark.createDataFrame([*rows, ("clock", None, None, None, beat, None, None)], ROW_SCHEMA)
            for _ in range(1 + (n == 1)):  # the second batch is repeated, as after a failure
                handle(batch, n)
        assert not unread and _found(spark, run) == _alerts(ticks)


def test_a_terminate_signal_lets_the_batch_finish(spark):
    steps = []

    def handle(batch, batch_id):
        steps.append(("start", batch_id))
        if len(steps) == 1:
            os.kill(os.getpid(), signal.SIGTERM)
        time.sleep(3)
        batch.count()
        steps.append(("end", batch_id))

    stream = spark.readStream.format("rate").load()
    query = start_batches(stream, handle, tempfile.mkdtemp(), {"processingTime": "10 seconds"})
    before = signal.getsignal(signal.SIGTERM)
    run_until_stopped([query])
    assert not query.isActive and signal.getsignal(signal.SIGTERM) == before
    assert steps == [("start", 0), ("end", 0)]
