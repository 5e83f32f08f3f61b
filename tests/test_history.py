"""The tick history, its daily bars and the feed's health against plain Python."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tests import brute_force as ref
from tickflow.plans import decoding, history

SOURCES = (decoding.flatten_archive_ticks, decoding.decode_ticks_event_clock, decoding.decode_tick_lines)


@pytest.fixture(params=["small", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def _tick(r):
    return (r.symbol, r.ts, *(None if v is None else v + 0.0 for v in (r.close, r.high, r.open, r.low, r.volume)))


def test_spellings_of_one_name(spark, base):
    found = defaultdict(list)
    for r in history.tick_history(spark, base).collect():
        if r.symbol is not None:
            found[r.symbol].append(r.ts)
    names = defaultdict(list)
    for symbol in found:
        names[history.plain_name(symbol)].append(symbol)
    want = {}
    for alike in names.values():
        main = min(alike, key=lambda s: (-len(found[s]), s))
        want |= {s: (main, len(found[s]), min(found[s]), max(found[s])) for s in alike if len(alike) > 1}
    rows = history.symbol_spellings(spark, base).collect()
    assert len(rows) == len(want) > 0 and {r.symbol: tuple(r)[1:] for r in rows} == want


def test_plain_names():
    # Made-up spellings: small letters, blanks, wide letters, a Unicode hyphen, a zero-width space.
    for symbol in ("kvx-usd", " KVX-USD", "KVX-USD ", "\uff2b\uff36\uff38-USD", "KVX\u2010USD", "KVX-USD\u200b"):
        assert history.plain_name(symbol) == "KVX-USD"
    assert history.plain_name("KVY-USD") != "KVX-USD"


def test_history_and_bars(spark, base):
    want = Counter(_tick(r) for source in SOURCES for r in source(spark, base).collect())
    rows = history.tick_history(spark, base).collect()
    assert {_tick(r): r.copies for r in rows} == want and len(rows) == len(want)

    days = defaultdict(list)
    for t in want:
        days[t[0], ref.as_utc(t[1]).date()].append(t)
    bars = history.daily_bars(spark, base).collect()
    assert len(bars) == len(days)
    for r in bars:
        ticks = days[r.symbol, r.day]
        first, last = min(t[1] for t in ticks), max(t[1] for t in ticks)
        assert r.open == min(t[4] for t in ticks if t[1] == first)
        assert r.close == min(t[2] for t in ticks if t[1] == last)
        assert r.high == max(v for t in ticks for v in (t[2], t[3], t[4]) if v is not None)
        assert r.low == min(v for t in ticks for v in (t[2], t[4], t[5]) if v is not None)
        assert r.volume == pytest.approx(sum(abs(t[6]) for t in ticks))
        assert r.n_ticks == len(ticks)


def test_feed_health(spark, base):
    hour = lambda t: ref.as_utc(t).replace(minute=0, second=0, microsecond=0)
    count, rejected, retries, delay, seen = Counter(), Counter(), Counter(), {}, set()
    for r in sorted(decoding.topic_scan(spark, base).collect(), key=lambda r: r.offset):
        at = (r.partition, hour(r.timestamp))
        payload = (r.partition, r.key, r.value)
        count[at] += 1
        retries[at] += r.value is not None and payload in seen
        seen.add(payload)
    for r in decoding.quarantine_messages(spark, base).collect():
        rejected[r.partition, hour(r.arrival)] += 1
    for r in decoding.decode_ticks_event_clock(spark, base).collect():
        at, late = (r.partition, hour(r.arrival)), (r.arrival - r.ts).total_seconds()
        delay[at] = max(delay.get(at, late), late)
    rows = history.feed_health(spark, base).collect()
    assert len(rows) == len(count)
    for r in rows:
        at = (r.partition, ref.as_utc(r.hour))
        assert (r.messages, r.rejected, r.retries) == (count[at], rejected[at], retries[at])
        assert r.max_delay_s == pytest.approx(delay.get(at))
