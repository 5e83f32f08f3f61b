"""Message, line and archive decoding against the rules and a brute-force decoder."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from tests import brute_force as ref
from tickflow.operators import archive as A
from tickflow.operators import decode as D
from tickflow.operators import lines as L
from tickflow.schema import MESSAGE_SCHEMA
from tickflow.sources.tables import table

# Made-up tick messages for the test, each a variation of one valid message.
BASE = {
    "symbol": "BTC",
    "timestamp": "2024-01-01 00:00:00",
    "priceData": {"close": 110, "high": 110, "open": 100, "low": 100, "volume": 5},
}
VALID = json.dumps(BASE, separators=(",", ":"))


def _with(**changes):
    msg = json.loads(VALID)
    for path, value in changes.items():
        target = msg
        *parents, leaf = path.split("__")
        for p in parents:
            target = target[p]
        if value is _DROP:
            target.pop(leaf)
        else:
            target[leaf] = value
    return json.dumps(msg, separators=(",", ":"))


_DROP = object()

CASES = [
    (VALID, None),
    (VALID.replace('"close":110', '"close":"110.5"'), None),
    (VALID.replace('"BTC"', "7"), None),
    (VALID.replace('"BTC"', '{"a":1}'), None),
    (_with(symbol=_DROP), None),
    (_with(priceData__high=_DROP), None),
    (_with(priceData__low=None), None),
    (VALID.replace('{"symbol":"BTC",', '{"symbol":"X","symbol":"BTC",'), None),
    (VALID + " trailing text", None),
    ("  " + VALID + "\n", None),
    (_with(timestamp="2024-01-01 00:00:00.123456"), None),
    (_with(timestamp=_DROP), "bad_timestamp"),
    (_with(timestamp="2024-01-01T00:00:00Z"), "bad_timestamp"),
    (_with(timestamp="2024-01-01 24:00:00"), "bad_timestamp"),
    (_with(timestamp="2024-02-30 00:00:00"), "bad_timestamp"),
    (_with(timestamp="2024-01-01 00:00:00.1234567"), "bad_timestamp"),
    (_with(timestamp=1704067200), "bad_timestamp"),
    (_with(priceData__close=_DROP), "missing_field"),
    (_with(priceData__open=None), "missing_field"),
    (_with(priceData__volume=_DROP), "missing_field"),
    (_with(priceData=_DROP), "missing_price_data"),
    (_with(priceData=None), "missing_price_data"),
    (_with(priceData=5), "missing_price_data"),
    (_with(priceData__close=""), "bad_number"),
    (_with(priceData__close="abc"), "bad_number"),
    (_with(priceData__close=True), "bad_number"),
    (_with(priceData__close="NaN"), "bad_number"),
    (_with(priceData__high="Infinity"), "bad_number"),
    (VALID.replace('"close":110', '"close":NaN'), "malformed_json"),
    (VALID.replace('"close":110', '"close":Infinity'), "malformed_json"),
    (_with(venue="x"), "unknown_key"),
    (_with(priceData__vwap=1.0), "unknown_key"),
    (VALID.replace('"symbol"', '"Symbol"'), "unknown_key"),
    (VALID.replace('"', "'"), "malformed_json"),
    (VALID[:-5], "malformed_json"),
    ("[" + VALID + "]", "malformed_json"),
    ("null", "null_message"),
    ("", "null_message"),
    ("   ", "null_message"),
    (None, "null_message"),
]


def _messages(spark, texts):
    rows = [
        (None, None if t is None else t.encode("utf-8"), "market.ticks", 0, i, None, 1)
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA).withColumn("timestamp", F.current_timestamp())


def test_decoding_cases(spark):
    classified = D.classify_messages(_messages(spark, [c for c, _ in CASES]))
    got = {r["offset"]: r["reason"] for r in classified.collect()}
    for i, (text, expected) in enumerate(CASES):
        assert got[i] == expected, (text, got[i], expected)


def test_decoded_fields(spark):
    rows = {r["offset"]: r for r in D.classify_messages(_messages(spark, [c for c, _ in CASES])).collect()}
    assert rows[1]["close"] == 110.5
    assert rows[2]["symbol"] == "7"
    assert rows[3]["symbol"] == '{"a":1}'
    assert rows[4]["symbol"] is None
    assert rows[5]["high"] is None
    assert rows[7]["symbol"] == "BTC"
    assert ref.as_utc(rows[10]["ts"]).microsecond == 123456


def test_lenient_ignores_unknown_keys(spark):
    texts = [_with(venue="x"), _with(priceData__vwap=1.0), VALID.replace('"symbol"', '"Symbol"')]
    rows = D.classify_messages(_messages(spark, texts), strict=False).orderBy("offset").collect()
    assert [r["reason"] for r in rows] == [None, None, None]
    assert rows[2]["symbol"] is None


def test_arrival_clock_ignores_timestamp(spark):
    texts = [_with(timestamp=_DROP), _with(timestamp="25:61:00"), _with(timestamp=1704067200)]
    rows = D.classify_messages(_messages(spark, texts), clock="arrival").orderBy("offset").collect()
    assert [r["reason"] for r in rows] == [None, None, None]
    assert [r["timestamp"] for r in rows] == [None, "25:61:00", "1704067200"]
    assert all(r["ts"] == r["arrival"] for r in rows)


def test_fail_fast(spark):
    good = D.fail_on_reject(D.classify_messages(_messages(spark, [VALID, VALID])))
    assert good.count() == 2
    bad = D.fail_on_reject(D.classify_messages(_messages(spark, [VALID, "null"])))
    with pytest.raises(Exception, match="tick message rejected"):
        bad.count()


def _check_against_brute_force(spark, base):
    messages = table(spark, base, "tick_messages").where(F.col("topic") == "market.ticks")
    for clock in ("event", "arrival"):
        classified = D.classify_messages(messages, clock=clock).collect()
        for r in classified:
            reason, fields = ref.decode(r["value"], event_clock=clock == "event")
            assert r["reason"] == reason, (r["value"], r["reason"], reason)
            if fields is not None:
                for k in ("symbol", "timestamp", "close", "high", "open", "low", "volume"):
                    assert r[k] == fields[k], (k, r["value"])
                if clock == "event":
                    assert ref.as_utc(r["ts"]) == fields["ts"]


def test_messages_match_brute_force(spark, small):
    _check_against_brute_force(spark, small)


def test_odd_messages_match_brute_force(spark, odd):
    _check_against_brute_force(spark, odd)


def test_accepted_and_rejected_partition_the_topic(spark, small):
    messages = table(spark, small, "tick_messages").where(F.col("topic") == "market.ticks")
    classified = D.classify_messages(messages)
    ids = ["topic", "partition", "offset"]
    acc = D.accepted(classified).select(*ids)
    rej = D.quarantined(classified).select(*ids)
    assert acc.count() + rej.count() == messages.count()
    assert acc.intersect(rej).count() == 0


def test_lines_match_brute_force(spark, small):
    lines = table(spark, small, "tick_lines").collect()
    got = {(r["file"], r["line_no"]): r for r in L.classify_lines(table(spark, small, "tick_lines")).collect()}
    for line in lines:
        cleaned = ref.clean_line(line["value"])
        key = (line["file"], line["line_no"])
        if cleaned == "":
            assert key not in got
            continue
        reason, fields = ref.decode(cleaned)
        assert got[key]["reason"] == reason, (line["value"], got[key]["reason"], reason)
        if fields is not None:
            assert got[key]["close"] == fields["close"]
            assert ref.as_utc(got[key]["ts"]) == fields["ts"]


def test_archive_matches_brute_force(spark, odd):
    rows = table(spark, odd, "tick_archive").collect()
    got = A.classify_archive(table(spark, odd, "tick_archive")).collect()
    assert len(got) == len(rows)
    expected = []
    for r in rows:
        p = r["priceData"]
        if p is None:
            reason = "missing_price_data"
        elif p["close"] is None or p["open"] is None or p["volume"] is None:
            reason = "missing_field"
        elif any(p[k] is not None and not ref.math.isfinite(p[k]) for k in ref.PRICE):
            reason = "bad_number"
        elif ref.parse_time(r["timestamp"]) is None:
            reason = "bad_timestamp"
        else:
            reason = None
        expected.append((r["symbol"], r["timestamp"], reason))
    def key(t):
        return tuple("" if x is None else str(x) for x in t)

    assert sorted(expected, key=key) == sorted(
        [(g["symbol"], g["timestamp"], g["reason"]) for g in got], key=key
    )


def test_each_message_is_parsed_three_times(spark):
    """Once for its keys, once for its own fields and once for its prices."""
    from tickflow.operators.lines import classify_lines

    lines = spark.createDataFrame([("a", 1, "{}")], "file string, line_no long, value string")
    plan = classify_lines(lines)._jdf.queryExecution().analyzed().toString()
    assert plan.count("from_json(") + plan.count("json_object_keys(") == 3


def test_repeated_keys_keep_their_last_value(spark):
    """Made-up lines whose prices come twice."""
    from tickflow.operators.lines import classify_lines

    line = '{"symbol":"A","timestamp":"2025-03-03 00:00:00","priceData":{"close":1,"open":2,"volume":3,%s}}'
    rows = [("a", i, line % last) for i, last in enumerate(['"close":4', '"close":null', '"close":"x"', '"other":1'])]
    got = classify_lines(spark.createDataFrame(rows, "file string, line_no long, value string")).orderBy("line_no").collect()
    assert [r.reason for r in got] == [None, "missing_field", "bad_number", "unknown_key"]
    assert (got[0].close, got[0].open, got[0].high) == (4.0, 2.0, None)
