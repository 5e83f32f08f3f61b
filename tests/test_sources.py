"""Kafka options, launch arguments, topic subscription and JSON-lines folders."""

from __future__ import annotations

import os
import tempfile

import pytest

from tickflow.operators.lines import accepted_lines, classify_lines
from tickflow.schema import MESSAGE_SCHEMA
from tickflow.sources.files import read_tick_files
from tickflow.sources.kafka import kafka_options, subscribe
from tickflow.streaming.app import launch_args


def test_kafka_options():
    opts = kafka_options("broker:9092", "market.ticks", "tick-analytics")
    assert opts["kafka.bootstrap.servers"] == "broker:9092"
    assert opts["subscribe"] == "market.ticks"
    assert opts["kafka.group.id"] == "tick-analytics"
    assert opts["startingOffsets"] == "latest"
    assert not any("deserializer" in k or "auto" in k for k in opts)
    with pytest.raises(ValueError):
        kafka_options("", "t", "g")


def test_launch_arguments():
    assert launch_args(["b", "t", "g", "extra"]) == ("b", "t", "g")
    with pytest.raises(ValueError, match="must all be given"):
        launch_args(["b", "t"])


def test_subscribe_is_exact(spark):
    rows = [(None, b"x", t, 0, i, None, 1) for i, t in enumerate(["market.ticks", "market.ticks.canary", "Market.Ticks"])]
    df = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    assert [r["offset"] for r in subscribe(df, "market.ticks").collect()] == [0]


def test_read_tick_files(spark):
    folder = tempfile.mkdtemp(prefix="tickflow-feed-")
    os.makedirs(os.path.join(folder, "dt=2024-01-01", "hour=00"))
    path = os.path.join(folder, "dt=2024-01-01", "hour=00", "part-000.jsonl")
    # Made-up feed file: a byte-order mark, CRLF endings, a blank and a comment line.
    good = '{"symbol":"BTC","timestamp":"2024-01-01 00:00:00","priceData":{"close":1,"open":1,"volume":1}}'
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write("\ufeff" + good + "\r\n\r\n# note\r\n" + good + "\r\n")
    lines = read_tick_files(spark, folder).orderBy("line_no").collect()
    assert [(r["file"], r["line_no"]) for r in lines] == [
        ("dt=2024-01-01/hour=00/part-000.jsonl", n) for n in (1, 2, 3, 4)
    ]
    classified = classify_lines(read_tick_files(spark, folder))
    reasons = {r["line_no"]: r["reason"] for r in classified.collect()}
    assert reasons == {1: None, 3: "malformed_json", 4: None}
    assert accepted_lines(classified).count() == 2


def test_only_the_last_newline_ends_a_file(spark):
    from tickflow.sources.files import read_tick_files

    folder = tempfile.mkdtemp(prefix="tickflow-feed-")
    texts = {"a": "", "b": "\n", "c": "x", "d": "x\n", "e": "x\n\n", "f": "\nx\r\n"}
    for name, text in texts.items():
        with open(f"{folder}/{name}.jsonl", "w", newline="") as f:
            f.write(text)
    got = sorted((r.file[0], r.line_no, r.value) for r in read_tick_files(spark, folder).collect())
    assert got == [("b", 1, ""), ("c", 1, "x"), ("d", 1, "x"), ("e", 1, "x"), ("e", 2, ""), ("f", 1, ""), ("f", 2, "x\r")]
