"""Values that look like valid ones must not pass, and nothing may be lost without a word."""

import json

import pytest

from tickflow.operators import decode
from tickflow.plans import streams
from tickflow.sources.kafka import kafka_options, read_kafka

BAR = {"close": 1.5, "high": 2, "open": "1.25", "low": 1, "volume": -3}


def reason(spark, message):
    frame = spark.createDataFrame([(json.dumps(message),)], "value string")
    return decode.parse_tick_text(frame).select(decode.rejection_reason()).first()[0]


@pytest.mark.parametrize(
    ("change", "expected"),
    [
        ({}, None),
        ({"priceData": json.dumps(BAR)}, "missing_price_data"),
        ({"priceData": 5}, "missing_price_data"),
        ({"timestamp": "2025-03-03 10:00:00\n"}, "bad_timestamp"),
        ({"timestamp": "2025-02-30 10:00:00"}, "bad_timestamp"),
        ({"timestamp": "2025-03-03 24:00:00"}, "bad_timestamp"),
        ({"priceData": BAR | {"close": "1.5d"}}, "bad_number"),
        ({"priceData": BAR | {"close": "0x1p3"}}, "bad_number"),
        ({"priceData": BAR | {"close": "1.5e2"}}, None),
    ],
)
def test_lookalikes_are_rejected(spark, change, expected):
    assert reason(spark, {"symbol": "A-USD", "timestamp": "2025-03-03 10:00:00.5", "priceData": BAR} | change) == expected


def test_topic_folder_is_streamed(spark, small, tmp_path):
    stored = spark.read.parquet(f"{small}/tick_messages.parquet")
    stored.repartition(3).write.parquet(str(tmp_path / "tick_messages.parquet"))
    rejected = lambda base: sorted(map(str, streams.stream_decode_quarantine(spark, base).select("partition", "offset").collect()))
    assert rejected(str(tmp_path)) == rejected(small) != []


def test_kafka_loses_nothing_silently(spark):
    assert kafka_options("s", "t", "g")["failOnDataLoss"] == "true"
    assert kafka_options("s", "t", "g", fail_on_data_loss=False)["failOnDataLoss"] == "false"
    with pytest.raises(ValueError, match="latest"):
        read_kafka(spark, "s", "t", "g", streaming=False)
