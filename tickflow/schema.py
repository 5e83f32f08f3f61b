"""Fixed schemas of the tick data model.

A tick message is one JSON object ``{"symbol", "timestamp", "priceData"}``
whose ``priceData`` holds an open/high/low/close/volume bar. Every analysis
works on the *flat tick* shape: one row per tick with the bar's fields as
top-level double columns and ``ts`` as the window clock.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Allowed keys of a tick message, at the top level and inside priceData.
TOP_KEYS = ("symbol", "timestamp", "priceData")
PRICE_KEYS = ("close", "high", "open", "low", "volume")

# Nested tick schema as stored in an archive of parsed ticks.
PRICE_DATA_TYPE = T.StructType([T.StructField(k, T.DoubleType()) for k in PRICE_KEYS])
TICK_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("priceData", PRICE_DATA_TYPE),
    ]
)

# Kafka source record shape.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)
MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]

# Lines of dropped JSON-lines files.
LINE_SCHEMA = T.StructType(
    [
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
    ]
)

# The decoded fields every flat tick carries, in output order.
TICK_FIELDS = ["symbol", "timestamp", "ts", "close", "high", "open", "low", "volume"]
MESSAGE_ID = ["topic", "partition", "offset"]

# Rejection reasons, in the order they are tested: a message gets the first.
NULL_MESSAGE = "null_message"
MALFORMED_JSON = "malformed_json"
UNKNOWN_KEY = "unknown_key"
MISSING_PRICE_DATA = "missing_price_data"
MISSING_FIELD = "missing_field"
BAD_NUMBER = "bad_number"
BAD_TIMESTAMP = "bad_timestamp"
REASONS = (
    NULL_MESSAGE,
    MALFORMED_JSON,
    UNKNOWN_KEY,
    MISSING_PRICE_DATA,
    MISSING_FIELD,
    BAD_NUMBER,
    BAD_TIMESTAMP,
)
