"""Decoding JSON tick messages into flat ticks, with validation.

A message is accepted when it binds to the fixed tick schema:

* one JSON object, double-quoted strings only, no bare ``NaN``/``Infinity``;
  surrounding white space and any text after the closing brace are ignored;
* in strict mode only the keys ``symbol``, ``timestamp``, ``priceData`` at
  the top and ``close``, ``high``, ``open``, ``low``, ``volume`` inside
  ``priceData`` (case-sensitive); a repeated key keeps its last value;
* ``priceData`` is an object; ``close``, ``open`` and ``volume`` are present,
  non-null, finite numbers or strings holding one; ``high`` and ``low`` are
  absent, null or such a number;
* with the event clock, ``timestamp`` is ``yyyy-MM-dd HH:mm:ss[.f{1,6}]``.

Every other message gets exactly one rejection reason, the first that
applies in the order of :data:`tickflow.schema.REASONS`.

The whole check is one projection of built-in expressions (``from_json``,
``json_object_keys``, ``try_cast``), so it runs inside whole-stage codegen
and works unchanged on tables and on streams.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow import schema as S
from tickflow.functions.numbers import is_finite, to_double
from tickflow.functions.times import parse_tick_time

_CORRUPT = "_corrupt"
_TOP_TEXT = T.StructType(
    [T.StructField(k, T.StringType()) for k in S.TOP_KEYS]
    + [T.StructField(_CORRUPT, T.StringType())]
)
# A priceData that is no object, such as text holding one, reads as null here.
# As a map it has all keys, unknown and repeated ones too, in their order.
_PRICE_OBJECT = T.StructType([T.StructField("priceData", T.MapType(T.StringType(), T.StringType()))])
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}
_JSON_WS = " \t\n\r"

CLOCKS = ("event", "arrival")


def _only_keys(keys: Column, allowed: tuple[str, ...]) -> Column:
    return F.forall(keys, lambda k: k.isin(*allowed))


def _bad_price(text: Column, value: Column) -> Column:
    return text.isNotNull() & (value.isNull() | ~is_finite(value))


def _last_value(keys_from_last: Column, values: Column, key: str) -> Column:
    """The value of ``key``, the last one if it is repeated; null without one."""
    return F.get(values, (F.size(values) - F.array_position(keys_from_last, key)).cast("int"))


def _once(df: DataFrame, fields: list[Column]) -> DataFrame:
    """Add ``fields`` as columns computed once per row.

    The fields pass through a one-element ``inline`` generator. A filter on
    anything derived from them cannot be pushed below a generator, so the
    optimizer never copies the (costly) JSON parsing into each predicate.
    """
    return df.select("*", F.inline(F.array(F.struct(*fields))))


def parse_tick_text(df: DataFrame, text_col: str = "value") -> DataFrame:
    """Add ``_tick``: the message's JSON fields as text, its key lists and event time.

    Leaves are read as strings so no type mismatch can hide a field: numbers
    keep their value, objects become compact JSON text.
    """
    text = F.col(text_col)
    first = _once(
        df,
        [
            F.btrim(text, F.lit(_JSON_WS)).alias("_trimmed"),
            F.json_object_keys(text).alias("_keys"),
            F.from_json(text, _TOP_TEXT, _JSON_OPTIONS).alias("_top"),
            F.from_json(text, _PRICE_OBJECT, _JSON_OPTIONS)["priceData"].alias("_map"),
        ],
    )
    from_last, values = F.reverse(F.map_keys("_map")), F.map_values("_map")
    texts = [_last_value(from_last, values, k).alias(k) for k in S.PRICE_KEYS]
    second = _once(
        first,
        [
            # A repeated priceData counts as its last value, which may be no object.
            F.when(F.ltrim("_top.priceData").startswith("{"), F.map_keys("_map")).alias("_price_keys"),
            F.when(F.col("_map").isNotNull(), F.struct(*texts)).alias("_price"),
            parse_tick_time(F.col("_top.timestamp")).alias("_event_ts"),
        ],
    )
    # Each number is parsed once, for its check and for the tick.
    third = _once(second, [F.struct(*[to_double(F.col("_price")[k]).alias(k) for k in S.PRICE_KEYS]).alias("_number")])
    tick = F.struct(
        text.alias("text"),
        F.col("_trimmed").alias("trimmed"),
        F.col("_keys").alias("keys"),
        F.col("_top").alias("top"),
        F.col("_price_keys").alias("price_keys"),
        F.col("_price").alias("price"),
        F.col("_number").alias("number"),
        F.col("_event_ts").alias("event_ts"),
    )
    return third.withColumn("_tick", tick).drop(
        "_trimmed", "_keys", "_top", "_map", "_price_keys", "_price", "_number", "_event_ts"
    )


def rejection_reason(strict: bool = True, check_timestamp: bool = True) -> Column:
    """The first failing rule for a row prepared by :func:`parse_tick_text`."""
    t = F.col("_tick")
    top, price = t["top"], t["price"]
    keys, price_keys = t["keys"], t["price_keys"]

    null_message = t["text"].isNull() | t["trimmed"].isin("", "null")
    malformed = keys.isNull() | top[_CORRUPT].isNotNull()
    unknown = ~_only_keys(keys, S.TOP_KEYS) | (
        price_keys.isNotNull() & ~_only_keys(price_keys, S.PRICE_KEYS)
    )
    missing_price = price_keys.isNull()
    missing_field = price["close"].isNull() | price["open"].isNull() | price["volume"].isNull()
    bad_number = reduce(or_, [_bad_price(price[k], t["number"][k]) for k in S.PRICE_KEYS])
    reason = F.when(null_message, F.lit(S.NULL_MESSAGE)).when(malformed, F.lit(S.MALFORMED_JSON))
    if strict:
        reason = reason.when(unknown, F.lit(S.UNKNOWN_KEY))
    reason = (
        reason.when(missing_price, F.lit(S.MISSING_PRICE_DATA))
        .when(missing_field, F.lit(S.MISSING_FIELD))
        .when(bad_number, F.lit(S.BAD_NUMBER))
    )
    if check_timestamp:
        reason = reason.when(t["event_ts"].isNull(), F.lit(S.BAD_TIMESTAMP))
    return reason


def tick_columns(clock_col: Column | None = None) -> list[Column]:
    """The flat tick fields of a row prepared by :func:`parse_tick_text`.

    ``ts`` is the parsed event time, or ``clock_col`` (the arrival clock)
    when given.
    """
    top, number = F.col("_tick.top"), F.col("_tick.number")
    ts = F.col("_tick.event_ts") if clock_col is None else clock_col
    return [
        top["symbol"].alias("symbol"),
        top["timestamp"].alias("timestamp"),
        ts.alias("ts"),
        number["close"].alias("close"),
        number["high"].alias("high"),
        number["open"].alias("open"),
        number["low"].alias("low"),
        number["volume"].alias("volume"),
    ]


def classify_messages(
    messages: DataFrame,
    strict: bool = True,
    clock: str = "event",
    text_col: str = "value",
) -> DataFrame:
    """Decode Kafka-shaped messages; keep identity, decoded fields and ``reason``.

    ``reason`` is null for accepted messages. With ``clock="arrival"`` the
    timestamp field is not checked and ``ts`` is the broker timestamp.
    The original payload stays available as ``value`` (text), and the
    parsed event time as ``event_ts`` (null when absent or unparseable).
    """
    if clock not in CLOCKS:
        raise ValueError(f"clock must be one of {CLOCKS}, got {clock!r}")
    text = messages.withColumn(text_col, F.col(text_col).cast("string"))
    parsed = parse_tick_text(text, text_col)
    arrival = F.col("timestamp")
    return parsed.select(
        *[F.col(c) for c in S.MESSAGE_ID],
        arrival.alias("arrival"),
        F.col(text_col).alias("value"),
        *tick_columns(arrival if clock == "arrival" else None),
        F.col("_tick.event_ts").alias("event_ts"),
        rejection_reason(strict=strict, check_timestamp=clock == "event").alias("reason"),
    )


ACCEPTED_COLUMNS = S.MESSAGE_ID + ["arrival"] + S.TICK_FIELDS
QUARANTINE_COLUMNS = S.MESSAGE_ID + ["arrival", "value", "reason"]


def accepted(classified: DataFrame) -> DataFrame:
    """The accepted flat ticks of :func:`classify_messages`."""
    return classified.where(F.col("reason").isNull()).select(*ACCEPTED_COLUMNS)


def quarantined(classified: DataFrame) -> DataFrame:
    """The rejected messages of :func:`classify_messages`, one reason each."""
    return classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def fail_on_reject(classified: DataFrame) -> DataFrame:
    """Accepted ticks, but raise an error as soon as any message is rejected.

    This is the strict binding mode: one bad record stops the job. The error is raised inside the tasks, so nothing is
    returned (or written) for a topic with a bad message.
    """
    message = F.concat(
        F.lit("tick message rejected ("),
        F.col("reason"),
        F.lit(") at "),
        F.col("topic"),
        F.lit("/"),
        F.col("partition").cast("string"),
        F.lit("@"),
        F.col("offset").cast("string"),
    )
    checked = classified.where(
        F.when(F.col("reason").isNotNull(), F.raise_error(message)).isNull()
    )
    return checked.select(*ACCEPTED_COLUMNS)


def decode_ticks(
    messages: DataFrame,
    on_error: str = "quarantine",
    strict: bool = True,
    clock: str = "event",
) -> DataFrame:
    """Decode messages into flat ticks.

    ``on_error="fail"`` raises on the first rejected message;
    ``"quarantine"`` (and ``"drop"``) return only the accepted ticks, leaving
    the rejects to :func:`quarantined` over the same classification.
    """
    classified = classify_messages(messages, strict=strict, clock=clock)
    if on_error == "fail":
        return fail_on_reject(classified)
    if on_error in ("quarantine", "drop"):
        return accepted(classified)
    raise ValueError(f"on_error must be 'fail', 'quarantine' or 'drop', got {on_error!r}")
