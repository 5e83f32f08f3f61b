"""Jobs that read and validate the raw tick inputs.

Each job takes a SparkSession and the folder holding the tables
(``tick_messages``, ``tick_lines``, ``tick_archive``, ``offset_commits``)
and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import archive as A
from tickflow.operators import decode as D
from tickflow.operators import lines as L
from tickflow.operators.staging import staged_outcomes
from tickflow.session import run_folder, use_utc
from tickflow.sources.kafka import message_payloads as payloads
from tickflow.sources.kafka import subscribe
from tickflow.sources.tables import TICK_TOPIC, spread, table


# The same results as DuckDB SQL over the stored tables, checked by the tests.
TOPIC_SCAN_SQL = """
SELECT key, value, topic, "partition", "offset", "timestamp", timestampType
FROM tick_messages
WHERE topic = 'market.ticks'
"""

MESSAGE_PAYLOADS_SQL = """
SELECT decode(value) AS value FROM tick_messages WHERE topic = 'market.ticks'
"""

# Archive rows with their parsed time and first failing rule.
ARCHIVE_CLASSIFIED_SQL = r"""
WITH parsed AS (
  SELECT symbol, "timestamp", priceData IS NULL AS no_price,
         priceData."close" AS "close", priceData.high AS high, priceData."open" AS "open",
         priceData.low AS low, priceData.volume AS volume,
         CASE WHEN regexp_full_match("timestamp", '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
              THEN try_strptime(substr("timestamp", 1, 19), '%Y-%m-%d %H:%M:%S')
                   + to_microseconds(CAST(rpad(coalesce(nullif(substr("timestamp", 21), ''), '0'), 6, '0') AS BIGINT))
         END AS ts
  FROM tick_archive
)
SELECT *,
  CASE WHEN no_price THEN 'missing_price_data'
       WHEN "close" IS NULL OR "open" IS NULL OR volume IS NULL THEN 'missing_field'
       WHEN NOT (isfinite("close") AND isfinite("open") AND isfinite(volume)
                 AND coalesce(isfinite(high), true) AND coalesce(isfinite(low), true)) THEN 'bad_number'
       WHEN ts IS NULL THEN 'bad_timestamp'
  END AS reason
FROM parsed
"""

FLATTEN_ARCHIVE_TICKS_SQL = f"""
SELECT symbol, "timestamp", ts, "close", high, "open", low, volume
FROM ({ARCHIVE_CLASSIFIED_SQL}) WHERE reason IS NULL
"""

QUARANTINE_ARCHIVE_ROWS_SQL = f"""
SELECT symbol, "timestamp", "close", high, "open", low, volume, reason
FROM ({ARCHIVE_CLASSIFIED_SQL}) WHERE reason IS NOT NULL
"""


def topic_messages(spark: SparkSession, base: str, topic: str = TICK_TOPIC) -> DataFrame:
    use_utc(spark)
    return subscribe(table(spark, base, "tick_messages"), topic)


def classified_messages(
    spark: SparkSession, base: str, strict: bool = True, clock: str = "event", topic: str = TICK_TOPIC
) -> DataFrame:
    """Every message of the topic with its decoded fields and rejection reason.

    Parsing is the costly step, so a topic stored as a single file is
    spread over the cluster first (see :func:`tickflow.sources.tables.spread`).
    """
    messages = spread(topic_messages(spark, base, topic), "partition", "offset")
    return D.classify_messages(messages, strict=strict, clock=clock)


def topic_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every record of the tick topic, Kafka columns unchanged."""
    return topic_messages(spark, base)


def message_payloads(spark: SparkSession, base: str) -> DataFrame:
    """The tick topic's payloads as text."""
    return payloads(topic_messages(spark, base))


def decode_ticks_event_clock(spark: SparkSession, base: str) -> DataFrame:
    """Accepted ticks, windowed later on their own event time."""
    return D.accepted(classified_messages(spark, base, clock="event"))


def decode_ticks_arrival_clock(spark: SparkSession, base: str) -> DataFrame:
    """Accepted ticks with the broker time as clock; the timestamp field is optional."""
    return D.accepted(classified_messages(spark, base, clock="arrival"))


def decode_ticks_lenient(spark: SparkSession, base: str) -> DataFrame:
    """Event-clock decode that ignores unknown keys instead of rejecting them."""
    return D.accepted(classified_messages(spark, base, strict=False, clock="event"))


def decode_ticks_fail_fast(spark: SparkSession, base: str) -> DataFrame:
    """Event-clock decode that stops with an error on the first rejected message."""
    return D.fail_on_reject(classified_messages(spark, base, clock="event"))


def quarantine_messages(spark: SparkSession, base: str) -> DataFrame:
    """Rejected topic messages with the first reason that applies.

    Accepted ticks and rejected messages are written as two parts of one table.
    """
    staged = staged_outcomes(classified_messages(spark, base, clock="event"), run_folder(spark, "decoded-topic"))
    return D.quarantined(staged.where("outcome = 'quarantine'"))


def classified_lines(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return L.classify_lines(spread(table(spark, base, "tick_lines"), "file", "line_no"))


def decode_tick_lines(spark: SparkSession, base: str) -> DataFrame:
    """Accepted ticks of the dropped JSON-lines files."""
    return L.accepted_lines(classified_lines(spark, base))


def quarantine_tick_lines(spark: SparkSession, base: str) -> DataFrame:
    """Rejected non-blank lines of the dropped files, with a reason."""
    return L.quarantined_lines(classified_lines(spark, base))


def classified_archive(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return A.classify_archive(table(spark, base, "tick_archive"))


def flatten_archive_ticks(spark: SparkSession, base: str) -> DataFrame:
    """Valid archived ticks in the flat tick shape."""
    return A.valid_archive_ticks(classified_archive(spark, base))


def quarantine_archive_rows(spark: SparkSession, base: str) -> DataFrame:
    """Invalid archived ticks with a reason."""
    return A.quarantined_archive_rows(classified_archive(spark, base))
