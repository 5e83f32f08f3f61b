"""Decoding lines of dropped JSON-lines tick files.

A line is first cleaned: one leading byte-order mark and all trailing white
space (a CRLF file's carriage return included) are removed. Lines empty after
that are blank and skipped; every other line is accepted or rejected with the
same rules and reasons as a topic message (see :mod:`tickflow.operators.decode`),
``#`` comment lines included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow import schema as S
from tickflow.operators.decode import parse_tick_text, rejection_reason, tick_columns

LINE_ID = ["file", "line_no"]
ACCEPTED_LINE_COLUMNS = LINE_ID + S.TICK_FIELDS
QUARANTINE_LINE_COLUMNS = LINE_ID + ["value", "reason"]


def clean_line(value) -> F.Column:
    """Drop one leading byte-order mark and the trailing white space."""
    text = F.when(value.startswith("\ufeff"), F.substring(value, 2, 2**31 - 1)).otherwise(value)
    return F.rtrim(text, F.lit(" \t\n\v\f\r"))


def classify_lines(lines: DataFrame, strict: bool = True) -> DataFrame:
    """Decode non-blank lines on the event clock; ``reason`` is null if accepted."""
    cleaned = lines.withColumn("_clean", clean_line(F.col("value"))).where(F.col("_clean") != "")
    parsed = parse_tick_text(cleaned, "_clean")
    return parsed.select(
        *LINE_ID,
        "value",
        *tick_columns(),
        rejection_reason(strict=strict, check_timestamp=True).alias("reason"),
    )


def accepted_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(*ACCEPTED_LINE_COLUMNS)


def quarantined_lines(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_LINE_COLUMNS)
