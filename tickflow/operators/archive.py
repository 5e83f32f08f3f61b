"""Validating archived ticks that are already parsed into the nested schema.

An archive row is valid when ``priceData`` is present, ``close``, ``open`` and
``volume`` are non-null, all five prices are finite where present, and
``timestamp`` is a valid ``yyyy-MM-dd HH:mm:ss[.f{1,6}]`` UTC time. Invalid
rows are kept aside with a reason rather than silently skewing sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickflow import schema as S
from tickflow.functions.numbers import is_finite
from tickflow.functions.times import parse_tick_time

ARCHIVE_TICK_COLUMNS = S.TICK_FIELDS
QUARANTINE_ARCHIVE_COLUMNS = ["symbol", "timestamp", *S.PRICE_KEYS, "reason"]


def classify_archive(archive: DataFrame) -> DataFrame:
    """Flatten archived ticks, adding ``ts`` and ``reason`` (null when valid)."""
    price = F.col("priceData")
    flat = archive.select(
        F.col("symbol"),
        F.col("timestamp"),
        parse_tick_time(F.col("timestamp")).alias("ts"),
        *[price[k].alias(k) for k in S.PRICE_KEYS],
        price.isNull().alias("_no_price"),
    )
    not_finite = F.lit(False)
    for k in S.PRICE_KEYS:
        not_finite = not_finite | (F.col(k).isNotNull() & ~is_finite(F.col(k)))
    reason = (
        F.when(F.col("_no_price"), F.lit(S.MISSING_PRICE_DATA))
        .when(
            F.col("close").isNull() | F.col("open").isNull() | F.col("volume").isNull(),
            F.lit(S.MISSING_FIELD),
        )
        .when(not_finite, F.lit(S.BAD_NUMBER))
        .when(F.col("ts").isNull(), F.lit(S.BAD_TIMESTAMP))
    )
    return flat.withColumn("reason", reason).drop("_no_price")


def valid_archive_ticks(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNull()).select(*ARCHIVE_TICK_COLUMNS)


def quarantined_archive_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_ARCHIVE_COLUMNS)
