"""Jobs over all tick sources together, and the health of the live feed."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tickflow.operators.staging import accepted_rows, staged_outcomes
from tickflow.plans.decoding import classified_archive, classified_lines, classified_messages, topic_messages
from tickflow.session import run_folder

TICK = ["symbol", "ts", "close", "high", "open", "low", "volume"]


def distinct_ticks(ticks: DataFrame) -> DataFrame:
    """One row per tick with the number of its ``copies``; -0 is written as 0."""
    prices = [(F.col(c) + F.lit(0.0)).alias(c) for c in TICK[2:]]
    return ticks.select("symbol", "ts", *prices).groupBy(*TICK).agg(F.count(F.lit(1)).alias("copies"))


def tick_history(spark: SparkSession, base: str) -> DataFrame:
    """Every tick of archive, topic and dropped files once.

    The history is written by UTC day; each source's rejected rows are kept
    beside it with their reason.
    """
    out = run_folder(spark, "tick-history")
    sources = {"archive": classified_archive, "topic": classified_messages, "files": classified_lines}
    ticks = None
    for name, classified in sources.items():
        part = accepted_rows(staged_outcomes(classified(spark, base), f"{out}/{name}")).select(*TICK)
        ticks = part if ticks is None else ticks.unionByName(part)
    history = distinct_ticks(ticks).withColumn("day", F.to_date("ts"))
    history.write.partitionBy("day").parquet(f"{out}/history")
    return spark.read.schema(history.schema).parquet(f"{out}/history").drop("day")


def bars(ticks: DataFrame) -> DataFrame:
    """Open, high, low, close and volume per symbol and UTC day.

    Of ticks that share the day's first or last time, the smallest price counts.
    """
    first = F.min(F.struct("ts", "open"))["open"]
    last = F.min(F.struct(-F.unix_micros("ts"), "close"))["close"]
    return ticks.groupBy("symbol", F.to_date("ts").alias("day")).agg(
        first.alias("open"),
        F.max(F.greatest("open", "high", "close")).alias("high"),
        F.min(F.least("open", "low", "close")).alias("low"),
        last.alias("close"),
        F.sum(F.abs("volume")).alias("volume"),
        F.count(F.lit(1)).alias("n_ticks"),
    )


def daily_bars(spark: SparkSession, base: str) -> DataFrame:
    """Daily price bars over the whole history, each tick counted once."""
    return bars(tick_history(spark, base))


def plain_name(symbol: str) -> str:
    """The name that a symbol spells: wide letters, case, blanks, invisible characters and kinds of dashes aside."""
    kept = (c for c in unicodedata.normalize("NFKC", symbol).upper() if not c.isspace() and unicodedata.category(c) != "Cf")
    return "".join("-" if unicodedata.category(c) == "Pd" else c for c in kept)


@F.pandas_udf(StringType())
def _plain_names(symbols: pd.Series) -> pd.Series:
    return symbols.map(plain_name)


def spellings(ticks: DataFrame) -> DataFrame:
    """The symbols whose name is spelled in several ways, each with the name's most frequent spelling.

    Ticks are counted per symbol first, so names are only formed, and
    spellings only compared, once for each symbol.
    """
    symbols = ticks.where("symbol IS NOT NULL").groupBy("symbol").agg(
        F.count(F.lit(1)).alias("ticks"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    alike = Window.partitionBy("name")
    main = F.min(F.struct(-F.col("ticks"), F.col("symbol").alias("main"))).over(alike)["main"]
    named = symbols.withColumn("name", _plain_names("symbol")).withColumn("main_symbol", main).withColumn("ways", F.count(F.lit(1)).over(alike))
    return named.where("ways > 1").select("symbol", "main_symbol", "ticks", "first_ts", "last_ts")


def symbol_spellings(spark: SparkSession, base: str) -> DataFrame:
    """Spellings that split the totals of one symbol, over the whole history."""
    return spellings(tick_history(spark, base))


def health(classified: DataFrame, messages: DataFrame) -> DataFrame:
    """Messages, rejects, retries and the longest delay per partition and hour.

    A retry repeats key and value of a message at a smaller offset of its
    partition. Payloads are compared by SHA-256, and counted per hour before
    their first offset is looked for, so a payload that is sent over and over
    fills no task.
    """
    hour = lambda ts: F.date_trunc("hour", ts).alias("hour")
    delay = F.when(F.col("reason").isNull(), (F.unix_micros("arrival") - F.unix_micros("ts")) / 1e6)
    traffic = classified.groupBy("partition", hour("arrival")).agg(
        F.count(F.lit(1)).alias("messages"), F.count("reason").alias("rejected"), F.max(delay).alias("max_delay_s")
    )
    sent = messages.where("value IS NOT NULL").select(
        "partition", "offset", hour("timestamp"), F.sha2("key", 256).alias("k"), F.sha2("value", 256).alias("v")
    )
    payload = ["partition", "k", "v"]
    hourly = sent.groupBy(*payload, "hour").agg(F.count(F.lit(1)).alias("n"), F.min("offset").alias("first"))
    spans = hourly.groupBy(*payload).agg(F.sum("n").alias("n"), F.min(F.struct("first", "hour")).alias("at"), F.collect_list(F.struct("hour", "n")).alias("hours"))
    again = spans.where("n > 1").select("partition", "at", F.inline("hours"))
    again = again.select("partition", "hour", (F.col("n") - (F.col("hour") == F.col("at.hour")).cast("int")).alias("n"))
    retries = again.groupBy("partition", "hour").agg(F.sum("n").alias("retries"))
    return traffic.join(retries, ["partition", "hour"], "left").select(
        "partition", "hour", "messages", "rejected", F.coalesce("retries", F.lit(0)).cast("bigint").alias("retries"), "max_delay_s"
    )


def feed_health(spark: SparkSession, base: str) -> DataFrame:
    """When and where the tick topic's feed broke, by partition and hour."""
    return health(classified_messages(spark, base), topic_messages(spark, base))
