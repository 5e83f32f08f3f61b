"""Backfills: run the three analyses over stored ticks and write each result.

The validated ticks are written once to a staging table and every analysis
reads that table, so the source is parsed once and a lost executor only
costs the stage it was running. Outputs go to a fresh run folder under the
cluster's shared ``spark.checkpoint.dir``:

``<run>/decoded`` (accepted and quarantined rows), ``<run>/moving_average``,
``<run>/top_profit`` and ``<run>/top_volume``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import archive as A
from tickflow.operators import lines as L
from tickflow.operators import windows as W
from tickflow.plans.decoding import FLATTEN_ARCHIVE_TICKS_SQL
from tickflow.session import run_folder, use_utc
from tickflow.sources.files import read_tick_files
from tickflow.sources.tables import table
from tickflow.operators.staging import accepted_rows, staged_outcomes

ANALYSES = ("moving_average", "top_profit", "top_volume")

# The same results as DuckDB SQL over the stored tables, checked by the tests.
ARCHIVE_BACKFILL_ANALYSES_SQL = f"""
WITH ticks AS ({FLATTEN_ARCHIVE_TICKS_SQL}),
sliding AS (
  SELECT time_bucket(INTERVAL 5 MINUTE, ts) - i * INTERVAL 5 MINUTE AS window_start, ticks.*
  FROM ticks, range(2) r(i)
),
per_symbol AS (
  SELECT window_start, symbol, sum("close") AS sum_close, sum("open") AS sum_open
  FROM sliding GROUP BY window_start, symbol
),
volume AS (
  SELECT time_bucket(INTERVAL 10 MINUTE, ts) AS window_start, symbol,
         round(sum(abs(volume)), 6) AS value
  FROM ticks GROUP BY 1, 2
)
SELECT 'moving_average' AS analysis, window_start, window_start + INTERVAL 10 MINUTE AS window_end,
       symbol, sum_close / 10 AS value
FROM per_symbol
UNION ALL
SELECT 'top_profit', window_start, window_start + INTERVAL 10 MINUTE, symbol, value FROM (
  SELECT window_start, symbol, round(sum_close - sum_open, 6) + 0.0 AS value FROM per_symbol
  QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY value DESC, symbol NULLS FIRST) = 1)
UNION ALL
SELECT 'top_volume', window_start, window_start + INTERVAL 10 MINUTE, symbol, value FROM volume
QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY value DESC, symbol NULLS FIRST) = 1
"""
RESULT_COLUMNS = ["analysis", "window_start", "window_end", "symbol", "value"]


def analysis_results(ticks: DataFrame) -> dict[str, DataFrame]:
    """The three analyses as ``(window_start, window_end, symbol, value)`` rows."""
    return {
        "moving_average": W.moving_average(ticks).withColumnRenamed("avg_close", "value"),
        "top_profit": W.top_profit(ticks).withColumnRenamed("profit", "value"),
        "top_volume": W.top_volume(ticks).withColumnRenamed("volume", "value"),
    }


def write_analyses(spark: SparkSession, classified: DataFrame, out: str) -> DataFrame:
    """Stage validated rows, write each analysis of the accepted ones, return all results."""
    ticks = accepted_rows(staged_outcomes(classified, out))
    for name, result in analysis_results(ticks).items():
        result.write.mode("error").parquet(f"{out}/{name}")
    return read_results(spark, out)


def read_results(spark: SparkSession, out: str) -> DataFrame:
    parts = [
        spark.read.parquet(f"{out}/{name}").select(
            F.lit(name).alias("analysis"), "window_start", "window_end", "symbol", "value"
        )
        for name in ANALYSES
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def archive_backfill_analyses(spark: SparkSession, base: str) -> DataFrame:
    """The three analyses over the archive of parsed ticks."""
    use_utc(spark)
    classified = A.classify_archive(table(spark, base, "tick_archive"))
    out = run_folder(spark, "archive-backfill")
    return write_analyses(spark, classified, out)


def file_replay_analyses(spark: SparkSession, base: str) -> DataFrame:
    """The three analyses over the dropped JSON-lines files, on event time."""
    use_utc(spark)
    classified = L.classify_lines(table(spark, base, "tick_lines"))
    out = run_folder(spark, "file-replay")
    return write_analyses(spark, classified, out)


def replay_tick_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The same replay, reading the files themselves from ``folder``."""
    use_utc(spark)
    classified = L.classify_lines(read_tick_files(spark, folder))
    out = run_folder(spark, "file-replay")
    return write_analyses(spark, classified, out)
