"""The analyses over a feed of dropped tick files, read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickflow.operators import windows as W
from tickflow.plans.late import moving_average_of, top_profit_of, top_volume_of
from tickflow.session import run_folder, use_utc
from tickflow.sources.files import read_tick_files, write_tick_files
from tickflow.sources.tables import table
from tickflow.streaming.file_feed import file_feed_results, file_feed_sums

# The file comes last: it is read from the folder's name.
LINES_SCHEMA = "line_no long, value string, file string"


def export_files(lines: DataFrame, folder: str) -> None:
    """Write the lines of each dropped file to a file of its own.

    The file's name is kept once, in its folder's name, not beside every line.
    Lines hardly repeat, so no dictionary of them is built.
    """
    by_file = lines.select("line_no", "value", "file").repartition("file")
    by_file.write.partitionBy("file").option("parquet.enable.dictionary", "false").parquet(folder)


def feed_sums(spark: SparkSession, run: str, windows: W.Windows) -> DataFrame:
    """Window sums over the files exported to ``run``, those read before excepted."""

    def read_lines() -> DataFrame:
        return spark.readStream.schema(LINES_SCHEMA).option("maxFileAge", "36500d").parquet(f"{run}/files")

    return file_feed_sums(spark, read_lines, run, windows)


def stored_feed_sums(spark: SparkSession, base: str, windows: W.Windows) -> DataFrame:
    use_utc(spark)
    run = run_folder(spark, "file-feed")
    export_files(table(spark, base, "tick_lines").select("file", "line_no", "value"), f"{run}/files")
    return feed_sums(spark, run, windows)


def file_stream_moving_average(spark: SparkSession, base: str) -> DataFrame:
    return moving_average_of(stored_feed_sums(spark, base, W.SLIDING))


def file_stream_top_profit(spark: SparkSession, base: str) -> DataFrame:
    return top_profit_of(stored_feed_sums(spark, base, W.SLIDING))


def file_stream_top_volume(spark: SparkSession, base: str) -> DataFrame:
    return top_volume_of(stored_feed_sums(spark, base, W.TUMBLING))


def folder_results(spark: SparkSession, folder: str, run: str) -> DataFrame:
    """All three analyses of the JSON-lines files in ``folder``, those read before by ``run`` excepted."""

    def read_lines() -> DataFrame:
        return read_tick_files(spark, folder, streaming=True, max_files_per_trigger=None)

    return file_feed_results(spark, read_lines, run)


def file_feed_live(spark: SparkSession, base: str) -> DataFrame:
    """Every analysis result of the feed, read live from its JSON-lines files."""
    use_utc(spark)
    run = run_folder(spark, "file-feed")
    write_tick_files(table(spark, base, "tick_lines"), f"{run}/feed")
    return folder_results(spark, f"{run}/feed", run)
