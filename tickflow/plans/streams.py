"""Checkpointed streaming jobs over the stored tick topic.

The stored topic is read as a file stream (Kafka-shaped records), so these
jobs run the same queries a live deployment runs on ``read_kafka``: decode,
stage, watermark, append each window once, and close the last windows with
end-of-input heartbeats when the stored input is exhausted.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.schema import MESSAGE_SCHEMA
from tickflow.session import run_folder, use_utc
from tickflow.sources.kafka import read_topic_table, subscribe
from tickflow.sources.tables import TICK_TOPIC, table, table_path
from tickflow.operators import windows as W
from tickflow.streaming import app
from tickflow.streaming.alerts import start_alerts
from tickflow.streaming.live import run_processing_clock_reports
from tickflow.streaming.runner import await_all, run_until_closed

EVENT_DELAY = "36 hours"


def topic_stream(spark: SparkSession, base: str, topic: str = TICK_TOPIC) -> DataFrame:
    """The stored ``tick_messages`` table of ``base`` as a stream of one topic.

    The table is a single file or a folder of part files; a missing one fails.
    """
    use_utc(spark)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(base, "tick_messages"))
    status = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(path)
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if status.isDirectory():
        stream = reader.parquet(path.toString())
    else:
        stream = reader.option("pathGlobFilter", path.getName()).parquet(base)
    return subscribe(stream, topic)


def stream_moving_average(spark: SparkSession, base: str) -> DataFrame:
    return app.analysis_run(spark, lambda: topic_stream(spark, base), "moving_average", "event", EVENT_DELAY)


def stream_top_profit(spark: SparkSession, base: str) -> DataFrame:
    return app.analysis_run(spark, lambda: topic_stream(spark, base), "top_profit", "event", EVENT_DELAY)


def stream_top_volume(spark: SparkSession, base: str) -> DataFrame:
    return app.analysis_run(spark, lambda: topic_stream(spark, base), "top_volume", "event", EVENT_DELAY)


APP_GROUP = "tick-analytics"


def stored_app_args(base: str) -> list[str]:
    """Launch arguments of the application over a stored topic folder."""
    return [base, TICK_TOPIC, APP_GROUP]


def stream_decode_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Decode the topic continuously into accepted and quarantined tables, exactly once.

    Both tables are the two ``outcome`` partitions of one file sink, so a
    micro-batch commits its accepted and rejected messages together. The
    ingest is restarted once on its checkpoint to show that a restart adds
    nothing twice.
    """
    use_utc(spark)
    run = run_folder(spark, "decode-stream")
    app.prepare_run(spark, run)
    for _ in range(2):
        app.start_ingest(topic_stream(spark, base), run, clock="event").awaitTermination()
    return app.read_quarantine(spark, run)


def staged_ingest_fanout(spark: SparkSession, base: str) -> DataFrame:
    """Stage the topic once; preview and the three analyses all read the staged table."""
    run = app.run_app_to_end(spark, lambda: topic_stream(spark, base))
    staged = app.read_staged(spark, run, streaming=False)
    return staged.select(*app.STAGED_COLUMNS)


def tick_analysis_app(spark: SparkSession, base: str) -> DataFrame:
    """The whole application over the stored topic: every report line it writes."""
    run = app.launch(spark, stored_app_args(base), lambda folder, topic, _group: topic_stream(spark, folder, topic))
    return app.read_reports(spark, run)


def export_by_day(messages: DataFrame, out: str) -> list[str]:
    """Write a topic as one folder for each day of arrival; return them in order."""
    by_day = messages.withColumn("day", F.date_format("timestamp", "yyyy-MM-dd"))
    by_day.write.partitionBy("day").parquet(out)
    days = by_day.sparkSession.read.parquet(out).select(F.col("day").cast("string")).distinct().collect()
    return [f"{out}/day={day}" for day in sorted(r["day"] for r in days)]


def resume_after_restart(spark: SparkSession, base: str, batches: int = 2) -> DataFrame:
    """The application's report lines when it is stopped in mid-input and started again.

    The topic arrives day by day, and a micro-batch reads about as many files as
    hold a day, all at once. The ingest is stopped once it has finished
    ``batches`` micro-batches, wherever it then is; the outputs report what is
    staged, and all continue from their checkpoints. Files of one day are read
    in any order, so windows stay open for a day.
    """
    use_utc(spark)
    run = run_folder(spark, "tick-app")
    app.prepare_run(spark, run)
    topic = f"{run}/topic"
    days = export_by_day(subscribe(table(spark, base, "tick_messages"), TICK_TOPIC), f"{run}/days")
    for day in days:
        read_topic_table(spark, day).write.mode("append").parquet(topic)
    files_a_day = math.ceil(len(spark.read.parquet(topic).inputFiles()) / len(days))

    def ingest(trigger: dict | None = None):
        messages = read_topic_table(spark, topic, streaming=True, max_files_per_trigger=files_a_day)
        return app.start_ingest(messages, run, trigger=trigger)

    def start():
        ingest().awaitTermination()
        return app.start_outputs(spark, run, delay="1 day")

    first = ingest({"processingTime": "0 seconds"})
    while first.isActive and (first.lastProgress is None or first.lastProgress.batchId < batches - 1):
        first.awaitTermination(1)
    first.stop()
    await_all(app.start_outputs(spark, run, delay="1 day"))
    run_until_closed(spark, start, f"{run}/heartbeats")
    return app.read_reports(spark, run)


def _live_report(spark: SparkSession, base: str, analysis: str) -> DataFrame:
    run = app.run_app_to_end(
        spark, lambda: topic_stream(spark, base), analyses=(analysis,), preview=False
    )
    return app.read_reports(spark, run, (analysis,)).drop("analysis")


def live_moving_average_report(spark: SparkSession, base: str) -> DataFrame:
    return _live_report(spark, base, "moving_average")


def live_top_profit_report(spark: SparkSession, base: str) -> DataFrame:
    return _live_report(spark, base, "top_profit")


def live_top_volume_report(spark: SparkSession, base: str) -> DataFrame:
    return _live_report(spark, base, "top_volume")


def live_batch_preview(spark: SparkSession, base: str) -> DataFrame:
    """The preview the live job prints: first ten ticks of every arrival minute."""
    run = app.run_app_to_end(spark, lambda: topic_stream(spark, base), analyses=(), echo=True)
    return app.read_preview(spark, run)


def price_jump_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Ticks whose close is more than 5 % off the symbol's close before, found live on the arrival clock."""
    run = run_folder(spark, "price-alerts")
    app.prepare_run(spark, run)

    def start():
        app.start_ingest(topic_stream(spark, base), run).awaitTermination()
        return [start_alerts(app.alert_rows(spark, run), run, app.ARRIVAL_DELAY)]

    run_until_closed(spark, start, f"{run}/heartbeats", heartbeat_runs=1)
    return app.read_alerts(spark, run)


# Short wall-clock windows so a run closes several of them within seconds.
DEMO_WINDOWS = {
    "moving_average": W.Windows("4 seconds", "2 seconds"),
    "top_profit": W.Windows("4 seconds", "2 seconds"),
    "top_volume": W.Windows("4 seconds", "4 seconds"),
}


def live_processing_clock_reports(spark: SparkSession, base: str) -> DataFrame:
    """The wall-clock live mode over the stored topic, on the job's own clock.

    Window lengths are scaled from minutes to seconds so that a short run
    closes and reports windows; the reports depend on when the run happens.
    """
    return run_processing_clock_reports(
        spark, lambda: topic_stream(spark, base), trigger="1 second", windows=DEMO_WINDOWS
    )
