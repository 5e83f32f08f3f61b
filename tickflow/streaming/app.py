"""The tick analysis application as Structured Streaming queries.

Layout of one application run under its folder ``<run>``::

    <run>/ingest/           staged decode of the topic (file sink), partitioned by
                            outcome=accepted / outcome=quarantine / outcome=heartbeat
    <run>/preview/          candidates for the first ten ticks of every arrival minute,
                            one folder per batch
    <run>/reports/<name>/   report rows of each analysis, one folder per batch
    <run>/report_text/<name>/  the same lines as plain text
    <run>/commits/          the group's positions after every batch that was staged
    <run>/alerts/           ticks whose price jumped, one folder per batch
    <run>/heartbeats/       end-of-input heartbeats (see tickflow.streaming.jobs)
    <run>/clock/            a mark for every batch of a live run
    <run>/checkpoints/<q>/  one checkpoint per query

The topic is read once, by the ingest query. Every output reads the staged
ingest table as a stream with its own checkpoint, so the outputs share one
decode and one arrival stamp, and each can be restarted on its own.

A live run also stages its clock, as heartbeats that say up to when the topic
has been read (see :mod:`tickflow.streaming.clock`). Windows close by that clock
alone, so a backlog read after downtime is reported in full, in however many
batches it is read.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickflow import schema as S
from tickflow.operators import offsets as O
from tickflow.operators.decode import classify_messages
from tickflow.operators.reports import batch_preview, first_of_batch
from tickflow.session import run_folder, shared_root, use_utc
from tickflow.sources.kafka import arrival_stamped, read_kafka
from tickflow.streaming.alerts import ALERT_SCHEMA, start_alerts
from tickflow.streaming.clock import keep_clock
from tickflow.streaming.jobs import (
    ANALYSES,
    analysis_stream,
    read_heartbeats,
    report_stream,
    with_heartbeats,
)
from tickflow.streaming.runner import run_until_closed, run_until_stopped, start_batches, start_file_sink

STAGED_COLUMNS = S.MESSAGE_ID + [
    "arrival",
    "symbol",
    "timestamp",
    "event_ts",
    "close",
    "high",
    "open",
    "low",
    "volume",
]
INGEST_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("arrival", T.TimestampType()),
        T.StructField("value", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("volume", T.DoubleType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("reason", T.StringType()),
        T.StructField("outcome", T.StringType()),
    ]
)
ARRIVAL_DELAY = "1 minute"


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder on whatever file system ``path`` names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(hpath)


def classified_for_staging(messages: DataFrame, clock: str) -> DataFrame:
    """Decoded messages with an ``outcome`` partition; payload text kept for rejects only."""
    classified = classify_messages(messages, strict=True, clock=clock)
    outcome = F.when(F.col("reason").isNull(), F.lit("accepted")).otherwise(F.lit("quarantine"))
    return classified.select(
        *[c for c in classified.columns if c != "value"],
        F.when(F.col("reason").isNotNull(), F.col("value")).alias("value"),
        outcome.alias("outcome"),
    ).select(*[f.name for f in INGEST_SCHEMA.fields])


def start_ingest(
    messages: DataFrame,
    run: str,
    clock: str = "arrival",
    trigger: dict | None = None,
    beats: DataFrame | None = None,
):
    """The one query that reads the topic: decode and stage, exactly once.

    ``beats`` is a stream of heartbeats to stage along with the messages.
    A heartbeat says that everything before it is staged, in this batch or earlier ones.
    """
    staged = classified_for_staging(messages, clock)
    if beats is not None:
        times = beats.select(
            F.col("ts").alias("arrival"), F.col("ts").alias("event_ts"), F.lit("heartbeat").alias("outcome")
        )
        staged = staged.unionByName(times, allowMissingColumns=True)
    writer = (
        staged.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("outcome")
        .option("path", f"{run}/ingest")
        .option("checkpointLocation", f"{run}/checkpoints/ingest")
        .trigger(**(trigger or {"availableNow": True}))
    )
    return writer.start()


def read_staged(spark: SparkSession, run: str, streaming: bool = True, beats: bool = False) -> DataFrame:
    """Accepted ticks of the staged ingest table, with the staged heartbeats if asked for."""
    if streaming:
        df = spark.readStream.schema(INGEST_SCHEMA).parquet(f"{run}/ingest")
    else:
        df = spark.read.schema(INGEST_SCHEMA).parquet(f"{run}/ingest")
    return df.where(F.col("outcome").isin("accepted", *(["heartbeat"] if beats else [])))


def read_quarantine(spark: SparkSession, run: str) -> DataFrame:
    df = spark.read.schema(INGEST_SCHEMA).parquet(f"{run}/ingest")
    return df.where(F.col("outcome") == "quarantine").select(*S.MESSAGE_ID, "arrival", "value", "reason")


def staged_ticks(staged: DataFrame, clock: str) -> DataFrame:
    """Flat ticks of the staged table on the chosen clock."""
    ts = F.col("arrival") if clock == "arrival" else F.col("event_ts")
    return staged.select(
        "symbol", "timestamp", ts.alias("ts"), "close", "high", "open", "low", "volume"
    )


def print_preview(preview: DataFrame) -> None:
    """Console preview of a batch, one block per arrival minute, fetched part by part.

    A minute that is read in two batches gets a block from each.
    """
    for row in preview.orderBy("batch_time", "rank").toLocalIterator():
        if row["rank"] == 1:
            print("-------------------------------------------")
            print(f"Time: {row['batch_time']}")
            print("-------------------------------------------")
        print(row["line"])
    sys.stdout.flush()


def preview_handler(run: str, echo: bool = False) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        path = f"{run}/preview/batch-{batch_id:09d}"
        batch_preview(batch).write.mode("overwrite").parquet(path)
        if echo:
            print_preview(batch.sparkSession.read.parquet(path))

    return handle


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)


def report_handler(run: str, name: str) -> Callable[[DataFrame, int], None]:
    """Write a report batch as a table and as plain text lines.

    Both writes go to folders named by the batch id and overwrite them, so
    a batch replayed after a failure replaces its own output.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.write.mode("overwrite").parquet(f"{run}/reports/{name}/batch-{batch_id:09d}")
            batch.select("line").write.mode("overwrite").text(
                f"{run}/report_text/{name}/batch-{batch_id:09d}"
            )
        finally:
            batch.unpersist()

    return handle


COMMIT_SCHEMA = "group_id string, topic string, partition int, offset long, metadata string, commit_ts timestamp"


def start_commits(spark: SparkSession, run: str, group_id: str, trigger: dict | None = None):
    """Log the group's positions after every staged batch, rejected messages included.

    What is staged outlives a stop and is reported from there, so it counts as read.
    """

    def commit(batch: DataFrame, batch_id: int) -> None:
        O.next_commits(batch, group_id).write.mode("overwrite").parquet(f"{run}/commits/batch-{batch_id:09d}")

    staged = spark.readStream.schema(INGEST_SCHEMA).parquet(f"{run}/ingest").where(F.col("outcome") != "heartbeat")
    return start_batches(staged, commit, f"{run}/checkpoints/commits", trigger)


def committed_start(spark: SparkSession, run: str, topic: str) -> str | None:
    """The ``startingOffsets`` at which the commit log of ``run`` continues; none if it has no commits."""
    commits = spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{run}/commits")
    positions = O.committed_positions(commits.where(F.col("topic") == topic)).withColumnRenamed("offset", "position")
    return None if positions.isEmpty() else O.starting_offsets(positions, topic)


def alert_rows(spark: SparkSession, run: str, live_heartbeats: bool = False) -> DataFrame:
    """Staged ticks and the heartbeats that go with them, as :mod:`tickflow.streaming.alerts` reads them."""
    kind = F.when(F.col("outcome") == "heartbeat", "clock").otherwise("tick").alias("kind")
    rows = read_staged(spark, run, beats=live_heartbeats).select(kind, *S.MESSAGE_ID, "arrival", "symbol", "close")
    if live_heartbeats:
        return rows
    beats = read_heartbeats(spark, f"{run}/heartbeats").select(F.lit("clock").alias("kind"), F.col("ts").alias("arrival"))
    return rows.unionByName(beats, allowMissingColumns=True)


def read_alerts(spark: SparkSession, run: str) -> DataFrame:
    return spark.read.schema(ALERT_SCHEMA).option("recursiveFileLookup", "true").parquet(f"{run}/alerts")


def start_outputs(
    spark: SparkSession,
    run: str,
    clock: str = "arrival",
    delay: str = ARRIVAL_DELAY,
    analyses: tuple[str, ...] = ANALYSES,
    preview: bool = True,
    echo: bool = False,
    trigger: dict | None = None,
    live_heartbeats: bool = False,
):
    """Preview and report queries, each reading the staged table with its own checkpoint.

    With ``live_heartbeats`` the clock is what ingest has staged (see
    :func:`start_ingest`), so windows close on time even while the topic is
    idle; otherwise heartbeats come from the run's own folder.
    """
    queries = []
    if preview:
        staged = read_staged(spark, run)
        queries.append(
            start_batches(staged, preview_handler(run, echo), f"{run}/checkpoints/preview", trigger)
        )
    for name in analyses:
        beats = None if live_heartbeats else read_heartbeats(spark, f"{run}/heartbeats")
        staged = read_staged(spark, run, beats=live_heartbeats)
        read_until = staged_ticks(staged.where("outcome = 'heartbeat'"), clock) if live_heartbeats else None
        lines = report_stream(with_heartbeats(staged_ticks(staged, clock), beats), name, delay, clock=read_until)
        queries.append(
            start_batches(lines, report_handler(run, name), f"{run}/checkpoints/{name}", trigger)
        )
    return queries


def read_reports(spark: SparkSession, run: str, analyses: tuple[str, ...] = ANALYSES) -> DataFrame:
    parts = [
        spark.read.schema(REPORT_SCHEMA)
        .option("recursiveFileLookup", "true")
        .parquet(f"{run}/reports/{name}")
        .select(F.lit(name).alias("analysis"), "window_start", "window_end", "symbol", "line")
        for name in analyses
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def read_preview(spark: SparkSession, run: str) -> DataFrame:
    """The first ten ticks of every arrival minute, whichever batches read them."""
    candidates = spark.read.option("recursiveFileLookup", "true").parquet(f"{run}/preview")
    return first_of_batch(candidates.drop("rank")).select("batch_time", "rank", "partition", "offset", "line")


def prepare_run(spark: SparkSession, run: str) -> None:
    for sub in ("ingest", "heartbeats", "reports", "report_text", "preview", "commits", "alerts", "clock", "carried/0", "carried/1"):
        make_dirs(spark, f"{run}/{sub}")


def run_app_to_end(
    spark: SparkSession,
    messages: Callable[[], DataFrame],
    run: str | None = None,
    clock: str = "arrival",
    delay: str = ARRIVAL_DELAY,
    analyses: tuple[str, ...] = ANALYSES,
    preview: bool = True,
    echo: bool = False,
) -> str:
    """Run ingest and all outputs over the available input, then close the windows.

    ``messages`` builds the Kafka-shaped input stream (a fresh one per
    restart). ``echo`` prints the preview. Returns the run folder.
    """
    use_utc(spark)
    run = run or run_folder(spark, "tick-app")
    prepare_run(spark, run)

    def start():
        ingest = start_ingest(messages(), run, clock)
        ingest.awaitTermination()
        return start_outputs(spark, run, clock, delay, analyses, preview, echo)

    run_until_closed(spark, start, f"{run}/heartbeats")
    return run


def analysis_run(
    spark: SparkSession,
    messages: Callable[[], DataFrame],
    analysis: str,
    clock: str,
    delay: str,
) -> DataFrame:
    """One analysis as a checkpointed stream from the topic, read back when all windows closed."""
    use_utc(spark)
    run = run_folder(spark, f"stream-{analysis}")
    prepare_run(spark, run)

    def start():
        ingest = start_ingest(messages(), run, clock)
        ingest.awaitTermination()
        ticks = with_heartbeats(
            staged_ticks(read_staged(spark, run), clock), read_heartbeats(spark, f"{run}/heartbeats")
        )
        out = analysis_stream(ticks, analysis, delay)
        return [start_file_sink(out, f"{run}/out", f"{run}/checkpoints/{analysis}")]

    run_until_closed(spark, start, f"{run}/heartbeats")
    return spark.read.parquet(f"{run}/out")


def launch_args(argv: list[str]) -> tuple[str, str, str]:
    """``<bootstrapServers> <topic> <groupId>``; fewer is an error, extras are ignored."""
    if len(argv) < 3:
        raise ValueError("bootstrap servers, topic and group id must all be given")
    servers, topic, group_id = argv[:3]
    return servers, topic, group_id


def launch(
    spark: SparkSession,
    argv: list[str],
    source: Callable[[str, str, str], DataFrame],
) -> str:
    """Run the application to the end of the available input; return its run folder.

    The arguments are checked before anything is read. ``source(servers,
    topic, group_id)`` builds the input stream; :func:`main` passes the Kafka
    subscription, a replay passes a stored topic.
    """
    servers, topic, group_id = launch_args(argv)
    return run_app_to_end(spark, lambda: source(servers, topic, group_id), echo=True)


def start_live(
    spark: SparkSession, messages: DataFrame, run: str, interval: str = "1 minute", delay: str = ARRIVAL_DELAY, group_id: str = "tickflow"
) -> list:
    """Start ingest, the group's commits, price alerts and all outputs on the arrival clock; they run until stopped."""
    trigger = {"processingTime": interval}
    marks = read_heartbeats(spark, f"{run}/clock")
    ingest = start_ingest(arrival_stamped(messages), run, "arrival", trigger, marks)
    keep_clock(spark, ingest, f"{run}/clock")
    outputs = start_outputs(spark, run, "arrival", delay, echo=True, trigger=trigger, live_heartbeats=True)
    alerts = start_alerts(alert_rows(spark, run, live_heartbeats=True), run, delay, trigger)
    return [ingest, start_commits(spark, run, group_id, trigger), alerts, *outputs]


def main(argv: list[str] | None = None) -> None:
    """``spark-submit tickflow/streaming/app.py <bootstrapServers> <topic> <groupId>``.

    Reads the topic live with a one-minute trigger, prints a preview of
    every batch and writes the three reports, until stopped. A terminate
    signal lets the running batches finish. The first start
    of a group reads from ``spark.tickflow.startingOffsets`` (see
    :func:`tickflow.operators.offsets.starting_offsets`), by default the latest
    offset; later ones continue from the checkpoint, or from the group's
    commits if the checkpoint was removed. A backlog is read in batches of at most
    ``spark.tickflow.maxOffsetsPerTrigger`` messages, if that is set.
    """
    servers, topic, group_id = launch_args(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName("tick-analysis").getOrCreate()
    use_utc(spark)
    # A fixed folder per group: a restart resumes from the same checkpoints.
    run = f"{shared_root(spark)}/tick-app/{group_id}"
    prepare_run(spark, run)
    first = committed_start(spark, run, topic) or spark.conf.get("spark.tickflow.startingOffsets", "latest")
    most = int(spark.conf.get("spark.tickflow.maxOffsetsPerTrigger", "0")) or None
    messages = read_kafka(spark, servers, topic, group_id, starting_offsets=first, max_offsets_per_trigger=most)
    queries = start_live(spark, messages, run, group_id=group_id)
    try:
        run_until_stopped(queries)
    finally:
        spark.stop()


if __name__ == "__main__":
    main()
