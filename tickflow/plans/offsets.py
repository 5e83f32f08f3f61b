"""Consumer-group jobs over the offset commit log and the retained topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.operators import offsets as O
from tickflow.operators import reports as R
from tickflow.operators.decode import classify_messages
from tickflow.operators.staging import written_report
from tickflow.plans.backfill import read_results, write_analyses
from tickflow.schema import MESSAGE_COLUMNS
from tickflow.session import run_folder, use_utc
from tickflow.sources.kafka import subscribe
from tickflow.sources.tables import TICK_TOPIC, table


# The same results as DuckDB SQL over the stored tables, checked by the tests.
COMMITTED_POSITIONS_SQL = """
SELECT group_id, topic, "partition", "offset", commit_ts
FROM offset_commits
QUALIFY row_number() OVER (
  PARTITION BY group_id, topic, "partition" ORDER BY commit_ts DESC, "offset" DESC) = 1
"""

_RESUME_POSITIONS_SQL = f"""
WITH latest AS ({COMMITTED_POSITIONS_SQL}),
ranges AS (
  SELECT topic, "partition", min("offset") AS lo, max("offset") AS hi
  FROM tick_messages GROUP BY topic, "partition"
),
keys AS (
  SELECT g.group_id, r.topic, r."partition", r.lo, r.hi
  FROM (SELECT DISTINCT group_id, topic FROM offset_commits) g JOIN ranges r USING (topic)
)
SELECT k.group_id, k.topic, k."partition",
       CASE WHEN l."offset" BETWEEN k.lo AND k.hi + 1 THEN l."offset" END AS position
FROM keys k LEFT JOIN latest l USING (group_id, topic, "partition")
"""

RESUME_BACKLOG_COUNTS_SQL = f"""
SELECT p.group_id, p.topic, p."partition", p.position,
       (SELECT count(*) FROM tick_messages m
        WHERE m.topic = p.topic AND m."partition" = p."partition"
          AND p.position IS NOT NULL AND m."offset" >= p.position) AS backlog
FROM ({_RESUME_POSITIONS_SQL}) p
"""

CONSUMER_RESUME_BACKLOG_SQL = f"""
SELECT m.key, m.value, m.topic, m."partition", m."offset", m."timestamp", m.timestampType
FROM tick_messages m
JOIN ({_RESUME_POSITIONS_SQL}) p
  ON m.topic = p.topic AND m."partition" = p."partition" AND m."offset" >= p.position
WHERE p.group_id = 'tick-audit' AND m.topic = 'market.ticks'
"""

LIVE_GROUP_COMMITS_SQL = f"""
WITH timed AS (
  SELECT m.*, min("timestamp") OVER (
    PARTITION BY "partition" ORDER BY "offset" DESC ROWS UNBOUNDED PRECEDING) AS earliest
  FROM tick_messages m WHERE topic = 'market.ticks'
)
SELECT p.group_id, t.topic, t."partition", max(t."offset") + 1 AS "offset",
       greatest(date_trunc('minute', earliest) + INTERVAL 1 MINUTE, TIMESTAMP '2025-03-09 00:00:00') AS commit_ts,
       count(*) AS messages
FROM timed t JOIN ({_RESUME_POSITIONS_SQL}) p USING (topic, "partition")
WHERE p.group_id = 'tick-audit'
  AND CASE WHEN p.position IS NULL THEN earliest >= TIMESTAMP '2025-03-09 00:00:00' ELSE t."offset" >= p.position END
GROUP BY ALL
"""


def committed_positions(spark: SparkSession, base: str) -> DataFrame:
    """Current committed position of every group, topic and partition."""
    use_utc(spark)
    return O.committed_positions(table(spark, base, "offset_commits"))


def resume_backlog_counts(spark: SparkSession, base: str) -> DataFrame:
    """Resume position and remaining messages per group and partition."""
    use_utc(spark)
    return O.backlog_counts(table(spark, base, "offset_commits"), table(spark, base, "tick_messages"))


def group_backlog(spark: SparkSession, base: str, group_id: str, topic: str) -> DataFrame:
    """The messages of ``topic`` from the group's committed positions on."""
    use_utc(spark)
    commits = table(spark, base, "offset_commits")
    messages = subscribe(table(spark, base, "tick_messages"), topic)
    positions = O.resume_positions(commits.where(commits.topic == topic), messages, group_id)
    return O.backlog_messages(messages, positions).select(*MESSAGE_COLUMNS)


def catch_up(spark: SparkSession, base: str, group_id: str, topic: str) -> str:
    """Let a stopped group read its backlog; return the folder of what it wrote.

    ``messages`` holds the backlog, ``decoded`` its accepted and quarantined
    messages, one folder for each analysis its results and ``reports`` their
    lines. ``commits`` is written last, when all of them are complete.
    """
    out = run_folder(spark, "catch-up")
    group_backlog(spark, base, group_id, topic).write.parquet(f"{out}/messages")
    messages = spark.read.parquet(f"{out}/messages")
    write_reports(spark, messages, out)
    O.next_commits(messages, group_id).write.parquet(f"{out}/commits")
    return out


def write_reports(spark: SparkSession, messages: DataFrame, out: str) -> None:
    """Decode messages on the arrival clock; write rejects, results and report lines below ``out``."""
    write_analyses(spark, classify_messages(messages, clock="arrival"), out)
    reporters = {
        "moving_average": R.report_moving_average,
        "top_profit": R.report_top_profit,
        "top_volume": R.report_top_volume,
    }
    measures = {"moving_average": "avg_close", "top_profit": "profit", "top_volume": "volume"}
    for name, report in reporters.items():
        rows = spark.read.parquet(f"{out}/{name}").withColumnRenamed("value", measures[name])
        written_report(report(rows), f"{out}/reports/{name}")


def consumer_resume_backlog(
    spark: SparkSession, base: str, group_id: str = "tick-audit", topic: str = TICK_TOPIC
) -> DataFrame:
    """The messages a restarted group read to catch up."""
    return spark.read.parquet(f"{catch_up(spark, base, group_id, topic)}/messages")


def group_catch_up_reports(
    spark: SparkSession, base: str, group_id: str = "tick-audit", topic: str = TICK_TOPIC
) -> DataFrame:
    """What a restarted group reports of the time it missed, on the arrival clock."""
    return read_results(spark, catch_up(spark, base, group_id, topic))


def live_group_commits(
    spark: SparkSession, base: str, group_id: str = "tick-audit", topic: str = TICK_TOPIC, first: str = "2025-03-09 00:00:00"
) -> DataFrame:
    """The commits of a group that runs from ``first`` on, with a batch every full minute.

    The group starts at its committed positions. What it reads is written with
    the minute of its batch, then decoded and reported; the commits come last,
    so a run that stops earlier has committed nothing that it didn't report.
    """
    use_utc(spark)
    out = run_folder(spark, "group-run")
    messages = subscribe(table(spark, base, "tick_messages"), topic)
    positions = O.resume_positions(table(spark, base, "offset_commits").where(F.col("topic") == topic), messages, group_id)
    O.group_batches(messages, positions, F.lit(first).cast("timestamp")).write.parquet(f"{out}/messages")
    batches = spark.read.parquet(f"{out}/messages")
    write_reports(spark, batches, out)
    O.batch_commits(batches, group_id).write.parquet(f"{out}/commits")
    return spark.read.parquet(f"{out}/commits")
