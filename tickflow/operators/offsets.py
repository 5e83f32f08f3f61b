"""Consumer-group positions from a commit log, and what a restart must read.

A group commits many times per partition; the commit with the latest
``commit_ts`` counts, and among commits at the same instant the largest
offset. A committed offset is the next one the group reads. It is usable
only inside the partition's retained range ``[first, last + 1]``; otherwise,
or without any commit, a consumer starts at the latest offset and has no
backlog.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP_KEY = ["group_id", "topic", "partition"]

# Offsets that are matched with group positions together.
OFFSET_BLOCK = 1 << 20


def committed_positions(commits: DataFrame) -> DataFrame:
    """Latest commit per group, topic and partition (an invalid offset is kept)."""
    latest = commits.groupBy(*GROUP_KEY).agg(
        F.max(F.struct("commit_ts", "offset")).alias("latest")
    )
    return latest.select(
        *GROUP_KEY, F.col("latest.offset").alias("offset"), F.col("latest.commit_ts").alias("commit_ts")
    )


def retained_ranges(messages: DataFrame) -> DataFrame:
    """First and last retained offset and message count per topic partition."""
    return messages.groupBy("topic", "partition").agg(
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
    )


def resume_positions(commits: DataFrame, messages: DataFrame, group_id: str | None = None) -> DataFrame:
    """Where each group resumes in every retained partition of the topics it committed to.

    ``position`` is the committed offset when it lies in the retained range,
    else null (start at the latest offset).
    """
    if group_id is not None:
        commits = commits.where(F.col("group_id") == F.lit(group_id))
    groups = commits.select("group_id", "topic").distinct()
    ranges = retained_ranges(messages)
    keys = groups.join(ranges, "topic")
    positions = committed_positions(commits)
    joined = keys.join(positions, GROUP_KEY, "left")
    usable = (F.col("offset") >= F.col("first_offset")) & (F.col("offset") <= F.col("last_offset") + 1)
    return joined.select(
        *GROUP_KEY,
        F.when(usable, F.col("offset")).alias("position"),
        "first_offset",
        "last_offset",
    )


def backlog_messages(messages: DataFrame, positions: DataFrame) -> DataFrame:
    """The messages that one group must still read.

    ``positions`` are those of a single group, one row for each partition of
    its topics. A cluster has at most some hundred thousand partitions, so
    they are broadcast; a shuffle join on the few partitions of a topic would
    put the busiest of them into one task.
    """
    p = positions.select(F.col("topic").alias("_t"), F.col("partition").alias("_p"), "position")
    here = (F.col("topic") == F.col("_t")) & (F.col("partition") == F.col("_p"))
    return messages.join(F.broadcast(p), here & (F.col("offset") >= F.col("position")), "left_semi")


def backlog_counts(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Per group and partition: resume position and messages still to read.

    Messages are counted once, per stretch of offsets between two positions
    (or the ends of a block); a backlog is the sum of the stretches from its
    position on. Positions meet messages block by block, so a busy partition
    is spread over many tasks and no message is repeated for each group.
    """
    positions = resume_positions(commits, messages)
    block = lambda offset: F.floor(F.col(offset) / OFFSET_BLOCK)
    held = positions.where(F.col("position").isNotNull()).select("topic", "partition", "position").distinct()
    cuts = held.groupBy("topic", "partition", block("position").alias("_block")).agg(F.collect_list("position").alias("_cuts"))
    spread = messages.select("topic", "partition", "offset", block("offset").alias("_block"))
    last_cut = F.array_max(F.filter("_cuts", lambda cut: cut <= F.col("offset")))
    start = F.coalesce(last_cut, F.col("_block") * OFFSET_BLOCK).alias("position")
    counted = (
        spread.join(cuts, ["topic", "partition", "_block"], "left")
        .groupBy("topic", "partition", start)
        .agg(F.count(F.lit(1)).alias("n"))
    )
    onward = Window.partitionBy("topic", "partition").orderBy(F.desc("position"))
    backlogs = (
        counted.unionByName(held.withColumn("n", F.lit(0)))
        .groupBy("topic", "partition", "position")
        .agg(F.sum("n").alias("n"))
        .withColumn("backlog", F.sum("n").over(onward))
    )
    return positions.join(backlogs, ["topic", "partition", "position"], "left").select(
        *GROUP_KEY,
        "position",
        F.coalesce(F.col("backlog"), F.lit(0)).cast("bigint").alias("backlog"),
    )


def starting_offsets(positions: DataFrame, topic: str) -> str:
    """The Kafka source's ``startingOffsets`` JSON for one group's positions.

    Partitions without a usable position start at the latest offset (-1).
    Collects one row per partition of the topic, which is bounded by the
    topic's partition count.
    """
    rows = positions.where(F.col("topic") == topic).select("partition", "position").collect()
    spec = {str(r["partition"]): (-1 if r["position"] is None else int(r["position"])) for r in rows}
    return json.dumps({topic: spec}, sort_keys=True)


def next_commits(batch: DataFrame, group_id: str) -> DataFrame:
    """Commit rows after a processed batch: one past the largest offset read per partition."""
    return batch.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("offset"),
    ).select(
        F.lit(group_id).alias("group_id"),
        "topic",
        "partition",
        "offset",
        F.lit(None).cast("string").alias("metadata"),
        F.current_timestamp().alias("commit_ts"),
    )


def batch_times(messages: DataFrame, first: Column) -> DataFrame:
    """``messages`` with batch_time, the first full minute from ``first`` on whose trigger reads them.

    A trigger reads each partition on to the last message, by offset, that is
    stamped before it. So a message is read as soon as it or any later one is
    older than the trigger: the earliest stamp from it on decides. That is
    found block by block of offsets and then across blocks, so a busy
    partition is spread over many tasks.
    """
    blocks = messages.withColumn("_block", F.floor(F.col("offset") / OFFSET_BLOCK))
    onward = Window.partitionBy("topic", "partition", "_block").orderBy(F.desc("offset"))
    later = Window.partitionBy("topic", "partition").orderBy(F.desc("_block")).rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.groupBy("topic", "partition", "_block").agg(F.min("timestamp").alias("_first"))
    starts = starts.withColumn("_later", F.min("_first").over(later)).drop("_first")
    earliest = F.least(F.min("timestamp").over(onward), F.col("_later"))
    timed = blocks.join(starts, ["topic", "partition", "_block"]).withColumn("earliest", earliest)
    after = F.date_trunc("minute", "earliest") + F.expr("INTERVAL 1 MINUTE")
    return timed.withColumn("batch_time", F.greatest(after, first)).drop("_block", "_later")


def group_batches(messages: DataFrame, positions: DataFrame, first: Column) -> DataFrame:
    """What one group reads from its positions on, with the batch_time of each message.

    Where the group has no usable position, it starts after the last message
    stamped before ``first``. ``positions`` are as in :func:`backlog_messages`.
    """
    p = positions.select("topic", "partition", "position")
    timed = batch_times(messages, first).join(F.broadcast(p), ["topic", "partition"])
    unread = F.when(F.col("position").isNull(), F.col("earliest") >= first).otherwise(F.col("offset") >= F.col("position"))
    return timed.where(unread).drop("earliest", "position")


def batch_commits(batches: DataFrame, group_id: str) -> DataFrame:
    """The commits of a group after each batch: one past the last message read, and how many were."""
    read = batches.groupBy("topic", "partition", F.col("batch_time").alias("commit_ts"))
    read = read.agg((F.max("offset") + 1).alias("offset"), F.count("*").alias("messages"))
    return read.select(F.lit(group_id).alias("group_id"), "topic", "partition", "offset", "commit_ts", "messages")
