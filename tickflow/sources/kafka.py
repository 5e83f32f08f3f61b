"""The tick topic: a Kafka subscription, or a table of Kafka-shaped records.

Both give the Kafka source's seven columns, so everything downstream is the
same for a live topic, a replay of stored records and a test table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow import schema as S


def kafka_options(
    servers: str,
    topic: str,
    group_id: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    fail_on_data_loss: bool = True,
) -> dict[str, str]:
    """Options of the Kafka source for one subscribed topic.

    A group without a checkpoint starts from ``starting_offsets``
    ("latest" by default, "earliest" for a replay); afterwards the query's
    checkpoint, not the group's auto-commit, decides where it resumes.
    ``kafka.group.id`` keeps the consumer group's identity (and its ACLs).
    Deserializer, ``auto.offset.reset`` and ``enable.auto.commit`` are not
    passed: the connector manages them itself and rejects them.
    Offsets that expired unread stop the query unless ``fail_on_data_loss``
    is switched off.
    """
    if not servers or not topic or not group_id:
        raise ValueError("bootstrap servers, topic and group id are all required")
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "kafka.group.id": group_id,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    return options


def read_kafka(
    spark: SparkSession,
    servers: str,
    topic: str,
    group_id: str,
    streaming: bool = True,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    fail_on_data_loss: bool = True,
) -> DataFrame:
    """Subscribe to one topic; a stream by default, a bounded read otherwise.

    A bounded read can't start from "latest", where nothing is left to read.
    """
    options = kafka_options(servers, topic, group_id, starting_offsets, max_offsets_per_trigger, fail_on_data_loss)
    if streaming:
        return spark.readStream.format("kafka").options(**options).load()
    options.pop("maxOffsetsPerTrigger", None)
    if options["startingOffsets"] == "latest":
        raise ValueError("a bounded read needs starting offsets other than latest")
    return spark.read.format("kafka").options(**options).load()


def read_topic_table(
    spark: SparkSession, path: str, streaming: bool = False, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Kafka-shaped records stored as Parquet (an archive or an export of the topic).

    As a stream, the folder's files are read in arrival order, optionally a
    few per micro-batch.
    """
    if not streaming:
        return spark.read.schema(S.MESSAGE_SCHEMA).parquet(path)
    reader = spark.readStream.schema(S.MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def subscribe(records: DataFrame, topic: str) -> DataFrame:
    """Messages of exactly one topic (case-sensitive), all seven columns unchanged."""
    return records.where(F.col("topic") == F.lit(topic)).select(*S.MESSAGE_COLUMNS)


def arrival_stamped(records: DataFrame) -> DataFrame:
    """A stream's records, each with the time at which it arrived as its timestamp.

    Topics that brokers stamp hold that time. Where producers stamp (time
    stamp type 0, Kafka's default), a message may be hours older than its
    arrival, and counts as arriving when its micro-batch reads it. Spark keeps
    that time in the checkpoint, so a repeated batch gets the same one.
    """
    by_broker = F.col("timestampType") == 1
    return records.withColumn("timestamp", F.when(by_broker, F.col("timestamp")).otherwise(F.current_timestamp()))


def message_payloads(records: DataFrame) -> DataFrame:
    """Each message's payload as UTF-8 text, nothing else."""
    return records.select(F.col("value").cast("string").alias("value"))
