"""The clock of a live run: the time up to which the topic has been read.

A backlog may take many micro-batches, and these get ahead in some topic
partitions while others lag by hours. So the wall clock, or the newest message,
says nothing about what is still to come. This clock moves only when a batch has
read all there was. Each batch leaves a mark for the next one to stage along with
its messages, which therefore follows everything that it vouches for.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener
from pyspark.sql.streaming.listener import SourceProgress

from tickflow.streaming.runner import drop_heartbeat

#: The mark of a batch that left messages unread: it moves no clock, but has the next batch run.
BEHIND = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def read_all(source: SourceProgress) -> bool:
    """Whether a batch took everything its source had when the batch began.

    A source that doesn't report its latest offset has been read once a batch finds nothing new.
    """
    if source.latestOffset in ("None", "null"):
        return source.numInputRows == 0
    return json.loads(source.endOffset) == json.loads(source.latestOffset)


class _Marks(StreamingQueryListener):
    def __init__(self, spark: SparkSession, query_id: str, folder: str) -> None:
        self.spark, self.query_id, self.folder = spark, query_id, folder

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        if str(progress.id) != self.query_id:
            return
        topic = [s for s in progress.sources if self.folder not in s.description]
        began = dt.datetime.fromisoformat(progress.timestamp)
        drop_heartbeat(self.spark, self.folder, began if all(map(read_all, topic)) else BEHIND)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


def keep_clock(spark: SparkSession, ingest: StreamingQuery, folder: str) -> None:
    """Leave a mark in ``folder`` after every batch of ``ingest``, which reads them as heartbeats."""
    spark.streams.addListener(_Marks(spark, str(ingest.id), folder))
    drop_heartbeat(spark, folder, BEHIND)
