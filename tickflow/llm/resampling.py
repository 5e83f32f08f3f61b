"""Draws the documents that look most like a target collection, by importance weights.

Runs of one to three words are hashed to buckets. A bucket's gain tells how
much more frequent it is in the target than in the documents, and a document
weighs the sum of its runs' gains. With Gumbel noise added, taking the highest
scores is a weighted draw without replacement.

The cutoff is found without sorting all scores: a quantile sketch brackets it,
exact counts outside the bracket confirm that or widen it, and only scores
inside are put in order.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.checksums import START, advanced, parts, spaced
from tickflow.llm.storage import stored, table
from tickflow.llm.words import ALPHANUMERIC, blocks, word_spans

BUCKETS = 10_000
LONGEST_RUN = 3
#: Share of the rows on either side of the expected cutoff that a bracket holds at first.
MARGIN = 0.002
#: Different scores that are put in order on the driver at most.
SORTED_SCORES = 100_000
#: Rows come from a partition in this many bits of their number.
_ROW_BITS = 33

_LOWER = np.array([c + 32 if 65 <= c <= 90 else c for c in range(256)], np.uint8)


def run_buckets(data: np.ndarray, offsets: np.ndarray, buckets: int = BUCKETS) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """The word offsets of the rows, and for each run length the first words and buckets of its runs."""
    data = _LOWER[data]
    starts, ends, rows = word_spans(data, offsets, ALPHANUMERIC)
    added, sizes = parts(data, starts, ends), ends - starts
    left = np.repeat(rows[1:], np.diff(rows)) - np.arange(len(starts))
    first, states, runs = np.arange(len(starts)), np.full(len(starts), START), []
    for length in range(1, LONGEST_RUN + 1):
        if length > 1:
            more = left[first] >= length
            first, states = first[more], spaced(states[more])
        last = first + length - 1
        states = advanced(states, sizes[last]) ^ added[last]
        runs.append((first, (states ^ START) % np.uint32(buckets)))
    return rows, runs


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of the column text fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, _, data, offsets in blocks(batch.column(0)):
                for _, found in run_buckets(data, offsets, buckets)[1]:
                    counts += np.bincount(found, minlength=buckets)
        yield pa.record_batch([pa.array(range(buckets), pa.int32()), pa.array(counts)], ["bucket", "n"])

    counts = np.zeros(buckets, np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's share in the target and in the documents, rounded down."""
    all_documents, all_target = float(documents.sum() + len(documents)), float(target.sum() + len(target))
    ratios = ((t + 1.0) * all_documents / ((s + 1.0) * all_target) for s, t in zip(documents.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], np.int64)


def document_weights(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features (runs, repeats counted) and weight of each document."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in blocks(batch.column(1)):
                rows, runs = run_buckets(data, offsets, len(gains))
                features, weights = np.zeros(end - first, np.int64), np.zeros(end - first, np.int64)
                for starts, found in runs:
                    at = np.searchsorted(starts, rows)
                    features += np.diff(at)
                    weights += np.diff(np.concatenate([[0], np.cumsum(gains[found])])[at])
                yield pa.record_batch(
                    [batch.column(0)[first:end], pa.array(np.diff(rows), pa.int64()), pa.array(features), pa.array(weights)],
                    ["doc_id", "n_words", "n_features", "weight"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")


def nth_largest(scores: DataFrame, n: int) -> int:
    """The ``n``-th largest of the whole numbers in the column score, which has as many at least."""
    share, margin = 1 - n / scores.count(), MARGIN
    while True:
        span = [max(0.0, share - margin), min(1.0, share + margin)]
        low, high = scores.agg(F.percentile_approx("score", F.lit(span), F.lit(10_000))).first()[0]
        above, inside = scores.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score").between(low, high))).first()
        if above < n <= above + inside:
            break
        margin *= 4
    bracket = stored(scores.where(F.col("score").between(low, high)).groupBy("score").agg(F.count("*").alias("n")), "score-bracket")
    if bracket.count() > SORTED_SCORES:
        return nth_largest(scores.where(F.col("score").between(low, high)), n - above)
    for score, equal in bracket.orderBy(F.desc("score")).collect():
        above += equal
        if above >= n:
            return score
    raise ValueError(f"there are fewer than {n} scores")


def ranked(rows: DataFrame, *order: F.Column) -> DataFrame:
    """``rows`` with rank, their place in the order from 1 on, sorted in ranges side by side."""
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = stored(placed, "ranges").withColumn("range", F.shiftright("place", _ROW_BITS))
    # One row for each range.
    sizes = placed.groupBy("range").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("range", F.coalesce(before, F.lit(0)).alias("before"))
    rank = F.col("before") + F.col("place").bitwiseAND((1 << _ROW_BITS) - 1) + 1
    return placed.join(F.broadcast(starts), "range").select(*rows.columns, rank.alias("rank"))


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """The weight and score of each document, and the rank of those that are drawn.

    ``documents`` has doc_id and text, ``target`` has text; other columns are
    ignored. Words are runs of letters, digits and characters beyond ASCII,
    with A-Z lowered; a null or empty text has none. ``percent`` of the
    documents with ``least_words`` are drawn, rounded down; among equal scores
    the smaller doc_id goes first. Returns one row for each input row: doc_id,
    n_words, n_features, weight, score and rank (null: not drawn). Rows that
    repeat a doc_id share its noise. A row without doc_id has no score and is
    never drawn. Without target text, all that counts is how rare a
    document's runs are. An empty table gives an empty result.
    """
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    draw = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("long")
    noise = F.floor(-1000 * F.log(-F.log((draw + F.lit(0.5)) / F.lit(2.0**32))))
    scored = stored(document_weights(documents, gains).withColumn("score", F.col("weight") + noise), "document-scores")

    long_enough = F.coalesce((F.col("n_words") >= least_words) & F.col("score").isNotNull(), F.lit(False))
    wanted = percent * scored.where(long_enough).count() // 100
    if not wanted:
        return scored.withColumn("rank", F.lit(None).cast("long"))
    cutoff = nth_largest(scored.where(long_enough).select("score"), wanted)
    high = long_enough & (F.col("score") >= cutoff)
    drawn = ranked(scored.where(high), F.desc("score"), F.asc("doc_id"), F.asc("weight"), F.asc("n_features"))
    drawn = drawn.withColumn("rank", F.when(F.col("rank") <= wanted, F.col("rank")))
    return drawn.unionByName(scored.where(~high).withColumn("rank", F.lit(None).cast("long")))


def resampled_documents(documents: DataFrame, target: DataFrame, percent: int = 5) -> DataFrame:
    """The drawn documents with all their columns. Rows that repeat a doc_id stay together."""
    drawn = resample(documents, target, percent).where("rank IS NOT NULL").select("doc_id").distinct()
    return documents.join(drawn, "doc_id", "left_semi").select(*documents.columns)


def benchmark_like_documents(spark: SparkSession, base: str) -> DataFrame:
    """Scores of all documents, and the ranks of the 5 % that are most like the benchmark."""
    found = resample(table(spark, base, "documents"), table(spark, base, "benchmark"))
    return found.select("doc_id", "n_features", "weight", "score", "rank")
