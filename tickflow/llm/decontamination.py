"""Finds benchmark passages in training documents by winnowed fingerprints.

A window is a run of ten item words (a shorter item is one window). Of every
window, the smallest hash of its five-word runs is a fingerprint. A document
that repeats a window has the same smallest hash there, so joining the
fingerprints of both sides misses no shared window. Each hit is then extended
to the windows around it, which are joined with the benchmark's windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.storage import stored, table
from tickflow.llm.words import ALPHANUMERIC, blocks, gram_hashes, word_hashes

WINDOW_WORDS = 10
GRAM_WORDS = 5
FILTER_BITS = 22


def fingerprints(words: np.ndarray, rows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of the runs that are the smallest of a window of ``length`` words.

    ``rows`` has the word offsets of the texts; no window spans two of them.
    """
    gram = min(GRAM_WORDS, length)
    width = length - gram + 1
    hashes = gram_hashes(words, gram)
    n = len(words) - length + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    smallest = hashes[:n].copy()
    at = np.arange(n)
    for i in range(1, width):
        less = hashes[i : i + n] < smallest
        smallest[less] = hashes[i : i + n][less]
        at[less] = np.flatnonzero(less) + i
    at = np.unique(at[whole(rows, n, length)])
    return at, hashes[at]


def whole(rows: np.ndarray, n: int, length: int) -> np.ndarray:
    """Whether the window that starts at each of ``n`` words lies in one text."""
    starts = np.arange(n)
    ends = rows[np.searchsorted(rows, starts, "right")]
    return starts + length <= ends


def _lists(counts: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), values)


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """One row for each window of an item: item_id as text, length, window, print (null: not a fingerprint)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in blocks(batch.column(1)):
                words, rows = word_hashes(data, offsets, ALPHANUMERIC)
                for i in range(end - first):
                    own = words[rows[i] : rows[i + 1]]
                    if not len(own):
                        continue
                    length = min(window_words, len(own))
                    windows = gram_hashes(own, length)
                    _, prints = fingerprints(own, np.array([0, len(own)]), length)
                    both = np.concatenate([windows, prints]).view(np.int64)
                    is_print = np.arange(len(both)) >= len(windows)
                    yield pa.record_batch(
                        [
                            pa.array([batch.column(0)[first + i].as_py()] * len(both), pa.string()),
                            pa.array(np.full(len(both), length, np.int32)),
                            pa.array(both),
                            pa.array(is_print),
                        ],
                        ["item_id", "length", "hash", "is_print"],
                    )

    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")), F.col("text"))
    return items.mapInArrow(cut, "item_id string, length int, hash long, is_print boolean")


def document_prints(documents: DataFrame, lengths: list[int], known: bytes) -> DataFrame:
    """One row per document: its columns doc_id and text_key, n_words, and the fingerprints that may match.

    ``known`` is a bit for each value of the lowest hash bits that a benchmark
    fingerprint has; others can't match and are left out here. A fingerprint
    comes with the hashes of the windows that hold it, from word ``first`` on.
    """
    found = pa.struct([("length", pa.int32()), ("print", pa.int64()), ("first", pa.int64()), ("windows", pa.list_(pa.int64()))])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(np.frombuffer(known, np.uint8), bitorder="little").astype(bool)
        low = np.uint64(len(bits) - 1)
        for batch in batches:
            for first, end, data, offsets in blocks(batch.column(2)):
                words, rows = word_hashes(data, offsets, ALPHANUMERIC)
                parts = []
                for length in lengths:
                    at, prints = fingerprints(words, rows, length)
                    may = bits[prints & low]
                    at, prints = at[may], prints[may]
                    if not len(at):
                        continue
                    windows = gram_hashes(words, length).view(np.int64)
                    row = np.searchsorted(rows, at, "right") - 1
                    begin = np.maximum(rows[row], at - (length - min(GRAM_WORDS, length)))
                    last = np.minimum(at, rows[row + 1] - length)
                    sizes = last - begin + 1
                    inner = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
                    parts.append((row, np.full(len(at), length, np.int32), prints.view(np.int64), begin - rows[row], sizes, windows[np.repeat(begin, sizes) + inner]))
                row, length, prints, begin, sizes, windows = (np.concatenate(x) for x in zip(*parts)) if parts else (np.empty(0, np.int64),) * 6
                order = np.argsort(row, kind="stable")
                lists = _lists(sizes, pa.array(windows, pa.int64())).take(pa.array(order))
                structs = pa.StructArray.from_arrays(
                    [pa.array(length[order], pa.int32()), pa.array(prints[order], pa.int64()), pa.array(begin[order], pa.int64()), lists], fields=list(found)
                )
                yield pa.record_batch(
                    [
                        batch.column(0)[first:end],
                        batch.column(1)[first:end],
                        pa.array(np.diff(rows), pa.int64()),
                        _lists(np.bincount(row, minlength=end - first), structs),
                    ],
                    ["doc_id", "text_key", "n_words", "prints"],
                )

    rows = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    kind = documents.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        scan, f"doc_id {kind}, text_key long, n_words long, prints array<struct<length: int, print: long, first: long, windows: array<long>>>"
    )


def find_benchmark_text(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Which words of each document repeat a window of a benchmark item.

    ``documents`` has doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored. Words are runs of letters, digits and characters
    beyond ASCII, with A-Z lowered. Returns one row for each document row:
    doc_id, text_key (a hash of the text), n_words, n_hit (words inside a
    repeated window) and item_ids (sorted text; an item without an id has an
    empty one). A null or empty text has no words and no hits, an item without
    words has no windows, repeated rows and null ids each keep their own row,
    and an empty table on either side gives no hits.
    """
    test = stored(benchmark_windows(benchmark, window_words), "benchmark-windows")
    prints = test.where("is_print").select("length", F.col("hash").alias("print")).distinct()
    windows = test.where("NOT is_print").select("length", F.col("hash").alias("window"), "item_id").distinct()
    lengths = sorted(r.length for r in test.select("length").distinct().collect())
    bits = np.zeros(1 << FILTER_BITS, bool)
    slots = prints.select(F.col("print").bitwiseAND((1 << FILTER_BITS) - 1).cast("int").alias("slot")).distinct()
    bits[slots.toPandas()["slot"].to_numpy(np.int64)] = True  # as many rows as the filter has bits, at most
    known = np.packbits(bits, bitorder="little").tobytes()

    scanned = stored(document_prints(documents, lengths, known).withColumn("row", F.monotonically_increasing_id()), "document-prints")
    matched = scanned.select("row", F.explode("prints").alias("p")).select("row", "p.*").join(prints, ["length", "print"], "left_semi")
    around = matched.select("row", "length", "first", F.posexplode("windows").alias("i", "window"))
    spans = around.select("row", "length", (F.col("first") + F.col("i")).alias("start"), "window").distinct()
    hits = stored(spans.join(windows.select("length", "window").distinct(), ["length", "window"], "left_semi"), "benchmark-hits")

    end = F.col("start") + F.col("length")
    before = Window.partitionBy("row").orderBy("start", "length").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.greatest(F.lit(0), end - F.greatest("start", F.coalesce(F.max(end).over(before), F.lit(0))))
    words = hits.select("row", fresh.alias("fresh")).groupBy("row").agg(F.sum("fresh").alias("n_hit"))
    items = hits.select("row", "length", "window").distinct().join(windows, ["length", "window"])
    items = items.groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    return (
        scanned.select("row", "doc_id", "text_key", "n_words")
        .join(words.join(items, "row"), "row", "left")
        .select("doc_id", "text_key", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
    )


def without_benchmark_text(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that repeat no window of the benchmark, with all their columns."""
    bad = find_benchmark_text(documents, benchmark).where("n_hit > 0").select("text_key").distinct()
    return documents.join(bad, F.xxhash64(documents["text"]) == bad["text_key"], "left_anti")


def benchmark_overlap(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark overlap of every document: words, hit words, and the items found."""
    found = find_benchmark_text(table(spark, base, "documents"), table(spark, base, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
