"""Groups near-duplicate documents with HyperMinHash sketches.

A document's set holds its distinct runs of consecutive words. The sketch
deals the set's hashes to buckets and keeps of each bucket's smallest hash
only the count of leading zeros and a few bits after the first one. Sketches
that agree on a band of registers make a candidate pair; its similarity is
estimated from all registers, corrected for registers that agree by chance,
and links that may hold are confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.components import components
from tickflow.llm.storage import stored, table
from tickflow.llm.words import NON_BLANK, blocks, gram_hashes, mixed, word_hashes

BUCKET_BITS = 9
BUCKETS = 1 << BUCKET_BITS
#: A band's registers fill one 8-byte key. At a similarity of 0.8, a pair
#: shares no band of 64 in 8 of a million cases.
BAND_REGISTERS = 8
MANTISSA_BITS = 4
#: Standard errors by which an estimate may fall short of the threshold.
MARGIN = 6
#: Sets below this size are compared in full: with few different registers,
#: those that agree by chance can't be told from those that truly agree.
ESTIMATED_SIZE = 64
#: Parts to which the pairs of one node are dealt.
PARTS = 64

_DONORS = np.array([np.random.default_rng(i).permutation(BUCKETS) for i in range(BUCKETS)], np.int16)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """The sorted hashes of the distinct runs of ``size`` words; all words if they are fewer."""
    return np.unique(gram_hashes(words, min(size, len(words)))) if len(words) else np.empty(0, np.uint64)


def sketch(hashes: np.ndarray) -> np.ndarray:
    """One byte for each bucket: leading zeros above, mantissa bits below.

    An empty bucket takes the register of the first filled one in an order of
    its own, the same for all sets, so small sets compare like large ones.
    """
    bucket = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    first = np.flatnonzero(np.diff(bucket, prepend=-1))
    filled = bucket[first]
    rest = (hashes[first] << np.uint64(BUCKET_BITS)) >> np.uint64(BUCKET_BITS)
    mantissa, exponent = np.frexp(rest.astype(np.float64) + 1)
    zeros = np.clip(64 - BUCKET_BITS - exponent, 0, 15)
    steps = 1 << MANTISSA_BITS
    registers = np.zeros(BUCKETS, np.uint8)
    registers[filled] = zeros * steps + np.floor((mantissa * 2 - 1) * steps)
    if len(filled) < BUCKETS:
        empty = np.setdiff1d(np.arange(BUCKETS), filled, assume_unique=True)
        registers[empty] = registers[filled[_DONORS[np.ix_(empty, filled)].argmin(axis=1)]]
    return registers


def estimate(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Similarity of sketches, row by row, without registers that agree by chance."""
    agree = (one == other).mean(axis=1)
    rows = np.arange(len(one))[:, None] * 256
    share = [np.bincount((x + rows).ravel(), minlength=256 * len(x)).reshape(-1, 256) / x.shape[1] for x in (one, other)]
    chance = (share[0] * share[1]).sum(axis=1)
    return np.where(agree == 1, 1.0, (agree - chance) / np.maximum(1 - chance, 1e-9))


def sketches(documents: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, n_shingles, a 128-bit key of the set in two halves, and registers, for each document."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in blocks(batch.column(1)):
                words, rows = word_hashes(data, offsets, NON_BLANK)
                sizes, keys, registers = [], [], []
                for i in range(end - first):
                    own = shingles(words[rows[i] : rows[i + 1]], shingle_words)
                    sizes.append(len(own))
                    keys.append((own.sum(dtype=np.uint64), mixed(own ^ np.uint64(len(own))).sum(dtype=np.uint64)))
                    registers.append(sketch(own).tobytes() if len(own) else None)
                keys = np.array(keys, np.uint64).view(np.int64)
                yield pa.record_batch(
                    [batch.column(0)[first:end], pa.array(sizes, pa.int64()), pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(registers, pa.binary())],
                    ["doc_id", "n_shingles", "key_a", "key_b", "registers"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, n_shingles long, key_a long, key_b long, registers binary")


def shingle_sets(documents: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id and its full set, as hashes."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in blocks(batch.column(1)):
                words, rows = word_hashes(data, offsets, NON_BLANK)
                sets = [shingles(words[rows[i] : rows[i + 1]], shingle_words).view(np.int64) for i in range(end - first)]
                yield pa.record_batch([batch.column(0)[first:end], pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "hashes"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, hashes array<long>")


def _likely(percent: int):
    """Whether a pair's estimate leaves a similarity of ``percent`` possible."""
    least = percent / 100
    least -= MARGIN * (least * (1 - least) / BUCKETS) ** 0.5

    @F.pandas_udf("boolean")
    def likely(one: pd.Series, other: pd.Series) -> pd.Series:
        read = lambda s: np.frombuffer(b"".join(s), np.uint8).reshape(-1, BUCKETS)
        return pd.Series(estimate(read(one), read(other)) >= least)

    return likely


def _size_class(size: Column) -> Column:
    """The smallest size of the class that holds ``size``: sizes that agree in their first five bits."""
    return size - size % _class_width(size)


def _class_width(size: Column) -> Column:
    return F.pow(F.lit(2), F.greatest(F.length(F.bin(size)) - 5, F.lit(0))).cast("long")


def rare_shingle_pairs(nodes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of nodes of different groups that may share ``percent``; none that do are missed.

    ``nodes`` has node and component, its group. Sets of given sizes reach
    ``percent`` only if they share a certain number of shingles. With all sets
    in one order, rare shingles first, the first shared one then lies so early
    in both that enough others can follow. So only early shingles are joined,
    for each class of partner sizes as many as it needs. Members of a large
    group differ in rare shingles and share the frequent ones, which come too
    late to be joined. Of a shingle's holders, those outside its largest group
    look for all others.
    """

    def last_place(size: Column, partner: Column) -> Column:
        return size - F.ceil((size + partner) * percent / (100 + percent)) + 1

    size = F.col("size")
    least, most = F.ceil(size * percent / 100), F.floor(size * 100 / percent)
    held = nodes.join(sets.withColumnRenamed("doc_id", "node"), "node")
    held = held.select("node", "component", F.size("hashes").cast("long").alias("size"), F.explode("hashes").alias("shingle"))
    rare_first = Window.partitionBy("node").orderBy("count", "shingle")
    counts = held.groupBy("shingle", "component").agg(F.count("*").alias("n")).groupBy("shingle").agg(
        F.sum("n").alias("count"), F.max(F.struct("n", "component"))["component"].alias("main"), F.count("*").alias("groups")
    )
    early = held.join(counts, "shingle").withColumn("place", F.row_number().over(rare_first))
    early = early.where((F.col("groups") > 1) & (F.col("place") <= last_place(size, least)))
    partners = F.array_distinct(F.transform(F.sequence(_size_class(least), most, _class_width(least)), _size_class))
    early = early.withColumn("own", _size_class(size)).withColumn("partner", F.explode(partners))
    early = early.where(F.col("place") <= last_place(size, F.greatest("partner", least))).drop("count", "groups")
    early = stored(early, "early-shingles")

    one, other = early.where("component <> main").alias("x"), early.alias("y")
    meet = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.own") == F.col("y.partner")) & (F.col("x.partner") == F.col("y.own"))
    for side, facing in (("x", "y"), ("y", "x")):
        meet &= F.col(f"{side}.place") <= last_place(F.col(f"{side}.size"), F.col(f"{facing}.size"))
    found = one.join(other, meet & (F.col("x.component") != F.col("y.component")))
    return found.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def with_shared_side(pairs: DataFrame, side: DataFrame, key: str) -> DataFrame:
    """``pairs`` joined with ``side`` on ``key``, a node that may be in a large part of the pairs.

    Such a node's pairs are dealt to parts by their other node, and its row of
    ``side`` is copied to the parts that occur, so no task gets all of them.
    """
    other = "a" if key == "b" else "b"
    dealt = pairs.withColumn("part", F.pmod(F.xxhash64(other), F.lit(PARTS)))
    copied = dealt.select(key, "part").distinct().join(side, key)
    return dealt.join(copied, [key, "part"]).drop("part")


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """The group of every document whose set shares ``percent`` or more with another's.

    ``documents`` has doc_id and text; other columns are ignored. Words are
    what lies between white space, with A-Z lowered. A text of fewer words
    than a shingle is one shingle; a null or empty one has none and is linked
    with nothing, as is a row without doc_id. Returns one row for each input
    row: doc_id, n_shingles and component_id, the smallest doc_id that links
    lead to. Rows that repeat a doc_id share one group.

    Equal sets are one node. In every band, each node is first compared with
    the smallest node. Where a band still holds nodes of several groups, its
    nodes look for similar ones of other groups by their rare shingles, so no
    link between groups is missed and no group is paired in full.
    """
    scanned = stored(sketches(documents, shingle_words), "sketches")
    named = scanned.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = named.groupBy("key_a", "key_b").agg(
        F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"), F.first("registers").alias("registers")
    )
    classes = stored(classes, "shingle-classes")

    numbers = F.sequence(F.lit(0), F.lit(BUCKETS // BAND_REGISTERS - 1))
    keys = F.transform(numbers, lambda i: F.xxhash64(i, F.substring("registers", i * BAND_REGISTERS + 1, F.lit(BAND_REGISTERS))))
    bands = classes.select(F.explode(keys).alias("band"), "node")
    shared = bands.groupBy("band").agg(F.min("node").alias("first"), F.count("*").alias("n")).where("n > 1").select("band", "first")
    members = stored(bands.join(shared, "band"), "band-members")

    wanted = members.select(F.col("node").alias("doc_id")).distinct()
    sets = shingle_sets(documents.select("doc_id", "text").join(wanted, "doc_id", "left_semi"), shingle_words)
    sets = stored(sets, "shingle-sets").dropDuplicates(["doc_id"])

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Those of the distinct pairs (a, b) that are similar enough."""
        side = lambda c: classes.select(F.col("node").alias(c), F.col("size").alias(f"size_{c}"), F.col("registers").alias(f"registers_{c}"))
        fits = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent
        likely = with_shared_side(pairs.join(side("b"), "b"), side("a"), "a").where(fits)
        small = F.least("size_a", "size_b") < ESTIMATED_SIZE
        likely = likely.where(small | _likely(percent)("registers_a", "registers_b"))
        full = lambda c: sets.select(F.col("doc_id").alias(c), F.col("hashes").alias(f"hashes_{c}"))
        likely = likely.select("a", "b", "size_a", "size_b")
        both = with_shared_side(likely.join(full("b"), "b"), full("a"), "a")
        common = F.size(F.array_intersect("hashes_a", "hashes_b"))
        return both.where(common * 100 >= (F.col("size_a") + F.col("size_b") - common) * percent).select("a", "b")

    links = stored(confirmed(members.where("node > first").select(F.col("first").alias("a"), F.col("node").alias("b")).distinct()), "near-links")
    groups = components(links)

    grouped = members.join(groups, "node", "left").select("band", "node", "first", F.coalesce("component", "node").alias("component"))
    open_bands = grouped.groupBy("band").agg((F.min("component") < F.max("component")).alias("open")).where("open")
    nodes = grouped.where("node <> first").join(open_bands, "band").select("node", "component").distinct()
    more = stored(confirmed(rare_shingle_pairs(nodes, sets, percent)), "near-links")
    if not more.isEmpty():
        groups = components(links.unionByName(more))

    found = classes.join(groups, "node", "left").select("key_a", "key_b", F.coalesce("component", "node").alias("component"))
    own = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    return scanned.select("doc_id", "n_shingles", "key_a", "key_b").join(found, ["key_a", "key_b"], "left").select(
        "doc_id", "n_shingles", F.when(own, F.col("component")).otherwise(F.col("doc_id")).alias("component_id")
    )


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each group, that with the smallest doc_id, with all columns.

    Rows without doc_id stay.
    """
    copies = near_duplicates(documents).where("doc_id <> component_id").select("doc_id").distinct()
    return documents.join(copies.hint("merge"), "doc_id", "left_anti").select(*documents.columns)


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents whose two-word shingles overlap by 80 % or more."""
    found = near_duplicates(table(spark, base, "documents"), shingle_words=2)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
