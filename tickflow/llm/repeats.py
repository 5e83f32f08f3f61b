"""Removes passages that an earlier document already has.

A window is a run of consecutive words of one document. Documents are dealt to
shards of bounded size and gather there once. Fingerprints that several
documents share show where windows may recur; those windows are then compared
across all shards, which confirms the recurring ones and finds the first
document of each. Every shard gets the recurring phrases that its documents
hold, compiles them into Aho-Corasick automata and streams its documents
through them, which locates every occurrence.

Between shards only fingerprints and windows travel, once for each shard: a
passage that a third of all documents share is a few rows a shard.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.decontamination import GRAM_WORDS, fingerprints, whole
from tickflow.llm.storage import table
from tickflow.llm.words import NON_BLANK, blocks, gram_hashes, word_hashes, word_spans

WINDOW_WORDS = 13
SHARD_BYTES = 1 << 20
#: Text that one automaton is made of at most; it takes up to a hundred times as much memory.
AUTOMATON_BYTES = 1 << 19
#: Stands for a missing doc_id, which comes after all others.
_LAST = np.iinfo(np.int64).max


class Shard:
    """The documents of a shard, in order of doc_id, as hashed words."""

    def __init__(self, rows: pa.Table) -> None:
        self.rows = rows.take(pc.sort_indices(rows, [("doc_id", "ascending"), ("key", "ascending")])).combine_chunks()
        texts = self.rows["text"].combine_chunks()
        _, _, data, offsets = next(blocks(texts, 1 << 40))
        self.words, self.offsets = word_hashes(data, offsets, NON_BLANK, exact=True)
        ids = self.rows["doc_id"].combine_chunks().fill_null(_LAST).to_numpy(zero_copy_only=False)
        self.ids = np.repeat(ids, np.diff(self.offsets))

    def distinct(self, hashes: np.ndarray, places: np.ndarray, number: int) -> pa.Table:
        """One row for each hash: where it is first, and the smallest and largest doc_id that has it."""
        order = np.argsort(hashes, kind="stable")
        hashes, places = hashes[order], places[order]
        first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(hashes)])
        last = np.append(first[1:], len(hashes))[: len(first)] - 1
        # Neighbours in the text are alike in all but the hash, which keeps the shuffle small.
        by_place = np.argsort(places[first])
        first, last = first[by_place], last[by_place]
        columns = [np.full(len(first), number, np.int32), hashes[first].view(np.int64), places[first].astype(np.int32), self.ids[places[first]], self.ids[places[last]]]
        return pa.table(list(map(pa.array, columns)), ["shard", "hash", "place", "low", "high"])


_FOUND = "shard int, hash long, place int, low long, high long"


def _shared(found: DataFrame) -> DataFrame:
    """The rows whose hash several documents have, with first, the smallest doc_id of all shards."""
    everywhere = Window.partitionBy("hash")
    found = found.withColumn("first", F.min("low").over(everywhere)).withColumn("last", F.max("high").over(everywhere))
    return found.where("first < last")


def _marked(begins: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in one of the half-open ranges."""
    steps = np.bincount(begins, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(steps[:size]) > 0


def located(shard: Shard, text: bytes, places: np.ndarray, window: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every window of the shard that equals one of those at ``places``: where it starts, and its equal's place.

    ``text`` has the shard's words with spaces around them and documents on
    lines of their own. Adjoining windows make a phrase, which is cut into
    pieces of which each window holds a whole one. The automata find the
    pieces, and the words around them tell how far the phrase goes on.
    """
    piece = (window + 1) // 2
    line = np.frombuffer(text, np.uint8)
    starts, ends, _ = word_spans(line, np.array([0, len(line)]), NON_BLANK)
    row_of = np.repeat(np.arange(len(shard.offsets) - 1), np.diff(shard.offsets))
    phrase = np.cumsum(np.diff(places, prepend=places[0] - 1) > 1)
    begins = places[np.searchsorted(phrase, phrase)]
    finish = places[np.searchsorted(phrase, phrase, "right") - 1] + window
    # Pieces lie at fixed distances from the phrase's first word; its last window may hold one that begins later.
    tail = np.flatnonzero(places + window == finish)
    more = [(places[tail] + i, tail) for i in range(1, window - piece + 1)]
    at = np.concatenate([places, *(a for a, _ in more)])
    source = np.concatenate([np.arange(len(places)), *(t for _, t in more)])
    aligned = (at - begins[source]) % piece == 0
    at, begins, finish = at[aligned], begins[source[aligned]], finish[source[aligned]]

    size = np.cumsum(ends[at + piece - 1] - starts[at])
    for part in range(int(size[-1]) // AUTOMATON_BYTES + 1):
        own = np.flatnonzero(size // AUTOMATON_BYTES == part)
        if not len(own):
            continue
        numbers: dict[bytes, int] = {}
        kind = np.array([numbers.setdefault(text[a:b], len(numbers)) for a, b in zip(starts[at[own]] - 1, ends[at[own] + piece - 1] + 1)])
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for words, number in numbers.items():
            automaton.add_word(words.decode("latin-1"), number)
        automaton.make_automaton()
        hits = np.array(list(automaton.iter(text.decode("latin-1"))), np.int64).reshape(-1, 2)

        own = own[np.argsort(kind, kind="stable")]
        many = np.bincount(kind)
        before = np.cumsum(many) - many
        times = many[hits[:, 1]]
        which = own[np.repeat(before[hits[:, 1]], times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)]
        here = np.repeat(np.searchsorted(ends, hits[:, 0]) - piece + 1, times)
        there, low, high = at[which], begins[which], finish[which]
        row = row_of[here]

        def reach(step: int, first: int) -> np.ndarray:
            """How many words beyond the piece agree, up to where the next piece takes over."""
            going, length = np.ones(len(here), bool), np.zeros(len(here), np.int64)
            for i in range(window - piece):
                a, b = here + first + step * i, there + first + step * i
                going &= (b >= low) & (b < high) & (a >= shard.offsets[row]) & (a < shard.offsets[row + 1])
                rows = np.flatnonzero(going)
                going[rows] = shard.words[a[rows]] == shard.words[b[rows]]
                length += going
            return length

        left, right = reach(-1, -1), reach(1, piece)
        # Windows that hold the piece lie within the words that agree around it.
        windows = np.maximum(left + piece + right - window + 1, 0)
        inner = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
        yield np.repeat(here - left, windows) + inner, np.repeat(there - left, windows) + inner


def remove_repeats(documents: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Each document without the words inside windows that a document with a smaller doc_id has too.

    ``documents`` has text and a whole-numbered doc_id; other columns are
    ignored. Words are what lies between white space, compared exactly.
    Windows are judged on the texts as given, not on what is left of them.
    Returns one row for each input row: doc_id, n_words, n_removed and text,
    the kept words joined by one space. A null or empty text has no words, one
    shorter than a window keeps all. Rows that repeat a doc_id count as one
    document, and a missing doc_id comes after all others. Windows are told
    apart by 64-bit hashes.
    """
    bytes_in_all = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    key = F.xxhash64("doc_id", "text")
    shard = F.pmod(key, F.lit(bytes_in_all // SHARD_BYTES + 1)).cast("int")
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", key.alias("key"), shard.alias("shard")).groupBy("shard")

    def prints(table: pa.Table) -> pa.Table:
        own = Shard(table)
        at, hashes = fingerprints(own.words, own.offsets, window)
        return own.distinct(hashes, at, table["shard"][0].as_py())

    def windows(table: pa.Table, known: pa.Table) -> pa.Table:
        own = Shard(table)
        at, hashes = fingerprints(own.words, own.offsets, window)
        at = at[np.isin(hashes, known["hash"].to_numpy().view(np.uint64))]
        every = gram_hashes(own.words, window)
        near = _marked(np.maximum(at - (window - GRAM_WORDS), 0), np.minimum(at + 1, len(every)), len(every))
        places = np.flatnonzero(near & whole(own.offsets, len(every), window)) if len(every) else np.empty(0, np.int64)
        return own.distinct(every[places], places, table["shard"][0].as_py())

    def kept(table: pa.Table, phrases: pa.Table) -> pa.Table:
        own = Shard(table)
        texts = [(t or "").encode().split() for t in own.rows["text"].to_pylist()]
        removed = np.zeros(len(own.words), bool)
        if len(phrases):
            phrases = phrases.sort_by("place")
            places, first = phrases["place"].to_numpy().astype(np.int64), phrases["first"].to_numpy()
            lines = b"\n".join(b" " + b" ".join(words) + b" " for words in texts)
            for here, there in located(own, lines, places, window):
                here = here[first[np.searchsorted(places, there)] < own.ids[here]]
                removed |= _marked(here, here + window, len(removed))
        out = []
        for words, a, b in zip(texts, own.offsets, own.offsets[1:]):
            gone = removed[a:b]
            out.append(b" ".join([w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words).decode())
        n_removed = np.diff(np.concatenate([[0], np.cumsum(removed)])[own.offsets])
        return pa.table([own.rows["doc_id"], pa.array(np.diff(own.offsets)), pa.array(n_removed), pa.array(out, pa.string())], ["doc_id", "n_words", "n_removed", "text"])

    shared = _shared(rows.applyInArrow(prints, _FOUND)).select("shard", "hash")
    candidates = rows.cogroup(shared.groupBy("shard")).applyInArrow(windows, _FOUND)
    phrases = _shared(candidates).where("first < high").select("shard", "place", "first")
    return rows.cogroup(phrases.groupBy("shard")).applyInArrow(kept, "doc_id long, n_words long, n_removed long, text string")


def without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without the passages of 13 words that an earlier one has."""
    found = remove_repeats(table(spark, base, "documents"))
    return found.withColumn("kept_sha256", F.sha2("text", 256)).drop("text")
