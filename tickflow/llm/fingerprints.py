"""I-Match fingerprints of texts over many small, randomised lexicons.

Only terms within a band of document frequency count. A text's distinct terms
are dealt to random subsets of the lexicon and each subset's terms are hashed
together, so a subset agrees between two texts if both have the same terms of
it. Subsets come in several densities, since one that holds about one term of
a short text holds hundreds of a long one.
"""

from __future__ import annotations

import base64
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tickflow.llm.storage import stored
from tickflow.llm.words import ALPHANUMERIC, blocks, mixed, word_hashes

#: Share of the distinct texts that a term of the lexicon is in. As a text has some
#: hundred distinct terms, the lower end also bounds the lexicon, to some
#: hundred thousand terms for any number of documents.
BAND = (0.001, 0.2)
SUBSETS = 32
#: A term is in one of the subsets of a density with the chance SUBSETS / density.
DENSITIES = (32, 128, 512, 2048, 8192)
#: Share of filled subsets above which a density is too coarse to compare by.
FULL = 0.7
COUNTED_TERMS = 1_000_000


def document_frequencies(documents: DataFrame, copies: Column | None = None) -> DataFrame:
    """term (a hash) and n, the number of documents whose text has it.

    With ``copies``, the number of rows that hold the same text, each row
    counts as that part of a document, so ``n`` is of distinct texts.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(list), 0

        def counted() -> Iterator[pa.RecordBatch]:
            for copies, own in held.items():
                terms, n = np.unique(np.concatenate(own), return_counts=True)
                yield pa.record_batch([pa.array(terms.view(np.int64)), pa.array(n / copies)], ["term", "n"])

        for batch in batches:
            shared = batch.column(1).to_pylist()
            for first, end, data, offsets in blocks(batch.column(0)):
                words, rows = word_hashes(data, offsets, ALPHANUMERIC)
                for i in range(end - first):
                    own = np.unique(words[rows[i] : rows[i + 1]])
                    held[shared[first + i]].append(own)
                    size += len(own)
                if size > 8 * COUNTED_TERMS:
                    yield from counted()
                    held.clear()
                    size = 0
        yield from counted()

    rows = documents.select("text", (F.lit(1) if copies is None else copies).cast("long").alias("copies"))
    # Rounded, since the parts of a text need not add up to exactly one.
    return rows.mapInArrow(count, "term long, n double").groupBy("term").agg(F.round(F.sum("n"), 6).alias("n"))


def lexicon(documents: DataFrame, band: tuple[float, float] = BAND) -> Broadcast:
    """The sorted terms within the band, over all distinct texts.

    A text counts once however many copies it has, so a large group of copies
    can't push its own terms out of the band.
    """
    texts = documents.select(F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    sizes = texts.groupBy("key").agg(F.count("*").alias("copies"))
    total = sizes.count()
    repeated = stored(sizes.where("copies > 1"), "repeated-texts")
    terms = document_frequencies(texts.join(repeated, "key", "left"), F.coalesce("copies", F.lit(1))).where((F.col("n") >= band[0] * total) & (F.col("n") <= band[1] * total))
    found = np.sort(terms.select("term").toPandas()["term"].to_numpy(np.int64).view(np.uint64))
    return documents.sparkSession.sparkContext.broadcast(found)


def subset_hashes(terms: np.ndarray) -> np.ndarray:
    """Two bytes for each subset of each density; 0 where a text has no term of it."""
    out = np.zeros((len(DENSITIES), SUBSETS), np.uint16)
    for i, density in enumerate(DENSITIES):
        draws = mixed(terms + np.uint64(i + 1))
        subset = (draws % np.uint64(density)).astype(np.int64)
        kept = subset < SUBSETS
        total = np.zeros(SUBSETS, np.uint64)
        np.add.at(total, subset[kept], mixed(draws[kept]))
        filled = np.bincount(subset[kept], minlength=SUBSETS) > 0
        out[i] = np.where(filled, (mixed(total) % np.uint64(65_535)).astype(np.uint16) + 1, 0)
    return out


def fingerprint(text: F.Column | str, terms: Broadcast) -> F.Column:
    """The fingerprint of a whole text, as base64.

    Texts with the same distinct terms have equal fingerprints. A text without
    any term of the lexicon uses all its terms; null, empty and wordless texts
    have the fingerprint of no terms.
    """

    @F.arrow_udf("string")
    def compute(texts: pa.Array) -> pa.Array:
        known, out = terms.value, []
        for first, end, data, offsets in blocks(texts):
            words, rows = word_hashes(data, offsets, ALPHANUMERIC)
            at = np.minimum(np.searchsorted(known, words), max(0, len(known) - 1))
            inside = known[at] == words if len(known) else np.zeros(len(words), bool)
            for i in range(end - first):
                own = words[rows[i] : rows[i + 1]]
                band = own[inside[rows[i] : rows[i + 1]]]
                out.append(base64.b64encode(subset_hashes(np.unique(band if len(band) else own)).tobytes()).decode())
        return pa.array(out, pa.string())

    return compute(F.coalesce(text, F.lit("")))


@F.pandas_udf(DoubleType())
def likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    """The share of subsets that agree, of those with terms in either text, from 0 to 1.

    Coarse densities are left out when they are full, so the share comes near
    that of common terms. Two texts without terms are alike.
    """
    if not len(one):
        return pd.Series([], dtype=float)
    read = lambda s: np.frombuffer(b"".join(map(base64.b64decode, s)), np.uint16).reshape(-1, len(DENSITIES), SUBSETS)
    a, b = read(one), read(other)
    used = (a > 0) | (b > 0)
    fine = used.mean(axis=2) <= FULL
    fine[:, -1] = True
    used &= fine[:, :, None]
    same = (used & (a == b)).sum(axis=(1, 2))
    counted = used.sum(axis=(1, 2))
    equal = (a == b).all(axis=(1, 2))
    return pd.Series(np.where(equal, 1.0, same / np.maximum(counted, 1)))
