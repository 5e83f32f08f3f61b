"""Judges text quality by the perplexity of a language model trained on trusted text.

The model is an interpolated n-gram model with modified Kneser-Ney discounts
over UTF-16 units, so it knows every script and grows with the text. An n-gram
is a number, units in 16 bits each: its last units are the shorter n-gram that
it falls back to, its first ones are its context.

Documents are dealt to shards and gather there once. Spark adds up the n-grams
of the trusted ones and turns them into shares in shards of their own. Each
shard of documents then joins its distinct n-grams with these by shuffle, and
computes the perplexity of every text from what comes back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.storage import stored, table
from tickflow.llm.words import blocks

ORDER = 4
UNIT_BITS = 16
LINE_BREAK = 10
SHARD_BYTES = 1 << 24
#: Shares of the trusted texts of a language below and above which others are rejected.
QUANTILES = (0.001, 0.999)


def _ending(length: int) -> int:
    """The bits of an n-gram's last ``length`` units."""
    return (1 << UNIT_BITS * length) - 1


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each UTF-16 unit with those before it in its text, and the unit offsets of the rows.

    A text begins as after line breaks.
    """
    units = np.frombuffer(data.tobytes().decode().encode("utf-16-le"), np.uint16).astype(np.uint64)
    # A character has one unit, or two if its UTF-8 form has four bytes.
    made = ((data & 0xC0) != 0x80).astype(np.int64) + (data >= 0xF0)
    rows = np.concatenate([[0], np.cumsum(made)])[offsets]
    place = np.arange(len(units)) - np.repeat(rows[:-1], np.diff(rows))
    found = units.copy()
    for back in range(1, ORDER):
        before = np.full(len(units), LINE_BREAK, np.uint64)
        before[back:] = np.where(place[back:] >= back, units[:-back], LINE_BREAK)
        found |= before << np.uint64(UNIT_BITS * back)
    return found, rows


def _blocks(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for _, _, data, offsets in blocks(texts):
        yield grams(data, offsets)


def _column(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def gram_shares(counts: DataFrame) -> DataFrame:
    """The model for ``counts`` (gram, n): size, gram, share and rest.

    ``size`` is the n-gram's length. ``share`` is its discounted part of what
    follows its context, and ``rest`` what is left for shorter n-grams where it
    is the context itself; null if it never is. Shorter n-grams count by how
    many different units they follow.
    """
    levels = level = counts.select(F.lit(ORDER).alias("size"), "gram", "n")
    for size in range(ORDER - 1, 0, -1):
        # Counting n keeps the column, so that Spark sees one and the same table of counts and makes it once.
        shorter = level.groupBy(F.col("gram").bitwiseAND(_ending(size)).alias("gram")).agg(F.count("n").alias("n"))
        level = shorter.select(F.lit(size).alias("size"), "gram", "n")
        levels = levels.unionByName(level)

    tally = levels.groupBy("size").agg(*(F.greatest(F.count_if(F.col("n") == k), F.lit(1)).alias(f"n{k}") for k in (1, 2, 3, 4)))
    once = F.col("n1") / (F.col("n1") + 2 * F.col("n2"))
    off = [k - (k + 1) * once * F.col(f"n{k + 1}") / F.col(f"n{k}") for k in (1, 2, 3)]
    off = F.array(*(F.greatest(F.lit(0.1), F.least(F.lit(float(k)), x)) for k, x in enumerate(off, 1)))
    # One row for each length.
    levels = levels.join(F.broadcast(tally.select("size", off.alias("off"))), "size")
    levels = levels.withColumn("off", F.get("off", F.least(F.col("n"), F.lit(3)).cast("int") - 1))

    # A context is followed by 65,536 different units at most.
    same = Window.partitionBy("size", "context")
    levels = levels.withColumn("context", F.shiftrightunsigned("gram", UNIT_BITS))
    levels = levels.withColumn("total", F.sum("n").over(same)).withColumn("rest", F.sum("off").over(same) / F.col("total"))
    nothing = F.lit(None).cast("double")
    own = F.struct("size", "gram", ((F.col("n") - F.col("off")) / F.col("total")).alias("share"), nothing.alias("rest"))
    context = F.struct((F.col("size") - 1).alias("size"), F.col("context").alias("gram"), nothing.alias("share"), "rest")
    first = F.row_number().over(same.orderBy("gram")) == 1
    model = levels.select(F.when(first, F.array(own, context)).otherwise(F.array(own)).alias("parts")).select(F.inline("parts"))
    # Single precision: they are sent to every shard that has the n-gram.
    return model.groupBy("size", "gram").agg(*(F.max(c).cast("float").alias(c) for c in ("share", "rest")))


def log_probabilities(found: np.ndarray, known: pa.Table) -> np.ndarray:
    """The log probability of each n-gram's last unit after those before it."""
    size = known["size"].to_numpy()
    order = np.lexsort((known["gram"].to_numpy().view(np.uint64), size))
    size, gram = size[order], known["gram"].to_numpy().view(np.uint64)[order]
    share = np.nan_to_num(known["share"].to_numpy()[order].astype(float), nan=0.0)
    rest = np.nan_to_num(known["rest"].to_numpy()[order].astype(float), nan=1.0)

    def look_up(length: int, wanted: np.ndarray, values: np.ndarray, missing: float) -> np.ndarray:
        first, end = np.searchsorted(size, [length, length + 1])
        if first == end:
            return np.full(len(wanted), missing)
        at = np.minimum(np.searchsorted(gram[first:end], wanted), end - first - 1) + first
        return np.where(gram[at] == wanted, values[at], missing)

    chance = np.full(len(found), 2.0**-UNIT_BITS)
    for length in range(1, ORDER + 1):
        own = found & np.uint64(_ending(length))
        context = own >> np.uint64(UNIT_BITS)
        chance = look_up(length, own, share, 0.0) + look_up(length - 1, context, rest, 1.0) * chance
    return np.log(chance)


def with_perplexity(documents: DataFrame, good: DataFrame, columns: list[str]) -> DataFrame:
    """The given ``columns`` of each document and the perplexity of its whole text by unit.

    ``good`` has the doc_id of the trusted documents. Null and empty texts have no perplexity.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    deal = lambda key: F.pmod(F.xxhash64(key), F.lit(size // SHARD_BYTES + 1)).cast("int").alias("shard")
    # Documents without an id are dealt by their text; the others meet the trusted ids.
    held = F.struct(*(documents[c] for c in {*columns, "text", "doc_id"})).alias("row")
    rows = documents.select(held, deal(F.coalesce(documents["doc_id"].cast("string"), documents["text"]))).groupBy("shard")
    trusted = good.select("doc_id", deal(F.col("doc_id").cast("string"))).groupBy("shard")

    def count(docs: pa.Table, ids: pa.Table) -> pa.Table:
        own = docs["row"].combine_chunks()
        texts = own.field("text").filter(pc.is_in(own.field("doc_id"), value_set=ids["doc_id"].combine_chunks()))
        parts = [np.unique(found, return_counts=True) for found, _ in _blocks(texts)] or [(np.empty(0, np.uint64), np.empty(0, np.int64))]
        found, where = np.unique(np.concatenate([g for g, _ in parts]), return_inverse=True)
        n = np.bincount(where, np.concatenate([n for _, n in parts]), len(found)).astype(np.int64)
        return pa.table([_column(found), pa.array(n)], ["gram", "n"])

    def distinct(docs: pa.Table) -> pa.Table:
        parts = [np.unique(found) for found, _ in _blocks(docs["row"].combine_chunks().field("text"))] or [np.empty(0, np.uint64)]
        found = np.unique(np.concatenate(parts))
        sizes, all_grams = [np.full(len(found), ORDER, np.int32)], [found]
        for length in range(ORDER):
            end = np.uint64(_ending(length))
            own = np.unique(np.concatenate([found & end, found >> np.uint64(UNIT_BITS) & end]))
            sizes.append(np.full(len(own), length, np.int32))
            all_grams.append(own)
        grams_found = np.concatenate(all_grams)
        shard = np.full(len(grams_found), docs["shard"][0].as_py(), np.int32)
        return pa.table([pa.array(shard), pa.array(np.concatenate(sizes)), _column(grams_found)], ["shard", "size", "gram"])

    def score(docs: pa.Table, known: pa.Table) -> pa.Table:
        own, out = docs["row"].combine_chunks(), []
        for found, offsets in _blocks(own.field("text")):
            different, where = np.unique(found, return_inverse=True)
            total = np.concatenate([[0], np.cumsum(log_probabilities(different, known)[where])])[offsets]
            with np.errstate(invalid="ignore"):
                out.append(np.exp(-np.diff(total) / np.diff(offsets)))
        perplexity = np.concatenate(out) if out else np.empty(0)
        return pa.table([*(own.field(c) for c in columns), pa.array(perplexity, mask=np.isnan(perplexity))], [*columns, "perplexity"])

    counts = rows.cogroup(trusted).applyInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    wanted = rows.applyInArrow(distinct, "shard int, size int, gram long")
    known = wanted.join(gram_shares(counts), ["size", "gram"])
    schema = documents.select(*(documents[c] for c in columns), F.lit(None).cast("double").alias("perplexity")).schema
    return rows.cogroup(known.groupBy("shard")).applyInArrow(score, schema)


def judge_quality(
    documents: DataFrame, labels: DataFrame, quantiles: tuple[float, float] = QUANTILES, columns: list[str] | None = None
) -> DataFrame:
    """``documents`` with perplexity, least, most and rejected.

    ``labels`` has doc_id and quality; documents with quality 1 are trusted,
    and all of them train the model. A text is rejected if its perplexity
    lies outside the range (``least`` to ``most``) that the given quantiles
    of the trusted texts of its language span; null is a language, and one
    without trusted text is held to the range of all. Null and empty texts
    have no perplexity and are rejected, unless nothing is trusted: then
    nothing is rejected. The new columns replace columns of these names.
    ``columns`` are the documents' columns to return, all by default; doc_id
    and lang always are.
    """
    new = ["perplexity", "least", "most", "rejected"]
    columns = [c for c in documents.columns if c not in new and (columns is None or c in {*columns, "doc_id", "lang"})]
    good = labels.where("quality = 1 AND doc_id IS NOT NULL").select("doc_id").distinct()
    scored = stored(with_perplexity(documents, good, columns), "perplexities")
    # Trusted ids are as many as documents: never sent to every executor.
    trusted = scored.where("perplexity IS NOT NULL").select("doc_id", "lang", "perplexity").join(good.hint("merge"), "doc_id", "left_semi")
    spans = F.percentile_approx("perplexity", F.lit(list(quantiles)), F.lit(10_000))
    ranges = trusted.groupingSets([["lang"], []], "lang").agg(spans.alias("span"), F.grouping("lang").alias("all"))
    ranges = stored(ranges, "perplexity-ranges")
    overall = ranges.where("all = 1").first()
    least, most = overall["span"] if overall and overall["span"] else (None, None)
    own = ranges.where("all = 0").select(F.col("lang").alias("range_lang"), "span")
    judged = scored.join(own, scored["lang"].eqNullSafe(own["range_lang"]), "left")
    judged = judged.withColumn("least", F.coalesce(own["span"][0], F.lit(least).cast("double")))
    judged = judged.withColumn("most", F.coalesce(own["span"][1], F.lit(most).cast("double")))
    outside = F.coalesce(~F.col("perplexity").between(F.col("least"), F.col("most")), F.lit(least is not None))
    return judged.select(*(scored[c] for c in columns), "perplexity", "least", "most", outside.alias("rejected"))


def good_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not rejected, with all their columns."""
    # Other columns may have the names of the new ones.
    names = {c: c if c in ("doc_id", "text", "lang") else f"own_{i}" for i, c in enumerate(documents.columns)}
    kept = judge_quality(documents.withColumnsRenamed(names), labels).where("NOT rejected")
    return kept.select(*(F.col(new).alias(c) for c, new in names.items()))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The perplexity of every document and whether it is rejected."""
    return judge_quality(table(spark, base, "documents"), table(spark, base, "labels"), columns=[])
