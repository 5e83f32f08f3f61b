"""Mixes sources to target weights by balanced sampling of whole documents.

Every document of a source is due the same number of copies, rarely a whole
one. The cube method settles the fractions: three undecided documents at a
time move along the direction that changes neither their number nor their
words until one of them is in or out. What no such move can settle, a few
documents for each block, goes on to the next round in larger company, and
the last few of a source land one by one. If a long one of them takes the source
off its target, others are swapped in or out until it is near again.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickflow.llm.storage import stored, table

MOST_COPIES = 3
BLOCK_DOCUMENTS = 10_000
_EPS = 1e-9


def settle(chances: np.ndarray, sizes: np.ndarray, random: np.random.Generator, land: bool) -> np.ndarray:
    """Moves the chances to 0 or 1, keeping their total and that of chance times size.

    Two of them may stay undecided. With ``land``, these are settled too:
    first keeping the total size alone, then the last one by its chance.
    """
    chances = chances.tolist()
    sizes = sizes.tolist()
    draws = random.random(2 * len(chances) + 2).tolist()

    def move(units: list[int], direction: list[float]) -> list[int]:
        up = min((1 - chances[i] if d > 0 else chances[i]) / abs(d) for i, d in zip(units, direction) if d)
        down = min((chances[i] if d > 0 else 1 - chances[i]) / abs(d) for i, d in zip(units, direction) if d)
        step = up if draws.pop() * (up + down) < down else -down
        for i, d in zip(units, direction):
            chances[i] += step * d
            if chances[i] < _EPS or chances[i] > 1 - _EPS:
                chances[i] = float(round(chances[i]))
        return [i for i in units if 0 < chances[i] < 1]

    active: list[int] = []
    for i, chance in enumerate(chances):
        if 0 < chance < 1:
            active.append(i)
        if len(active) == 3:
            a, b, c = (sizes[k] for k in active)
            scale = max(abs(b - c), abs(c - a), abs(a - b))
            active = move(active, [(b - c) / scale, (c - a) / scale, (a - b) / scale] if scale else [1.0, -1.0, 0.0])
    while land and active:
        pair = active[:2]
        a, b = (sizes[k] for k in pair) if len(pair) == 2 else (0, 0)
        rest = move(pair, [b / max(a, b), -a / max(a, b)]) if a and b else move(pair[:1], [1.0]) + pair[1:]
        active = rest + active[2:]
    return np.array(chances)


def swapped(taken: np.ndarray, sizes: np.ndarray, words: float) -> np.ndarray:
    """``taken`` (0 or 1 for each document) with changes that bring its words nearer to ``words``.

    The longest document that helps goes first, so few of them change.
    """
    taken, error = taken.copy(), taken @ sizes - words
    for i in np.argsort(-sizes, kind="stable").tolist():
        change = sizes[i] * (1 - 2 * taken[i])
        if abs(error + change) < abs(error):
            taken[i], error = 1 - taken[i], error + change
    return taken


def source_targets(sizes: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """source, source_size and target for each source of ``sizes`` (source, size).

    Sources in code point order, null last, weigh 1, 2, 3 and so on in turns
    and share all words by weight. A target stops at ``most_copies`` times its
    source; what is over goes to the others by weight. With the sources in
    order of their limit for each unit of weight, the share of a unit is the
    largest that any split into limited and other sources gives.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sources.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1).withColumn("limit", F.col("source_size") * most_copies)
    everything = Window.partitionBy()
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    later = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    unit = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(earlier), F.lit(0))) / F.sum("weight").over(later)
    shared = weighed.withColumn("unit", unit).withColumn("unit", F.max("unit").over(everything))
    return shared.select("source", "source_size", F.least(F.col("limit").cast("double"), F.col("unit") * F.col("weight")).alias("target"))


def _settler(land: bool) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def settle_block(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["place", "doc_id", "size"], ignore_index=True)
        random = np.random.default_rng([int(key[0]), int(key[1]), len(rows)])
        due, sizes = rows["chance"].to_numpy(), rows["size"].to_numpy()
        settled = settle(due, sizes, random, land)
        rows["chance"] = swapped(settled, sizes, due @ sizes) if land else settled
        return rows

    return settle_block


def mix_sources(documents: DataFrame, most_copies: int = MOST_COPIES, block: int = BLOCK_DOCUMENTS) -> DataFrame:
    """How often the mix takes each document, so that sources come near their targets.

    ``documents`` has doc_id, text and source; other columns are ignored. The
    size of a text is its number of words between white space (null: 0).
    Returns one row for each input row: doc_id, size, source_size and target
    of its source, and copies, ``most_copies`` at most. Reruns agree; rows
    equal in doc_id and size are interchangeable. A source without words has
    target 0 and no copies, and an empty table gives an empty mix.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = stored(documents.select("doc_id", "source", size.alias("size")), "document-sizes")
    targets = source_targets(sizes, most_copies).withColumn("number", F.xxhash64("source"))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    due = sizes.withColumn("number", F.xxhash64("source")).join(targets.drop("source"), "number").withColumn("rate", rate)
    place = F.xxhash64("doc_id", "size")
    due = due.select("doc_id", "size", "source_size", "target", F.abs("number").alias("number"), place.alias("place"), F.floor("rate").alias("sure"), (F.col("rate") - F.floor("rate")).alias("chance"))

    # Sources due a whole number of copies have nothing to settle, whatever their size.
    due = stored(due, "mix-due")
    decided, undecided = [due.where("chance = 0")], due.where("chance > 0")
    while True:
        count = undecided.groupBy("number").agg(F.ceil(F.count("*") / block).alias("blocks"))
        count = stored(count, "mix-blocks")
        last = (count.agg(F.max("blocks")).first()[0] or 1) == 1
        parts = undecided.join(count, "number").withColumn("block", F.pmod("place", "blocks"))
        settled = parts.drop("blocks").groupBy("number", "block").applyInPandas(_settler(last), parts.drop("blocks").schema)
        settled = stored(settled.drop("block"), "mix")
        if last:
            decided.append(settled)
            break
        decided.append(settled.where("chance IN (0, 1)"))
        undecided = settled.where("chance > 0 AND chance < 1")
    mix = decided[0]
    for part in decided[1:]:
        mix = mix.unionByName(part)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("sure") + F.col("chance")).cast("int").alias("copies"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents of the mix with all their columns, each as often as it is taken.

    Rows that share a doc_id, or have none, are taken equally often.
    """
    copies = mix_sources(documents).groupBy(F.col("doc_id").alias("mixed_id")).agg(F.max("copies").alias("copies")).where("copies > 0")
    taken = documents.join(copies, documents["doc_id"].eqNullSafe(copies["mixed_id"]))
    return taken.withColumn("mixed_id", F.explode(F.sequence(F.lit(1), copies["copies"]))).select(*(documents[c] for c in documents.columns))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """Words taken of every document when sources are mixed to weights of 1, 2 and 3."""
    mix = mix_sources(table(spark, base, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
