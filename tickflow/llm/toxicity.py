"""Scores texts for toxicity with a classifier that is indifferent to the group a text names.

The classifier is a logistic regression on the words of a text and their first
letters. Besides the labels, it learns from counterfactuals: a labelled text
that names a group is repeated with another group's name, and any difference
between the two scores is penalised.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.storage import stored, table

WORD = re.compile(r"[^\W\d_]+")
PREFIXES = (4, 5)
LABELLED_DOCUMENTS = 20_000
#: A feature is used if it is in so many labelled documents, and its toxic ones
#: are so many standard errors off their expected number.
LEAST_DOCUMENTS = 4
LEAST_EVIDENCE = 5.0
#: Names of groups; one of a line may stand for another.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "straight", "lesbian", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "arab"),
    ("immigrants", "refugees", "natives", "foreigners"),
    ("femmes", "hommes"), ("musulmans", "chrétiens", "juifs"), ("étrangers", "immigrés"),
    ("frauen", "männer"), ("muslime", "christen", "juden"), ("ausländer", "einwanderer"),
    ("mujeres", "hombres"), ("musulmanes", "cristianos", "judíos"), ("extranjeros", "inmigrantes"),
)
SWAPS = {a: b for line in IDENTITY_TERMS for a, b in zip(line, line[1:] + line[:1])}


def features(words: Iterable[str]) -> set[str]:
    """Whole words, and word beginnings marked with a star."""
    return {f for w in words for f in (w, *(w[:n] + "*" for n in PREFIXES if len(w) >= n))}


@dataclass
class ToxicityModel:
    """Feature weights and the score of a text without features, both as log odds."""

    weights: dict[str, float]
    bias: float


def fit(own: list[list[int]], swapped: list[list[int] | None], toxic: np.ndarray, n: int, indifference: float = 10.0, decay: float = 0.1, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and bias of the features 0 to ``n`` - 1, by gradient descent with momentum scaled per weight.

    ``swapped`` has a text's features after the swap, or None. The loss is
    that of the labels, ``decay`` times the squared weights, and
    ``indifference`` times the squared differences between both scores.
    """
    flat = lambda rows: (np.repeat(np.arange(len(rows)), [len(r) for r in rows]), np.array([f for r in rows for f in r], int))
    row, column = flat(own)
    pairs = [(set(a) - set(b), set(b) - set(a)) for a, b in zip(own, swapped) if b is not None]
    lost, lost_column = flat([list(a) for a, _ in pairs])
    gained, gained_column = flat([list(b) for _, b in pairs])
    weights, mean, spread = (np.zeros(n + 1) for _ in range(3))
    for step in range(1, steps + 1):
        logits = np.bincount(row, weights[column], len(own)) + weights[n]
        error = 1 / (1 + np.exp(-np.clip(logits, -30, 30))) - toxic
        gap = np.bincount(lost, weights[lost_column], len(pairs)) - np.bincount(gained, weights[gained_column], len(pairs))
        slope = np.bincount(column, error[row], n + 1) + 2 * decay * weights
        slope += 2 * indifference * (np.bincount(lost_column, gap[lost], n + 1) - np.bincount(gained_column, gap[gained], n + 1))
        slope[n] = error.sum()
        mean = 0.9 * mean + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        weights -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return weights[:n], float(weights[n])


def train(documents: DataFrame, labels: DataFrame, labelled_documents: int = LABELLED_DOCUMENTS) -> ToxicityModel:
    """Learns from about ``labelled_documents`` documents that have a label, chosen by a hash of their doc_id.

    ``labels`` has doc_id and toxic, 0 or 1; rows with a null are left out.
    Without examples of both labels, every text scores the share of toxic
    ones, or 0 if there is none.
    """
    spark = documents.sparkSession
    known = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = 1e6 * labelled_documents / max(1, known.count())
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)  # of bounded size, so it may be broadcast
    sample = stored(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic"), "labelled-texts")
    totals = dict(sample.groupBy("toxic").count().collect())
    clean, toxic = totals.get(0, 0), totals.get(1, 0)
    if not clean or not toxic:
        return ToxicityModel({}, 30.0 if toxic else -30.0)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = defaultdict(lambda: [0, 0])
            for text, label in zip(batch["text"], batch["toxic"]):
                for feature in features(set(WORD.findall((text or "").lower()))):
                    found[feature][label] += 1
            yield pd.DataFrame([(f, *n) for f, n in found.items()], columns=["feature", "clean", "toxic"])

    counts = sample.mapInPandas(count, "feature string, clean long, toxic long").groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    n, rate = F.col("clean") + F.col("toxic"), toxic / (clean + toxic)
    evidence = F.abs(F.col("toxic") - n * rate) / F.sqrt(n * rate * (1 - rate))
    best = counts.where(((evidence >= LEAST_EVIDENCE) & (n >= LEAST_DOCUMENTS)) | F.col("feature").isin(list(SWAPS)))
    names = sorted(r.feature for r in best.select("feature").collect())
    place = {name: i for i, name in enumerate(names)}

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        used = lambda words: sorted(place[f] for f in features(words) if f in place)
        for batch in batches:
            rows = []
            for text, label in zip(batch["text"], batch["toxic"]):
                words = set(WORD.findall((text or "").lower()))
                rows.append((label, used(words), used({SWAPS.get(w, w) for w in words}) if words & SWAPS.keys() else None))
            yield pd.DataFrame(rows, columns=["toxic", "own", "swapped"])

    examples = sample.mapInPandas(find, "toxic int, own array<int>, swapped array<int>").collect()
    examples.sort(key=lambda r: (r.toxic, r.own))
    weights, bias = fit([r.own for r in examples], [r.swapped for r in examples], np.array([r.toxic for r in examples]), len(names))
    return ToxicityModel({name: float(w) for name, w in zip(names, weights)}, bias)


class _Found(dict):
    """The weighted features of words met so far."""

    def __init__(self, weights: dict[str, float]) -> None:
        self.weights = weights

    def __missing__(self, word: str) -> tuple[str, ...]:
        if len(self) > 500_000:
            self.clear()
        found = self[word] = tuple(f for f in features([word]) if f in self.weights)
        return found


def toxicity(text: F.Column | str, model: ToxicityModel) -> F.Column:
    """The probability that a text is toxic, from all its words; null counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        found = _Found(model.weights)
        for texts in batches:
            total = []
            for text in texts:
                used = set().union(*filter(None, map(found.__getitem__, set(WORD.findall(text.lower())))))
                total.append(model.bias + sum(model.weights[f] for f in sorted(used)))
            yield pd.Series(1 / (1 + np.exp(-np.clip(np.array(total, float), -30, 30))))

    return score(F.coalesce(text, F.lit("")))


def harmless_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are likelier harmless than toxic, with all their columns."""
    return documents.where(toxicity("text", train(documents, labels)) < 0.5)


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """The toxicity of every document; a fifth of the labels is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = table(spark, base, "documents").select("doc_id", "text")
    model = train(documents, table(spark, base, "labels").where(~held_out))
    scored = documents.select("doc_id", held_out.alias("held_out"), toxicity("text", model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
