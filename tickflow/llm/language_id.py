"""Identifies the language of texts: known words first, shorter and shorter runs of letters for others.

A word of the training texts counts by its log frequency in each language. An
unseen word counts by those of its longest letter runs that any training word
has, down to single letters.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.llm.storage import stored, table

WORD = re.compile(r"[^\W\d_]+")
LONGEST_RUN = 5
DOCUMENTS_PER_LANGUAGE = 4000
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Log frequencies by language of words and, by length, of letter runs."""

    languages: list[str]
    words: dict[str, int]
    runs: dict[str, int]
    weights: np.ndarray


class _Weights(dict):
    """Rows of the weight table by word; rows of unseen words are added as they come."""

    def __init__(self, model: LanguageModel) -> None:
        super().__init__(model.words)
        self.model, self.table, self.used = model, model.weights, len(model.weights)

    def __missing__(self, word: str) -> int:
        if self.used == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table[: max(1, self.used)])])
        marked = f"<{word}>"
        for n in range(min(LONGEST_RUN, len(marked)), 0, -1):
            known = [r for i in range(len(marked) - n + 1) if (r := self.model.runs.get(marked[i : i + n])) is not None]
            if known:
                self.table[self.used] = self.model.weights[known].mean(axis=0)
                break
        self[word] = self.used
        self.used += 1
        return self.used - 1

    def trim(self) -> None:
        """Forgets unseen words once they outnumber what a task should hold."""
        if self.used > 2 * len(self.model.weights) + 200_000:
            self.clear()
            self.update(self.model.words)
            self.table, self.used = self.model.weights, len(self.model.weights)


def _letters(words: list[str]) -> bool:
    return any(c.isalpha() for word in words for c in word)


def train(documents: DataFrame, documents_per_language: int = DOCUMENTS_PER_LANGUAGE) -> LanguageModel:
    """Learns from the columns text and lang; rows without either are left out.

    About ``documents_per_language`` texts of each language are used, chosen
    by a hash of the text, which bounds the size of the model. All their words
    and letter runs are kept.
    """
    labelled = documents.where("text IS NOT NULL AND lang IS NOT NULL").select("text", "lang")
    sizes = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    part = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.lit(1e6 * documents_per_language) / F.col("n")
    sample = labelled.join(F.broadcast(sizes) if sizes.count() < 10_000 else sizes, "lang").where(part)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = defaultdict(Counter)
            for text, lang in zip(batch["text"], batch["lang"]):
                found[lang].update(WORD.findall(text.lower()))
            yield pd.DataFrame([(lang, w, n) for lang, words in found.items() for w, n in words.items()], columns=["lang", "item", "n"])

    words = sample.select("text", "lang").mapInPandas(count, "lang string, item string, n long")
    words = stored(words.groupBy("lang", "item").agg(F.sum("n").alias("n")), "language-words")
    marked = F.concat(F.lit("<"), "item", F.lit(">"))
    lengths = F.sequence(F.lit(1), F.least(F.lit(LONGEST_RUN), F.length(marked)))
    cut = lambda n: F.transform(F.sequence(F.lit(1), F.length(marked) - n + 1), lambda i: F.substring(marked, i, n))
    runs = words.select("lang", F.explode(F.flatten(F.transform(lengths, cut))).alias("item"), "n")
    runs = runs.groupBy("lang", "item").agg(F.sum("n").alias("n"))

    languages = sorted(r.lang for r in words.select("lang").distinct().collect())
    tables, places, start = [], [], 0
    for items, by_length in ((words, False), (runs, True)):
        found = items.toArrow()  # stays out of Python objects, as it has a row for each language of an item
        coded = found["item"].combine_chunks().dictionary_encode()
        names = coded.dictionary
        counts = np.zeros((len(names), len(languages)))
        counts[coded.indices.to_numpy(), pc.index_in(found["lang"], pa.array(languages, pa.string())).to_numpy()] = found["n"].to_numpy()
        kind = pc.utf8_length(names).to_numpy() * by_length
        for k in np.unique(kind):
            own = counts[kind == k] + 0.5
            counts[kind == k] = np.log(own / own.sum(axis=0))
        tables.append(counts.astype(np.float32))
        places.append({name.as_py(): i for i, name in enumerate(names, start)})
        start += len(names)
    return LanguageModel(languages, places[0], places[1], np.concatenate(tables))


def identify(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with lang_pred and score, the share of the likeliest language's probability.

    Whole texts count. A null text, one without letters, or a model that has
    learned nothing gives ``und`` with score 0. The new columns replace
    columns of these names.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = shared.value
        weights = _Weights(known)
        for texts in batches:
            out = []
            for text in texts:
                words = WORD.findall(text.lower()) if text else []
                if not known.languages or not _letters(words):
                    out.append((UNKNOWN, 0.0))
                    continue
                rows = list(map(weights.__getitem__, words))
                total = weights.table[rows].sum(axis=0, dtype=np.float64)
                best = int(total.argmax())
                out.append((known.languages[best], float(1 / np.exp(total - total[best]).sum())))
                weights.trim()
            yield pd.DataFrame(out, columns=["lang", "score"])

    found = documents.withColumn("lang_pred", predict("text"))
    return found.withColumn("score", F.col("lang_pred.score")).withColumn("lang_pred", F.col("lang_pred.lang"))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The predicted language of every document; a quarter of them is held out from training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out")
    documents = table(spark, base, "documents").select("doc_id", "text", "lang", held_out)
    model = train(documents.where("NOT held_out"))
    return identify(documents.select("doc_id", "held_out", "text"), model).drop("text")
