import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickflow.llm import quality
from tickflow.llm.quality import document_quality, good_documents, judge_quality


def units(text):
    """The text's UTF-16 units, as characters."""
    raw = text.encode("utf-16-le")
    return "".join(chr(raw[i] + 256 * raw[i + 1]) for i in range(0, len(raw), 2))


def runs(text):
    padded = "\n\n\n" + units(text)
    return [padded[i : i + 4] for i in range(len(padded) - 3)]


class Recursion:
    """Modified Kneser-Ney by the textbook recursion over dicts of counts."""

    def __init__(self, texts):
        self.levels = {4: Counter(g for text in texts for g in runs(text))}
        for size in (3, 2, 1):
            self.levels[size] = Counter(g[1:] for g in self.levels[size + 1])
        self.off = {}
        for size, level in self.levels.items():
            n1, n2, n3, n4 = (max(1, sum(n == k for n in level.values())) for k in (1, 2, 3, 4))
            y = n1 / (n1 + 2 * n2)
            off = [1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3]
            self.off[size] = [max(0.1, min(k, x)) for k, x in enumerate(off, 1)]
        self.after = {}
        for level in self.levels.values():
            for g, n in level.items():
                self.after.setdefault((len(g), g[:-1]), []).append(n)

    def chance(self, gram):
        if not gram:
            return 1 / 65536
        rest, own = self.chance(gram[1:]), self.after.get((len(gram), gram[:-1]))
        if not own:
            return rest
        off = lambda n: self.off[len(gram)][min(n, 3) - 1] if n else 0
        n = self.levels[len(gram)].get(gram, 0)
        return (n - off(n)) / sum(own) + sum(map(off, own)) / sum(own) * rest

    def perplexity(self, text):
        return math.exp(-sum(math.log(self.chance(g)) for g in runs(text)) / len(runs(text))) if text else None


def test_perplexities_match_the_recursion(spark, monkeypatch):
    rng = random.Random(9)
    words = ["the", "cat", "sat", "É", "日本", "\U0001f600", "on\n", "a", "mat."]
    texts = [" ".join(rng.choices(words, k=rng.randrange(1, 40))) for _ in range(80)] + [None, "", "x", "\uffff\u8000", "zz zz"]
    frame = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)] + [(None, "the cat", "en")], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(83)], "doc_id long, quality int")
    model = Recursion([t for i, t in enumerate(texts[:83]) if i % 3 > 0 and t])
    for size in (1 << 24, 500):  # one shard or several
        monkeypatch.setattr(quality, "SHARD_BYTES", size)
        found = judge_quality(frame.repartition(3), labels).collect()
        assert len(found) == len(texts) + 1
        for r in found:
            assert r.perplexity == (pytest.approx(model.perplexity(r.text), rel=1e-6) if r.text else None)


def test_labelled_quality(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    labels = spark.read.parquet(f"{base}/labels.parquet").join(spark.read.parquet(f"{base}/documents.parquet").where("text <> ''").select("doc_id"), "doc_id")
    found = document_quality(spark, base).join(labels, "doc_id").groupBy("quality").agg(F.avg(F.col("rejected").cast("int")).alias("share"))
    share = {r.quality: r.share for r in found.collect()}
    assert share[0] > 0.75 and share[1] < 0.01


def test_odd_rows(spark):
    good = "plain words in a row of plain words"
    rows = [(i, good + " and so on" * (i % 3), "en", 1) for i in range(30)] + [(50, "#$%&" * 9, "en", 2), (51, None, None, 3), (None, good, None, 4), (53, "", "en", 5), (54, good * 999, "fr", 6)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, perplexity int")
    labels = spark.createDataFrame([(i, 1, "x") for i in [*range(30), 0, 99]] + [(None, 1, "y"), (50, None, "z")], "doc_id long, quality int, text string")
    kept = good_documents(frame, labels)
    assert kept.columns == frame.columns
    assert {r.perplexity for r in kept.collect()} >= {1} and not {2, 3, 5} & {r.perplexity for r in kept.collect()}
    assert judge_quality(frame, labels).count() == len(rows)
    assert good_documents(frame, labels.limit(0)).count() == len(rows)
    assert good_documents(frame.limit(0), labels).collect() == []
