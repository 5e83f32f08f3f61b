import hashlib
import math
import random
import re
import zlib
from collections import Counter

from tickflow.llm import resampling
from tickflow.llm.resampling import benchmark_like_documents, nth_largest, resample, resampled_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall("".join(c.lower() if c < "\x80" else c for c in text or ""))
    runs = [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(r.encode()) % 10_000 for r in runs]


def by_hand(documents, target):
    """Scores and sorts all documents in plain Python; rows are (doc_id, n_features, weight, score, rank)."""
    found = [(i, *features(text)) for i, text in documents]
    s, t = Counter(b for _, _, own in found for b in own), Counter(b for text in target for b in features(text)[1])
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    rows = []
    for i, n, own in found:
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, own))
        rows.append((n, i, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    order = sorted((r for r in rows if r[0] >= 20), key=lambda r: (-r[4], r[1]))
    ranks = {r[1]: k for k, r in enumerate(order[: 5 * len(order) // 100], 1)}
    return sorted((*r[1:], ranks.get(r[1])) for r in rows)


def test_stored_documents(spark, small):
    documents = [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()]
    target = [r.text for r in spark.read.parquet(f"{small}/benchmark.parquet").collect()]
    assert sorted(map(tuple, benchmark_like_documents(spark, small).collect())) == by_hand(documents, target)


def test_odd_texts(spark):
    rng = random.Random(8)
    texts = [None, "", " \n", "-", "one", "One TWO", "é É x", "a" * 700 + " " + "b" * 300, "tail", "joined"]
    texts += [" ".join(rng.choice(["a", "B", "c9", "ñandú", "-", "x" * 300]) for _ in range(rng.randrange(60))) for _ in range(300)]
    documents = list(enumerate(texts))
    frame = spark.createDataFrame([(*d, 1, 2) for d in documents], "doc_id long, text string, rank int, score int")
    target = spark.createDataFrame([("a b a",), (None,), ("ñandú",)], "text string")
    found = resample(frame.repartition(3), target)
    assert sorted(tuple(r)[:1] + tuple(r)[2:] for r in found.collect()) == by_hand(documents, ["a b a", None, "ñandú"])
    taken = resampled_documents(frame, target)
    assert taken.columns == frame.columns and taken.count() == found.where("rank IS NOT NULL").count()


def test_repeated_and_missing_ids(spark):
    rows = [(1, "w " * 30)] * 90 + [(None, "v " * 30)] * 10
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = resample(frame, frame.limit(0)).collect()
    assert len(found) == 100 and sorted(r.rank for r in found if r.rank) == [1, 2, 3, 4]
    assert {r.score for r in found if r.doc_id is None} == {None}
    assert resample(frame.limit(0), frame).collect() == []


def test_cutoff_among_ties(spark, monkeypatch):
    rng = random.Random(3)
    values = [rng.choice([5, 6]) for _ in range(3000)] + [rng.randrange(-500, 500) for _ in range(2000)]
    frame = spark.createDataFrame([(v,) for v in values], "score long")
    ordered = sorted(values, reverse=True)
    for limit in (100_000, 15):  # the second narrows the bracket in several steps
        monkeypatch.setattr(resampling, "SORTED_SCORES", limit)
        for n in (1, 250, 2600, 5000):
            assert nth_largest(frame, n) == ordered[n - 1]
