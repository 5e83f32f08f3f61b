import hashlib
import random
import re

from tickflow.llm import repeats
from tickflow.llm.repeats import remove_repeats, without_repeats


def by_hand(documents, window=13):
    """Looks every window up among those of all documents."""
    texts = [(i, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for i, text in documents]
    late = float("inf")
    first = {}
    for i, words in texts:
        for k in range(len(words) - window + 1):
            run = tuple(words[k : k + window])
            first[run] = min(first.get(run, late), late if i is None else i)
    out = []
    for i, words in texts:
        gone = set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k : k + window])] < (late if i is None else i):
                gone.update(range(k, k + window))
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out, key=str)


def test_stored_documents(spark, small):
    documents = [tuple(r) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect()]
    expected = [(*r[:3], hashlib.sha256(r[3].encode()).hexdigest()) for r in by_hand(documents)]
    assert sorted(map(tuple, without_repeats(spark, small).collect()), key=str) == expected


def test_random_texts_over_many_shards(spark, monkeypatch):
    """Few different words, so that windows recur within and across texts in many ways."""
    monkeypatch.setattr(repeats, "SHARD_BYTES", 3000)
    monkeypatch.setattr(repeats, "AUTOMATON_BYTES", 700)
    rng = random.Random(6)
    phrases = [[rng.choice(["a", "b", "A", "é", "x y"]) for _ in range(rng.randrange(5, 40))] for _ in range(25)]
    texts = [None, "", " \t", "a", "a " * 12, "a " * 13, "a\n" * 14, "a " * 400]
    for _ in range(250):
        texts.append(rng.choice([" ", "\n ", "\x0b"]).join(w for p in rng.choices(phrases, k=rng.randrange(1, 6)) for w in p))
    documents = [(i, text) for i, text in enumerate(texts)] + [(None, texts[50]), (None, texts[50]), (60, texts[9]), (60, texts[9])]
    rng.shuffle(documents)
    frame = spark.createDataFrame([(*d, 0, "x") for d in documents], "doc_id long, text string, shard int, key string")
    assert sorted(map(tuple, remove_repeats(frame).collect()), key=str) == by_hand(documents)
    assert sorted(map(tuple, remove_repeats(frame, window=14).collect()), key=str) == by_hand(documents, 14)
    assert remove_repeats(frame.limit(0)).collect() == []
