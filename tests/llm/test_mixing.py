import random

import numpy as np
import pytest

from tickflow.llm import mixing
from tickflow.llm.mixing import mix_sources, mixed_documents, settle, source_mix, source_targets


def by_hand(sizes):
    """Reshares what is over a limit until no source is above its own."""
    weight = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    total, limited = sum(sizes.values()), {}
    while True:
        free = [s for s in sizes if s not in limited]
        left = total - sum(limited.values())
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if share[s] > 3 * sizes[s]]
        if not over:
            return limited | share
        limited |= {s: 3 * sizes[s] for s in over}


def test_targets_match_resharing(spark):
    rng = random.Random(2)
    for _ in range(4):
        sizes = {s: rng.choice([0, 3, 50, 1000, 40000]) for s in ["b", "a", "é", "Z", None, "zz", ""]}
        frame = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
        got = {r.source: r.target for r in source_targets(frame).collect()}
        assert got == pytest.approx(by_hand(sizes))


def test_settling_keeps_totals():
    rng = np.random.default_rng(1)
    chances, sizes = np.full(500, 0.37), rng.integers(0, 900, 500)
    settled = settle(chances, sizes, rng, land=False)
    assert ((settled > 0) & (settled < 1)).sum() <= 2
    assert settled.sum() == pytest.approx(chances.sum())
    assert settled @ sizes == pytest.approx(chances @ sizes)
    landed = settle(chances, sizes, rng, land=True)
    assert set(landed) == {0, 1}
    assert abs(landed @ sizes - chances @ sizes) <= 1800
    mean = np.mean([settle(chances[:20], sizes[:20], rng, land=True) for _ in range(4000)], axis=0)
    assert np.abs(mean - 0.37).max() < 0.04


def test_mix_comes_near_targets(spark):
    rng = random.Random(4)
    docs = [(i, "w " * rng.randrange(60), rng.choice(["a", "b", "b", "b", "b", "c", None])) for i in range(3000)]
    docs += [(5000, None, "a"), (5001, "", "c"), (5002, "x", "tiny"), (5002, "x", "tiny"), (None, "y " * 9, "b"), (5004, None, "void")]
    frame = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, source string, size int")
    for block in (100, 10_000):
        rows = mix_sources(frame, block=block).collect()
        assert sorted(str((r.doc_id, r.size)) for r in rows) == sorted(str((i, len((t or "").split()))) for i, t, _ in docs)
        assert all(0 <= r.copies <= 3 for r in rows)
        for size, target in {(r.source_size, r.target) for r in rows}:
            taken = sum(r.copies * r.size for r in rows if r.source_size == size)
            assert abs(taken - target) <= 120
        assert sorted(map(str, rows)) == sorted(map(str, mix_sources(frame.repartition(3), block=block).collect()))


def test_small_sources_reach_their_targets(spark, data_dir):
    """About fifty documents each, some of them as long as all others together."""
    taken = {}
    for r in source_mix(spark, f"{data_dir}/sf0.01").collect():
        taken[r.source_size, r.target] = taken.get((r.source_size, r.target), 0) + r.taken
    assert len(taken) > 10
    assert all(abs(words - target) <= 0.02 * target for (_, target), words in taken.items())


def test_only_fractions_are_settled_in_blocks(spark, monkeypatch):
    """Sources due 0, 1 or 3 copies of every document never pass through a block."""
    settler = mixing._settler

    def strict(land):
        settle_block = settler(land)

        def checked(key, rows):
            assert rows["chance"].between(0, 1, inclusive="neither").all()
            return settle_block(key, rows)

        return checked

    monkeypatch.setattr(mixing, "_settler", strict)
    docs = [(i, "w", "short") for i in range(300)] + [(i, None, "void") for i in range(300, 400)] + [(i, "w " * 50, "long") for i in range(400, 600)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string")
    copies = {r.doc_id: r.copies for r in mix_sources(frame, block=50).collect()}
    assert len(copies) == 600
    assert {copies[i] for i in range(300)} == {3} and {copies[i] for i in range(300, 400)} == {0}
    alone = mix_sources(frame.where("source = 'long'"), block=50).collect()
    assert len(alone) == 200 and {r.copies for r in alone} == {1}


def test_mixed_documents_repeat(spark):
    frame = spark.createDataFrame([(i, "w " * 5, s, i) for i, s in enumerate("aaaabbbbbbbbbbbb")], "doc_id long, text string, source string, copies int")
    copies = {r.doc_id: r.copies for r in mix_sources(frame).collect()}
    taken = mixed_documents(frame)
    assert taken.columns == frame.columns
    assert sorted(r.doc_id for r in taken.collect()) == sorted(i for i, n in copies.items() for _ in range(n))
    assert mix_sources(frame.limit(0)).collect() == []
