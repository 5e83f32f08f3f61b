import random
import re

import numpy as np

from tickflow.llm.components import components
from tickflow.llm.near_duplicates import estimate, near_duplicates, rare_shingle_pairs, sketch, without_near_duplicates


def by_hand(docs, size):
    """Compares all pairs of sets and merges groups."""
    sets = {}
    for i, text in docs:
        words = re.findall("[^\x20\x09-\x0d]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        n = min(size, len(words))
        sets[i] = {tuple(words[j : j + n]) for j in range(len(words) - n + 1)} if n else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    return sorted((i, len(sets[i]), group[i]) for i in sets)


def documents():
    """Made-up texts: copies, chains of small edits, short and odd ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(3))
    texts = [None, "", " \t", "one", "ONE", "one two", "x y", "a b c d e", "a b c d e f"]
    for length in (6, 12, 40, 200, 700):
        for _ in range(4):
            text = [word() for _ in range(length)]
            for _ in range(12):
                texts.append(" ".join(text))
                for _ in range(max(1, length // 40)):
                    text[rng.randrange(length)] = word()
    texts += texts[20:30] + ["same " * 4000]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_groups_match_all_pairs(spark):
    docs = documents()
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, component long")
    got = near_duplicates(frame, shingle_words=2).collect()
    assert sorted(tuple(r) for r in got) == by_hand(docs, 2)


def test_one_of_each_group_stays(spark):
    text = "a b c d e f g h"
    rows = [(3, text, "x"), (2, text, "y"), (None, text, "z"), (None, None, "w"), (9, "", "v")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, node string")
    left = without_near_duplicates(frame)
    assert left.columns == frame.columns
    assert sorted(r.node for r in left.collect()) == ["v", "w", "y", "z"]
    assert near_duplicates(frame.limit(0)).collect() == []


def test_estimates_are_close():
    rng = np.random.default_rng(3)
    for size in (30, 300, 5000):
        for share in (0.5, 0.8, 0.95):
            common = int(2 * size * share / (1 + share))
            pairs = []
            for _ in range(40):
                pool = rng.integers(0, 1 << 63, 2 * size, dtype=np.uint64) * np.uint64(2)
                pairs.append((sketch(np.unique(pool[:size])), sketch(np.unique(pool[size - common : 2 * size - common]))))
            one, other = (np.array(x) for x in zip(*pairs))
            assert abs(estimate(one, other).mean() - common / (2 * size - common)) < 0.04


def test_components_of_chains(spark):
    links = [(i, i + 1) for i in range(30) if i != 11] + [(50, 40), (50, 45), (7, 7)]
    got = dict(components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 if i < 12 else 12 for i in range(31)} | {40: 40, 45: 40, 50: 40}


def test_rare_shingles_find_every_similar_pair(spark):
    """Random sets around a few common ones, some just at the threshold."""
    rng = random.Random(8)
    sets = {}
    for size in (1, 4, 5, 9, 40, 90, 300):
        for base in ([rng.randrange(1 << 40) for _ in range(size)] for _ in range(2)):
            for _ in range(25):
                kept = rng.sample(base, size - rng.randrange(size // 5 + 1))
                sets[len(sets)] = set(kept) | {rng.randrange(1 << 40) for _ in range(rng.randrange(size // 6 + 1))}
    group = {i: i % 7 for i in sets}
    similar = {
        (a, b)
        for a in sets
        for b in sets
        if a < b and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])
    }
    nodes = spark.createDataFrame(list(group.items()), "node long, component long")
    hashes = spark.createDataFrame([(i, list(s)) for i, s in sets.items()], "doc_id long, hashes array<long>")
    found = {tuple(r) for r in rare_shingle_pairs(nodes, hashes, 80).collect()}
    assert len(similar) > 500 and similar <= found
    assert all(group[a] != group[b] for a, b in found)


def test_tiny_sets_at_the_threshold_are_linked(spark):
    """Texts of five words and the same with a sixth share 4 of 5 shingles, exactly 80 %."""
    rng = random.Random(6)
    rows = []
    for i in range(1500):
        words = [f"{rng.randrange(1 << 40):x}" for _ in range(6)]
        rows += [(2 * i, " ".join(words[:5])), (2 * i + 1, " ".join(words))]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=2).collect()
    assert len(found) == 3000
    assert [r.doc_id for r in found if r.component_id != r.doc_id - r.doc_id % 2] == []
