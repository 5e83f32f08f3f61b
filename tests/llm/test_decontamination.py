import re

from tickflow.llm.decontamination import find_benchmark_text, without_benchmark_text

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words_of(text):
    return WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def by_hand(docs, items):
    """Compares every window with every position."""
    out = []
    for _, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item, passage in items:
            own = words_of(passage)
            n = min(10, len(own))
            for i in range(len(own) - n + 1 if n else 0):
                for j in range(len(words) - n + 1):
                    if words[j : j + n] == own[i : i + n]:
                        hit.update(range(j, j + n))
                        found.add(str(item))
        out.append((len(words), len(hit), sorted(found)))
    return out


def test_matches_every_window(spark):
    # Made-up passages: overlaps, short items, ties and odd characters.
    letters = [chr(97 + i % 26) * (1 + i % 3) for i in range(40)]
    passage = " ".join(letters)
    items = [(1, passage), (2, "Über alles, 3 things"), (3, None), (4, ""), (5, "a " * 25), (1, "zz-top is here"), (7, "only")]
    docs = [
        (1, "x y " + " ".join(letters[5:16]).upper() + " z"),
        (2, " ".join(letters[5:14]) + " stop"),
        (3, "über ALLES 3\tthings... Über alles 3 things"),
        (4, None),
        (5, ""),
        (6, "a, " * 31 + "b"),
        (7, passage + " gap " + passage),
        (7, passage + " gap " + passage),
        (None, "ZZ top!is\nhere only"),
        (9, "only" + " word" * 3000 + " only"),
        (10, "ÜBER alles 3 things"),
    ]
    got = find_benchmark_text(
        spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, item_id string"),
        spark.createDataFrame(items, "item_id long, text string"),
    ).collect()
    key = lambda r: str(r)
    want = [(d[0], *w) for d, w in zip(docs, by_hand(docs, items))]
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in got), key=key) == sorted(want, key=key)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit) for r in find_benchmark_text(docs, none).collect()] == [(2, 0)]
    assert find_benchmark_text(docs.limit(0), none).collect() == []


def test_removal_keeps_clean_rows_and_columns(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(None, passage, "a"), (None, "clean", "b"), (3, None, "c")], "doc_id long, text string, text_key string")
    left = without_benchmark_text(docs, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert left.columns == docs.columns
    assert sorted(r.text_key for r in left.collect()) == ["b", "c"]
