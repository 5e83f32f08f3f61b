import math
from collections import Counter

import pytest

from tickflow.llm.language_id import document_languages, identify, train


def test_held_out_accuracy(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{base}/documents.parquet").collect()}
    held = [r for r in document_languages(spark, base).collect() if r.held_out and truth[r.doc_id]]
    assert len(held) > 200
    assert sum(r.lang_pred == truth[r.doc_id] for r in held) / len(held) > 0.97
    assert all(0 <= r.score <= 1 for r in held)


def test_unseen_words_and_odd_rows(spark):
    rows = [("the thing with whiskers", "en")] * 5 + [("der Hund und die Katzen", "de")] * 5 + [(None, "fr"), ("text", None)]
    model = train(spark.createDataFrame(rows, "text string, lang string"))
    assert model.languages == ["de", "en"]
    texts = [(1, "whisking withers"), (2, "Hunden"), (3, None), (4, "12 !? ½"), (5, ""), (None, "the " * 9000), (7, "漢字")]
    frame = spark.createDataFrame([(*t, "?") for t in texts], "doc_id long, text string, score string")
    got = {r.doc_id: r.lang_pred for r in identify(frame, model).collect()}
    assert got == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und", None: "en", 7: got[7]}
    nothing = train(frame.selectExpr("text", "CAST(NULL AS string) AS lang"))
    assert {r.lang_pred for r in identify(frame, nothing).collect()} == {"und"}
    assert identify(frame.limit(0), model).collect() == []


def test_scores_match_plain_counts(spark):
    """Every word and letter run counts, also those seen once."""
    rows = [("la casa roja la luna", "es"), ("la maison rouge", "fr"), ("the red house the moon", "en"), ("casa casa", "es")]
    texts = ["la casa", "the lunar rouges", "maisonette", "zzz moon", "la la casa qqq house"]
    cut = lambda word, n: [f"<{word}>"[i : i + n] for i in range(len(word) + 3 - n)]
    words, runs = {v: Counter() for v in ("en", "es", "fr")}, {v: Counter() for v in ("en", "es", "fr")}
    for text, lang in rows:
        words[lang].update(text.split())
        runs[lang].update(run for word in text.split() for n in range(1, 6) for run in cut(word, n))

    def weight(counts, item, kind, lang):
        alike = {i for c in counts.values() for i in c if kind(i) == kind(item)}
        return math.log((counts[lang][item] + 0.5) / sum(counts[lang][i] + 0.5 for i in alike))

    def word_weight(word, lang):
        if any(word in c for c in words.values()):
            return weight(words, word, lambda i: 0, lang)
        for n in range(min(5, len(word) + 2), 0, -1):
            known = [r for r in cut(word, n) if any(r in c for c in runs.values())]
            if known:
                return sum(weight(runs, r, len, lang) for r in known) / len(known)
        return 0.0

    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.text: r for r in identify(frame, train(spark.createDataFrame(rows, "text string, lang string"))).collect()}
    for text in texts:
        total = {lang: sum(word_weight(w, lang) for w in text.split()) for lang in words}
        best = max(total, key=total.get)
        assert got[text].lang_pred == best
        assert got[text].score == pytest.approx(1 / sum(math.exp(t - total[best]) for t in total.values()), rel=1e-4)
