import numpy as np

from tickflow.llm.toxicity import ToxicityModel, document_toxicity, fit, harmless_documents, toxicity, train


def test_held_out_accuracy(spark, data_dir):
    base = f"{data_dir}/sf0.1"
    truth = {r.doc_id: r.toxic for r in spark.read.parquet(f"{base}/labels.parquet").collect()}
    held = [(truth[r.doc_id], r.predicted) for r in document_toxicity(spark, base).collect() if r.held_out and truth.get(r.doc_id) is not None]
    assert sum(t == p for t, p in held) / len(held) > 0.98
    # Some texts labelled toxic consist of one repeated harmless word.
    assert sum(p for t, p in held if t) / sum(t for t, _ in held) > 0.85


def test_swaps_level_the_groups():
    # Feature 0 insults; feature 1 names a group that toxic texts name more often, 2 another group.
    own = [[0, 1]] * 30 + [[1]] * 5 + [[2]] * 40 + [[]] * 25
    swapped = [[0, 2]] * 30 + [[2]] * 5 + [[1]] * 40 + [None] * 25
    toxic = np.array([1] * 30 + [0] * 70)
    free, _ = fit(own, swapped, toxic, 3, indifference=0)
    fair, bias = fit(own, swapped, toxic, 3)
    assert free[1] - free[2] > 0.5 > 0.1 > abs(fair[1] - fair[2])
    assert fair[0] + fair[1] + bias > 0 > fair[1] + bias


def test_scores_match_plain_sums(spark):
    """A feature counts once in a text, however many of its words have it."""
    model = ToxicityModel({"grumb": 2.0, "grum*": 0.5, "walk": -1.0}, -0.25)
    sums = {"Grumb grumbly GRUMB": 2.25, "we walk": -1.25, "grumpy walks": -0.25 + 0.5, "": -0.25, "grumble, walk": -0.75}
    rows = spark.createDataFrame([(t,) for t in sums], "text string").select("text", toxicity("text", model).alias("score"))
    for row in rows.collect():
        assert np.isclose(row.score, 1 / (1 + np.exp(-sums[row.text])))


def test_odd_rows(spark):
    # Made-up texts; "grumb" stands for an insult.
    rows = [(i, "you grumb and women" if i % 2 else "good men walk", i) for i in range(80)]
    rows += [(90, None, 90), (91, "", 91), (92, "fine " * 9000 + "grumbly", 92), (None, "a grumb", 93), (None, "women walk", 94)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(i, i % 2, "x") for i in range(80)] + [(3, 1, "y"), (None, 1, "z"), (90, None, "z"), (500, 0, "z")], "doc_id long, toxic int, text string")
    kept = harmless_documents(frame, labels)
    assert kept.columns == frame.columns
    assert sorted(r.toxic for r in kept.collect()) == [*range(0, 80, 2), 90, 91, 94]
    assert harmless_documents(frame, labels.limit(0)).count() == len(rows)
    assert frame.limit(0).select(toxicity("text", train(frame.limit(0), labels))).collect() == []
