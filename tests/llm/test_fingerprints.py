import random

from pyspark.sql import functions as F

from tickflow.llm.fingerprints import document_frequencies, fingerprint, lexicon, likeness


def test_likeness_follows_common_terms(spark):
    rng = random.Random(3)
    pool = [f"t{i}" for i in range(4000)]
    rows = []
    for size in (10, 100, 1500):
        for share in (0.0, 0.5, 0.9, 1.0):
            for _ in range(30):
                both = rng.sample(pool, 2 * size)
                kept = int(size * share)
                rows.append((size, share, " ".join(both[:size]), " ".join(reversed(both[:kept] + both[size : 2 * size - kept]))))
    frame = spark.createDataFrame(rows, "size int, share double, text string, other string")
    terms = lexicon(frame.select("text").unionByName(frame.select(F.col("other").alias("text"))), (0.0, 0.9))
    alike = frame.withColumn("alike", likeness(fingerprint("text", terms), fingerprint("other", terms)))
    for r in alike.groupBy("size", "share").agg(F.avg("alike").alias("mean")).collect():
        assert abs(r["mean"] - r.share / (2 - r.share)) < 0.15


def test_odd_texts(spark):
    texts = [(1, "b A a"), (2, "a b"), (3, None), (4, ""), (5, "?!"), (6, "rare"), (None, "a " * 9000 + "b")]
    frame = spark.createDataFrame([(*t, "x") for t in texts], "doc_id long, text string, term string")
    counts = document_frequencies(frame)
    assert sorted(r.n for r in counts.collect()) == [1, 3, 3]
    found = {r.doc_id: r.f for r in frame.withColumn("f", fingerprint("text", lexicon(frame, (0.2, 0.9)))).collect()}
    assert found[1] == found[2] == found[None]
    assert found[3] == found[4] == found[5] != found[6]
    assert frame.limit(0).withColumn("f", fingerprint("text", lexicon(frame.limit(0)))).collect() == []


def test_copies_count_once(spark):
    """A text that makes up a third of all rows keeps its terms in the lexicon."""
    rng = random.Random(7)
    pool = [f"t{i}" for i in range(400)]
    copied = " ".join(pool[:40])
    edited = " ".join(pool[:20] + pool[100:120])
    texts = [copied] * 100 + [" ".join(rng.sample(pool, 40)) for _ in range(199)] + [edited]
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    terms = lexicon(frame)
    assert len(terms.value) == 400
    pair = spark.createDataFrame([(copied, edited)], "text string, other string")
    alike = pair.select(likeness(fingerprint("text", terms), fingerprint("other", terms)).alias("alike")).first().alike
    assert abs(alike - 1 / 3) < 0.2
