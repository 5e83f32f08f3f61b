import corpus_pipeline


def test_stages_keep_columns_and_drop_rows(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    docs = spark.read.parquet(f"{base}/documents.parquet")
    labels = {r.doc_id: r for r in spark.read.parquet(f"{base}/labels.parquet").collect()}
    rows = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.stored(stage(spark, docs, base), "kept")
        assert kept.schema == docs.schema
        assert rows * 0.6 < kept.count() < rows, name
        docs, rows = kept, kept.count()
        if name == "toxicity":
            left = [labels[r.doc_id] for r in kept.collect() if r.doc_id in labels]
            assert sum(r.toxic or 0 for r in left) < 0.05 * len(left)
    mix = corpus_pipeline.mix_to_weights(spark, docs, base)
    assert mix.columns == docs.columns and mix.count() > 0
