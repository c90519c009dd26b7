import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, sf_small):
    raw = docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    counts = []
    for name, stage in corpus_pipeline.STAGES:
        docs = corpus_pipeline.stored(stage(spark, docs, sf_small))
        counts.append(docs.count())
        assert name == "byte-level BPE" or docs.schema.simpleString() == raw.schema.simpleString()
    assert raw.count() > counts[0] >= counts[1] >= counts[2] > counts[3] == counts[4] > raw.count() / 2
    assert docs.columns == ["doc_id", "ids", "text"]


def test_stages_survive_null_rows(spark, sf_small):
    docs = spark.createDataFrame([(None,) * 5, (1, None, "en", "s", 0), (2, "", "en", "s", 0)], "doc_id long, text string, lang string, source string, n_chars long")
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, table, sf_small).count() <= 3
