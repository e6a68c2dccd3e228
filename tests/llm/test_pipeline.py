import os

import corpus_pipeline


def test_stages_on_tables(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{root}/labels.parquet").collect()}
    kept = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:3]:
        before, docs = docs, corpus_pipeline.store(stage(spark, docs, root), "test-stage")
        assert docs.columns == before.columns
        assert docs.join(before, docs.columns, "left_anti").isEmpty()
        kept.append(docs.count())
    assert kept == sorted(kept, reverse=True) and len(set(kept)) == 4 and kept[-1] > 0.6 * kept[0]
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    bad = [i for i, quality in labels.items() if quality == 0]
    assert len(ids.intersection(bad)) < 0.1 * len(bad)


def test_unique_documents_without_an_id_or_with_a_shared_one_stay(spark):
    bread = "The baker fills the oven with bread long before the town wakes up and the first people come"
    ships = "Seven old ships lie in the harbour and wait for wind that would carry them over the sea"
    rain = "Rain fell on the hills all night so the river took the wooden bridge away by morning"
    rows = [(None, bread), (None, bread), (1, ships), (1, rain), (2, ships), (None, rain), (1, rain)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.one_of_each(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(None, bread), (1, ships), (1, rain)], key=str)
