import os

from adoption_mart.llm.quality import classify


def test_held_out_accuracy(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{root}/{name}.parquet") for name in ("documents", "labels"))
    decided = classify(docs, labels.where("doc_id % 3 > 0"))
    held_out = decided.join(labels.where("doc_id % 3 = 0"), "doc_id").toPandas()
    good, bad = held_out[held_out.quality == 1], held_out[held_out.quality == 0]
    assert good.keep.mean() > 0.98 and bad.keep.mean() < 0.05


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "b"), (None, "x", "c"), (3, "a b", "d"), (3, "a b", "d")],
                                 "doc_id long, text string, keep string")
    labels = spark.createDataFrame([(3, 1), (4, None), (None, 0)], "doc_id long, quality int")
    assert [r.keep for r in classify(docs, labels).collect()] == [True] * 5
    assert [r.keep for r in classify(docs, labels.limit(0)).collect()] == [True] * 5
    assert classify(docs.limit(0), labels).count() == 0
