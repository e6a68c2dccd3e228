import random

import pytest
from adoption_mart.llm.mixing import mix_sources, mixed_documents


def plain_targets(sizes, weights, share, most):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), share * sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def test_targets_and_taken_words(spark):
    rng = random.Random(2)
    rows = [(i, "word " * rng.randint(1, 60), rng.choice(["a"] * 6 + ["b", "C", "é", None])) for i in range(3000)]
    rows += [(5000, None, "a"), (5001, "", "empty"), (5002, "word " * 900, "b")]
    docs = spark.createDataFrame([(*row, 0) for row in rows], "doc_id long, text string, source string, size int")
    mix = mix_sources(docs, [3, 1, 2], share=1.5, max_repeats=2)
    got = mix.toPandas().merge(docs.select("doc_id", "source").toPandas(), on="doc_id")
    sizes = {}
    for _, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    want = plain_targets(sizes, [3, 1, 2], 1.5, 2)
    assert len(got) == len(rows) and (got.taken == got["size"] * got.copies).all() and got.copies.max() == 2
    for source, target in want.items():
        part = got[got.source.isna() if source is None else got.source == source]
        assert part.target.iloc[0] == pytest.approx(target) and part.source_size.iloc[0] == sizes[source]
        assert abs(part.taken.sum() - target) <= 0.02 * target + 1
    again = mix_sources(docs.repartition(7), [3, 1, 2], share=1.5, max_repeats=2).toPandas()
    assert dict(zip(again.doc_id, again.taken)) == dict(zip(got.doc_id, got.taken))
    taken = mixed_documents(docs, mix)
    assert taken.columns == docs.columns and taken.count() == got.copies.sum()


def test_few_long_documents_come_near_their_target_in_shuffled_order(spark):
    """Targets lie just above the size of each source, so most second copies are left out."""
    rng = random.Random(5)
    rows = [(1000 * s + i, "word " * rng.randint(1, 1500), f"s{s}") for s in range(6) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(docs, [1], share=1.05, max_repeats=2).toPandas()
    got["source"] = got.doc_id // 1000
    for _, part in got.groupby("source"):
        assert abs(part.taken.sum() - part.target.iloc[0]) <= 0.005 * part.target.iloc[0]
    # Documents taken twice are not longer than others.
    twice = got[got.copies == 2]["size"]
    assert len(twice) > 5 and twice.mean() < 1.5 * got["size"].mean()


def test_odd_tables(spark):
    rows = [(None, "a b", None), (1, "a b", "s"), (1, "a b", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert mix_sources(docs, [1]).count() == 3
    assert mix_sources(docs.limit(0), [1]).count() == 0
    assert {r.taken for r in mix_sources(docs.withColumn("text", docs.text.substr(9, 1)), [1]).collect()} == {0}
