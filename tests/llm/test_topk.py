import random

from adoption_mart.llm import topk


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "VECTOR_BLOCK", 60)
    monkeypatch.setattr(topk, "QUERY_BLOCK", 20)
    rng = random.Random(1)
    rows = [(i, [int(rng.gauss(0, 40)) for _ in range(16)], "x") for i in range(300)]
    rows += [(300 + i, rows[i][1], "x") for i in range(40)] + [(400, [0] * 16, "x"), (401, [3, 4], "x")]
    odd = [(402, None, "x"), (403, [], "x"), (404, [1] * 15 + [None], "x"), (None, [1] * 16, "x"), rows[5]]
    df = spark.createDataFrame(rows + odd, "vec_id long, vector array<long>, score string")
    got = {}
    for r in topk.top_k(df, df.where("vec_id % 10 = 0"), 5).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    want = {}
    for q, vector, _ in rows:
        if q % 10 == 0:
            scores = [(-sum(a * b for a, b in zip(vector, other)), i) for i, other, _ in rows
                      if i != q and len(other) == len(vector)]
            want[q] = {n + 1: (i, -s) for n, (s, i) in enumerate(sorted(scores)[:5])}
    assert got == want


def test_few_and_no_candidates(spark):
    df = spark.createDataFrame([(0, [1]), (1, [-2])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in topk.top_k(df, df.where("vec_id = 0"), 5).collect()] == [(0, 1, 1, -2)]
    assert topk.top_k(df.limit(0), df, 5).count() == 0
    assert topk.top_k(df.where("vec_id = 0"), df.where("vec_id = 0"), 5).count() == 0
