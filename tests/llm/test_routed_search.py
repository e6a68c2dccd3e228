import numpy as np
import pytest

from adoption_mart.llm import routed_search as s

SCHEMA = "vec_id long, vector array<double>, score string"


def brute_force(rows, k):
    lengths = {i: np.sqrt((v * v).sum()) for i, v in rows}
    return {(q, rank): (i, pytest.approx(score, abs=1e-12)) for q, v in rows if q % 10 == 0
            for rank, (score, i) in enumerate(sorted(
                (((v * w).sum() / (lengths[q] * lengths[j]), j) for j, w in rows if j != q),
                key=lambda found: (-round(found[0], 12), found[1]))[:k], 1)}


def found(spark, rows, k=5):
    df = spark.createDataFrame([(i, v if v is None else list(map(float, v)), "x") for i, v in rows], SCHEMA)
    return {(r.query_id, r.rank): (r.vec_id, r.score)
            for r in s.nearest_by_cosine(df, df.where("vec_id % 10 = 0"), k).collect()}


def test_finds_at_least_nine_in_ten_neighbours(spark, monkeypatch):
    monkeypatch.setattr(s, "PARTITION", 100)
    monkeypatch.setattr(s, "SAMPLE", 1000)
    monkeypatch.setattr(s, "VECTOR_BLOCK", 50)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 16))
    rows = [(i, centres[i % 12] + rng.normal(scale=0.7, size=16)) for i in range(2000)]
    # A third of all vectors are equal, so their ties lie in many blocks.
    rows += [(2000 + i, rows[3][1]) for i in range(1000)]
    got, want = found(spark, rows), brute_force(rows, 5)
    assert got.keys() == want.keys()
    assert np.mean([got[key] == want[key] for key in want]) > 0.9
    assert got[2500, 1][0] == 3


def test_partitions_are_visited_in_part():
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(16, 8))
    router = s.Router(np.repeat(centres, 100, axis=0) + rng.normal(scale=0.1, size=(1600, 8)), 16, 5)
    assert router.weights.shape == (9, 16) and router.visits < 8


def test_odd_vectors_take_no_part(spark):
    good = [(0, np.array([3.0, 4.0])), (1, np.array([-3.0, 4.0])), (2, np.array([6.0, 8.0])), (10, np.array([0, 1e-30]))]
    odd = [(20, None), (30, []), (40, [0, 0]), (50, [np.nan, 1]), (60, [np.inf, 1]), (70, [1e200, 1]), (80, [1, 2, 3]),
           (None, [1, 1])]
    assert found(spark, good + odd + good[:1]) == brute_force(good, 5)
    assert found(spark, good[:1]) == {} and found(spark, odd[:1]) == {}
