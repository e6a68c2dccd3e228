import hashlib
import random
from collections import Counter

import pytest

from adoption_mart.llm import vector_codes as v


def brute_force(rows, parts, entries, rounds):
    rows = sorted(rows)
    width = len(rows[0][1]) // parts
    cut = [[vector[p * width:(p + 1) * width] for _, vector, _ in rows] for p in range(parts)]
    codebooks = [list(part[:entries]) for part in cut]

    def nearest(point, book):
        return min((sum((a - b) ** 2 for a, b in zip(point, entry)), i) for i, entry in enumerate(book))

    for _ in range(rounds):
        for part, book in zip(cut, codebooks):
            owned = {}
            for point in part:
                owned.setdefault(nearest(point, book)[1], []).append(point)
            for i, points in owned.items():
                book[i] = [sum(xs) // len(points) for xs in zip(*points)]
    found = [[nearest(point, book) for point in part] for part, book in zip(cut, codebooks)]
    errors = [sum(f[i][0] for f in found) for i in range(len(rows))]
    by_label = Counter()
    for (_, _, label), error in zip(rows, errors):
        by_label[label] += error
    digest = hashlib.sha256(",".join(str(x) for book in codebooks for e in book for x in e).encode()).hexdigest()
    return sorted((row[0], "".join(f"{f[i][1]:02x}" for f in found), errors[i], by_label[row[2]], digest)
                  for i, row in enumerate(rows))


@pytest.mark.parametrize("size", [30, 10**6])
def test_matches_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(v, "BLOCK", 150)
    monkeypatch.setattr(v, "LEAF", 4)
    monkeypatch.setattr(v, "EXACT", 1 << 16)
    rng = random.Random(size)
    centres = [[rng.randint(-size, size) for _ in range(8)] for _ in range(12)]
    rows = [(i, [x + rng.randint(-3, 3) for x in rng.choice(centres)], rng.choice(["a", "b", "c"])) for i in range(500)]
    # A third are copies of one vector; the smallest ids hold equal vectors, too.
    rows += [(1000 + i, rows[7][1], "a") for i in range(250)] + [(-1, rows[3][1], "b"), (-2, rows[3][1], "c"), rows[5]]
    odd = [(None, rows[0][1], "a"), (-5, None, "a"), (-5, [], "a"), (-5, [1, None] * 4, "a"), (2000, [1, 2], "a"),
           (-6, [1 << 40] * 8, "a")]
    df = spark.createDataFrame([(*row, 0) for row in rows + odd],
                               "vec_id long, vector array<long>, label string, error int")
    got = v.vector_codes(df, parts=2, entries=16, rounds=3)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 2, 16, 3)


def test_null_labels_are_one_group_and_no_vectors_give_no_rows(spark):
    df = spark.createDataFrame([(1, [0, 0], None), (2, [9, 0], None), (3, [4, 0], 7)],
                               "vec_id long, vector array<long>, label int")
    got = v.vector_codes(df, parts=2, entries=1, rounds=1)
    assert sorted((r.vec_id, r.code, r.error, r.label_error) for r in got.collect()) == [
        (1, "0000", 16, 41), (2, "0000", 25, 41), (3, "0000", 0, 0)]
    assert v.vector_codes(df.limit(0)).count() == 0
