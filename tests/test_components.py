"""Connected components on small graphs, a long chain among them."""

import random

from adoption_mart.operators.components import connected_components


def test_chain_star_and_odd_edges(spark):
    rng = random.Random(4)
    chain = list(range(100, 400))
    shuffled = rng.sample(range(1000, 1300), 300)
    edges = [*zip(chain, chain[1:]), *zip(shuffled, shuffled[1:]), *[(2000, i) for i in range(2001, 2050)],
             (5, 5), (7, 6), (6, 7), (6, 7), (None, 9), (9, None)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    want = {i: 100 for i in chain} | {i: 1000 for i in shuffled} | {i: 2000 for i in range(2000, 2050)}
    assert got == want | {5: 5, 6: 6, 7: 6}
    assert connected_components(df.limit(0)).count() == 0
