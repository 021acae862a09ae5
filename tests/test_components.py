"""Connected components on chains, loops and random graphs."""

import random

from tickerflow.operators.components import connected_components


def expected(edges):
    label = {n: n for e in edges for n in e}
    for _ in label:
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    return label


def test_components(spark):
    rng = random.Random(5)
    chain = [(i, i + 1) for i in range(100, 140)]
    edges = chain + [(3, 3), (1, 2), (2, 1)] + [(rng.randint(200, 300), rng.randint(200, 300)) for _ in range(60)]
    got = connected_components(spark.createDataFrame([*edges, (None, 5)], "a long, b long"))
    assert {r["node"]: r["label"] for r in got.collect()} == expected(edges)


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
