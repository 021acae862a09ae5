"""Nearest neighbours: recall against brute force, exact scores and odd vectors."""

import numpy as np
from pyspark.sql import functions as F

from tickerflow.llm.neighbours import HashPlan, nearest, perturbations


def brute_force(ids, v, query, k):
    d = np.sqrt(((v - v[ids == query][0]) ** 2).sum(1))
    return [(int(ids[i]), float(d[i])) for i in np.lexsort((ids, d)) if ids[i] != query][:k]


def test_recall_and_scores(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.1/embeddings.parquet")
    rows = table.select("vec_id", "embedding").toPandas()
    ids, v = rows["vec_id"].to_numpy(), np.array(rows["embedding"].tolist(), np.float64)
    got = {}
    for r in nearest(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    hits = 0
    for query, found in got.items():
        expected = brute_force(ids, v, query, 10)
        hits += len({i for i, _ in found} & {i for i, _ in expected})
        assert len(found) == 10 and all(abs(s - np.sqrt(((v[ids == i][0] - v[ids == query][0]) ** 2).sum())) < 1e-12 for i, s in found)
    assert len(got) == 100 and hits >= 0.93 * 1000


def test_sparse_buckets_ties_and_odd_vectors(spark):
    inf, nan = float("inf"), float("nan")
    rows = [(0, [1.0, 0.0]), (1, [5.0, 0.0]), (2, [900.0, 1.0]), (3, [5.0, 0.0]), (4, None), (5, [0.0, 0.0]), (6, [nan, 1.0]), (7, [inf, 1.0]), (8, [None, 1.0]), (9, [1.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, t int")
    got = nearest(table, F.col("vec_id").isin(0, 4, 5, 6), k=10, plan=HashPlan(slice_rows=2, width=0.01)).orderBy("rank").collect()
    assert [(r["query_id"], r["rank"], r["vec_id"]) for r in got] == [(0, 1, 1), (0, 2, 3), (0, 3, 2)]
    assert got[0]["score"] == 4.0
    assert nearest(table.limit(0), F.lit(True)).count() == 0


def test_probes_come_in_order_of_distance():
    inside = np.array([0.1, 0.6, 0.45])
    cost = lambda s: sum((x if d < 0 else 1 - x) ** 2 for x, d in zip(inside, s) if d)
    costs = [cost(s) for s in perturbations(inside, 27)]
    assert costs == sorted(costs) and len(costs) == 27
