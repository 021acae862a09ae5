"""Approximate nearest neighbours by multiprobe hashing.

Each of several tables cuts space along random directions into buckets of equal
width (p-stable hashing). A query visits its own bucket and then the perturbed
buckets most likely to hold its neighbours, in the order of the squared distance
to their borders. Candidates of all tables are ranked by their exact distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class HashPlan:
    """``directions`` per table, bucket ``width`` in units of the vectors' root mean square norm, ``probes`` per table."""

    tables: int = 8
    directions: int = 6
    width: float = 2.0
    probes: int = 32
    #: Vectors that one task compares with a query at a time; fuller buckets are sliced.
    slice_rows: int = 20_000


#: One bucket for all: an exact scan, sliced like any other bucket.
EVERYTHING = HashPlan(tables=1, directions=0, probes=1)

FOUND = "query_id long, vec_id long, score double"


def perturbations(inside: np.ndarray, probes: int) -> list[np.ndarray]:
    """Steps to neighbouring buckets in the estimated order of success, no step first.

    ``inside`` is the query's place in its bucket along each direction, 0 to 1.
    """
    m = len(inside)
    out = [np.zeros(m, np.int64)]
    moves = sorted([(x * x, i, -1) for i, x in enumerate(inside)] + [((1 - x) ** 2, i, 1) for i, x in enumerate(inside)])
    heap = [(moves[0][0], (0,))] if moves else []
    while heap and len(out) < probes:
        score, chosen = heappop(heap)
        if len({moves[c][1] for c in chosen}) == len(chosen):
            step = np.zeros(m, np.int64)
            for c in chosen:
                step[moves[c][1]] = moves[c][2]
            out.append(step)
        last = chosen[-1]
        if last + 1 < len(moves):
            heappush(heap, (score + moves[last + 1][0], (*chosen, last + 1)))
            heappush(heap, (score + moves[last + 1][0] - moves[last][0], (*chosen[:-1], last + 1)))
    return out


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, plan: HashPlan = HashPlan(),
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` nearest found for every row where ``is_query`` holds: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``score`` is the Euclidean distance in double precision; ties go to the
    smaller id, and a row is never its own neighbour. Vectors that are null, zero
    or hold null or non-finite components take no part, nor do those of another
    length than most. Of rows with the same id the nearest counts. Queries whose
    buckets hold fewer than ``k`` vectors are compared with all vectors.
    """
    values = F.col(vector_col).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col(id_col).cast("long").alias("vec_id"), values.alias("v"), is_query.alias("asks")).where(
        finite & F.exists("v", lambda x: x != 0) & F.col("vec_id").isNotNull()
    )
    size, norm2, rows = usable.agg(
        F.mode(F.size("v")), F.avg(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)), F.count(F.lit(1))
    ).first()
    usable = usable.where(F.size("v") == F.lit(size or 0))
    scale = float(norm2 or 1) ** 0.5
    asked = usable.where("asks")
    found = _search(usable, asked, plan, k, size or 0, scale, rows)
    ranked = found.dropDuplicates(["query_id", "vec_id"]).withColumn(
        "rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    ).where(F.col("rank") <= k)
    full = ranked.where(F.col("rank") == min(k, max(1, rows - 1))).select(F.col("query_id").alias("vec_id"))
    rest = _search(usable, asked.join(full, "vec_id", "left_anti"), EVERYTHING, k, size or 0, scale, rows)
    again = rest.dropDuplicates(["query_id", "vec_id"]).withColumn(
        "rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    ).where(F.col("rank") <= k)
    whole = ranked.join(full.withColumnRenamed("vec_id", "query_id"), "query_id", "left_semi")
    return whole.unionByName(again).select("query_id", "rank", "vec_id", "score")


def _search(vectors: DataFrame, queries: DataFrame, plan: HashPlan, k: int, size: int, scale: float, rows: int) -> DataFrame:
    """Up to ``k`` nearest of each query from each group of buckets that it visits."""
    random = np.random.default_rng(7)
    lines = random.normal(size=(plan.tables, size, plan.directions)) / (plan.width * scale)
    shift = random.random((plan.tables, plan.directions))

    def places(batch: pd.DataFrame) -> np.ndarray:
        v = np.array(batch["v"].tolist(), np.float64).reshape(len(batch), size)
        return np.einsum("nd,tdm->ntm", v, lines) + shift

    def bucket(cells: np.ndarray) -> np.ndarray:
        return (cells * 1_000_003 ** np.arange(plan.directions)).sum(-1)

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            buckets = bucket(np.floor(places(batch)).astype(np.int64))
            for t in range(plan.tables):
                yield pd.DataFrame({"t": t, "bucket": buckets[:, t], "id": batch["vec_id"], "v": batch["v"]})

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for place, id_, v in zip(places(batch), batch["vec_id"], batch["v"]):
                own = np.floor(place).astype(np.int64)
                for t in range(plan.tables):
                    steps = np.array(perturbations(place[t] - own[t], plan.probes))
                    yield pd.DataFrame({"t": t, "bucket": bucket(own[t] + steps), "id": id_, "v": [v] * len(steps)})

    schema = "t int, bucket long, id long, v array<double>"
    indexed = vectors.select("vec_id", "v").mapInPandas(index, schema)
    slices = indexed.groupBy("t", "bucket").agg(F.ceil(F.count(F.lit(1)) / plan.slice_rows).cast("int").alias("slices"))
    groups = F.lit(max(1, rows * plan.tables // plan.slice_rows))
    dealt = indexed.join(slices, ["t", "bucket"]).withColumn("slice", F.pmod(F.xxhash64("id"), "slices").cast("int"))
    probed = queries.select("vec_id", "v").mapInPandas(probe, schema).join(slices, ["t", "bucket"])
    probed = probed.withColumn("slice", F.explode(F.expr("sequence(0, slices - 1)")))
    cell = F.xxhash64("t", "bucket", "slice")
    dealt, probed = (x.select(cell.alias("cell"), F.pmod(cell, groups).alias("g"), "id", "v") for x in (dealt, probed))

    def rank(held: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        held = held.sort_values("cell", ignore_index=True)
        ids, cells = held["id"].to_numpy(), held["cell"].to_numpy()
        v = np.array(held["v"].tolist(), np.float64).reshape(len(held), size)
        out = []
        for query, own in asked.groupby("id"):
            lows, highs = (np.searchsorted(cells, own["cell"].to_numpy(), side) for side in ("left", "right"))
            at = np.concatenate([np.arange(a, b) for a, b in zip(lows, highs)])
            at = at[ids[at] != query]
            score = np.sqrt(((v[at] - own["v"].iloc[0]) ** 2).sum(1))
            best = np.lexsort((ids[at], score))
            _, once = np.unique(ids[at][best], return_index=True)
            best = best[np.sort(once)[:k]]
            out.append(pd.DataFrame({"query_id": query, "vec_id": ids[at][best], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    return dealt.groupBy("g").cogroup(probed.groupBy("g")).applyInPandas(rank, FOUND)
