"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.session import Workspace


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Each node of ``edges`` (``node``) with the least node of its component (``label``).

    Alternating star contraction: every node points its larger neighbours, then
    itself and its smaller ones, at the least node it sees. Chains shrink
    geometrically, so the number of rounds grows with the logarithm of the
    longest chain. Each round's table is written to the shared folder and the
    one before it removed. Edges with a null end are ignored; a node whose only
    edge is a loop is its own component.
    """
    spark = edges.sparkSession
    work = Workspace(spark, "components")
    pairs = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a is not null and b is not null")
    loops = work.keep(pairs.where("a = b").select(F.col("a").alias("node")).distinct(), "loops")
    # Stored as (larger node, smaller node).
    current = work.keep(pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "0")
    seen, turn = _digest(current), 0
    while seen[0]:
        turn += 1
        around = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(around).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        down = large.where("a <> b").distinct()
        small = _star(down)
        joined = small.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        after = joined.unionByName(small.select("a", F.col("least").alias("b"))).distinct()
        current = work.keep(after, str(turn))
        work.drop(str(turn - 1))
        now = _digest(current)
        if now == seen:
            break
        seen = now
    labels = current.select(F.col("a").alias("node"), F.col("b").alias("label"))
    roots = current.select(F.col("b").alias("node")).unionByName(loops).distinct()
    alone = roots.join(labels, "node", "left_anti")
    return labels.unionByName(alone.select("node", F.col("node").alias("label")))


def _star(edges: DataFrame) -> DataFrame:
    """Edges with the least node among ``a`` and its neighbours."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return edges.join(least, "a")


def _digest(edges: DataFrame) -> tuple:
    """Row count and an order-free sum over the rows, to see when a round changes nothing."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
