"""Companies of one sector whose business descriptions are most alike.

Descriptions become weighted words (term frequency times inverse document
frequency). The companies of a sector are dealt into blocks, and each pair of
blocks is one group whose similarities are matrix products in numpy. Only each
company's best peers leave a group, and a group holds at most about two blocks
of descriptions, so neither grows with the sector.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PEER_SCHEMA = "symbol string, peer string, similarity double"
# Words whose weights are held as a dense matrix at a time.
WORDS_AT_ONCE = 4096


def company_peers(kpis: DataFrame, peers: int = 5, block_size: int = 512) -> DataFrame:
    """For each company, up to ``peers`` others of exactly its sector, by cosine similarity of their descriptions.

    Words are runs of letters in lower case. Companies without a description take
    no part; those without a sector count towards the words' weights only. Peers
    share some word that not every description has; equal similarities go by symbol.
    """
    described = kpis.where("description is not null").select("symbol", "sector", "description")
    placed = _weighted_words(described).join(_blocks(described, block_size), "sector")
    placed = placed.withColumn("block", F.pmod(F.xxhash64("symbol"), F.col("blocks")).cast("int"))
    # A block meets itself and every other block of its sector, in a group named by the lower and the higher number.
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0), (F.col("blocks") - 1).cast("int"))))
    met = met.select("*", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    near = met.groupBy("sector", "low", "high").applyInPandas(_best_in_blocks(peers), PEER_SCHEMA)
    rank = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("similarity"), "peer"))
    return near.withColumn("rank", rank).where(F.col("rank") <= peers).select("symbol", "rank", "peer", "similarity")


def _blocks(described: DataFrame, block_size: int) -> DataFrame:
    """Into how many blocks each sector is dealt."""
    return described.groupBy("sector").agg(F.ceil(F.count(F.lit(1)) / block_size).alias("blocks"))


def _weighted_words(described: DataFrame) -> DataFrame:
    """Each company's distinct words with their weights; words that every description has weigh nothing and are left out."""
    found = F.transform(F.regexp_extract_all("description", F.lit(r"(\p{L}+)")), F.lower)
    counted = described.select("symbol", "sector", F.explode(found).alias("word")).groupBy("symbol", "sector", "word").agg(F.count(F.lit(1)).alias("times"))
    companies = described.select(F.count(F.lit(1))).scalar()
    rarity = counted.groupBy("word").agg(F.log(companies / F.count(F.lit(1))).alias("rarity")).where("rarity > 0")
    weighted = counted.join(rarity, "word").select("symbol", "sector", "word", (F.col("times") * F.col("rarity")).alias("weight"))
    return weighted.groupBy("symbol", "sector").agg(F.collect_list(F.struct("word", "weight")).alias("w")).select(
        "symbol", "sector", F.col("w.word").alias("words"), F.col("w.weight").alias("weights")
    )


def _best_in_blocks(peers: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        # In order of symbols, so that a stable sort settles ties.
        group = group.sort_values("symbol", ignore_index=True)
        similar = _similarities(group["words"], group["weights"])
        block = group["block"].to_numpy()
        if group["low"].iloc[0] != group["high"].iloc[0]:
            # Companies of one block have met in that block's own group.
            similar[block[:, None] == block[None, :]] = 0
        np.fill_diagonal(similar, 0)
        best = np.argsort(-similar, axis=1, kind="stable")[:, :peers]
        values = np.take_along_axis(similar, best, axis=1)
        row, rank = np.nonzero(values > 0)
        symbols = group["symbol"].to_numpy()
        return pd.DataFrame({"symbol": symbols[row], "peer": symbols[best[row, rank]], "similarity": values[row, rank]})

    return run


def _similarities(words: pd.Series, weights: pd.Series) -> np.ndarray:
    """Cosine similarity of all rows with each other, to nine decimals."""
    n = len(words)
    row = np.repeat(np.arange(n), words.str.len())
    weight = np.concatenate(weights.to_numpy())
    word, distinct = pd.factorize(np.concatenate(words.to_numpy()))
    order = np.argsort(word, kind="stable")
    row, weight, word = row[order], weight[order], word[order]
    products = np.zeros((n, n))
    for start in range(0, len(distinct), WORDS_AT_ONCE):
        part = slice(*np.searchsorted(word, [start, start + WORDS_AT_ONCE]))
        dense = np.zeros((n, WORDS_AT_ONCE))
        dense[row[part], word[part] - start] = weight[part]
        products += dense @ dense.T
    squared = np.bincount(row, weight * weight, n)
    return np.round(products / np.sqrt(np.outer(squared, squared)), 9)
