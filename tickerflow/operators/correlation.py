"""Return correlations between symbols and the clusters they form.

Symbols are hashed into blocks, and a block's returns are packed into one matrix
of symbols by days. The matrices are written once, and every two blocks meet
where they are read, so no return is copied for each block that it meets. Matrix
products in single precision rule out the pairs that surely miss the threshold;
the others are computed one by one in double precision over their common days. A
matrix holds about ``block_size`` symbols over the time span of the data, so no
step grows with the table.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.operators.components import connected_components
from tickerflow.session import Workspace

BLOCK_SCHEMA = "block int, symbols array<string>, days array<int>, returns binary"
PAIR_SCHEMA = "symbol_a string, symbol_b string, common_days bigint, corr double"
#: Pairs whose exact correlations are computed together.
ROWS = 256


def _pack(series: pd.DataFrame) -> pd.DataFrame:
    """One row with the returns of a block's symbols as a matrix; days without a return are NaN."""
    days = np.unique(np.concatenate(series["days"].to_list()))
    table = np.full((len(series), len(days)), np.nan)
    for row, on, returns in zip(table, series["days"], series["returns"]):
        row[np.searchsorted(days, on)] = returns
    return pd.DataFrame({"block": series["block"].iloc[:1], "symbols": [series["symbol"].to_numpy()], "days": [days], "returns": [table.tobytes()]})


def _standardised(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which days are known, and the standardised returns and their squares with 0 for unknown days."""
    known = ~np.isnan(x)
    n = np.maximum(known.sum(1, keepdims=True), 1)
    z = np.where(known, x - np.where(known, x, 0).sum(1, keepdims=True) / n, 0)
    spread = np.sqrt((z * z).sum(1, keepdims=True) / n)
    z = (z / np.where(spread > 0, spread, 1)).astype("float32")
    return known.astype("float32"), z, z * z


def _candidates(a: np.ndarray, b: np.ndarray, min_days: int, min_corr: float) -> np.ndarray:
    """Pairs of a row of ``a`` and a row of ``b`` that may reach the thresholds; none that does is left out.

    ``slack`` bounds the rounding errors of the sums, as a share of the sums of squares.
    """
    (ma, za, qa), (mb, zb, qb) = _standardised(a), _standardised(b)
    slack = 2 * a.shape[1] * np.finfo("float32").eps
    n, sa, sb = ma @ mb.T, za @ mb.T, ma @ zb.T
    saa, sbb = n * (qa @ mb.T), n * (ma @ qb.T)
    reach = n * (za @ zb.T) - sa * sb + slack * np.sqrt(saa) * np.sqrt(sbb)
    margin = math.copysign(slack, min_corr)
    least = [np.sqrt(np.maximum(s - t * t - margin * s, 0)) for s, t in ((saa, sa), (sbb, sb))]
    return (n >= min_days) & ~(reach < min_corr * least[0] * least[1])


def _correlations(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Common days and correlation of each row of ``a`` with the same row of ``b``; NaN if either never moves."""
    both = ~(np.isnan(a) | np.isnan(b))
    n = both.sum(1)
    off, moves = [], True
    for x in (a, b):
        mean = np.where(both, x, 0).sum(1) / n
        off.append(np.where(both, x - mean[:, None], 0))
        moves &= np.where(both, x, np.inf).min(1) < np.where(both, x, -np.inf).max(1)
    corr = (off[0] * off[1]).sum(1) / np.sqrt((off[0] ** 2).sum(1)) / np.sqrt((off[1] ** 2).sum(1))
    return n, np.where(moves, np.clip(corr, -1.0, 1.0), np.nan)


def _block_pairs(min_days: int, min_corr: float):
    def unpack(symbols, days, returns) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return np.asarray(symbols, dtype=object), np.asarray(days), np.frombuffer(returns).reshape(len(symbols), len(days))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for p in batch.itertuples(index=False):
                names, days, a = unpack(p.symbols, p.days, p.returns)
                others, other_days, b = unpack(p.other_symbols, p.other_days, p.other_returns)
                if not np.array_equal(days, other_days):
                    _, left, right = np.intersect1d(days, other_days, assume_unique=True, return_indices=True)
                    a, b = a[:, left], b[:, right]
                with np.errstate(all="ignore"):
                    near = _candidates(a, b, min_days, min_corr)
                    # A block with itself has each pair twice.
                    i, j = np.nonzero(np.triu(near, 1) if p.block == p.other_block else near)
                    for k in range(0, len(i), ROWS):
                        ii, jj = i[k:k + ROWS], j[k:k + ROWS]
                        n, corr = _correlations(a[ii], b[jj])
                        first, second = np.minimum(names[ii], others[jj]), np.maximum(names[ii], others[jj])
                        found = pd.DataFrame({"symbol_a": first, "symbol_b": second, "common_days": n, "corr": corr})
                        yield found[corr >= min_corr]

    return run


def correlation_pairs(returns: DataFrame, min_days: int = 250, min_corr: float = 0.8,
                      block_size: int = 1024, symbols: DataFrame | None = None) -> DataFrame:
    """Pairs of symbols whose daily returns correlate at least ``min_corr`` over ``min_days`` common days.

    ``symbols`` is any cheaper table with one row for each symbol; it only serves
    to size the blocks.
    """
    r = returns.where("symbol is not null and trade_date is not null and ret is not null and not isnan(ret)")
    n_symbols = (r.select("symbol").distinct() if symbols is None else symbols).count()
    blocks = max(1, math.ceil(n_symbols / block_size))
    # A symbol with fewer days or without any change has no correlation to find.
    series = r.groupBy("symbol").agg(
        F.collect_list(F.unix_date("trade_date")).alias("days"), F.collect_list("ret").alias("returns"),
        F.min("ret").alias("_low"), F.max("ret").alias("_high"),
    ).where((F.size("days") >= min_days) & (F.col("_low") < F.col("_high")))
    dealt = series.select(F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int").alias("block"), "symbol", "days", "returns")
    packed = dealt.repartition(blocks, "block").groupBy("block").applyInPandas(_pack, BLOCK_SCHEMA)
    left = Workspace(returns.sparkSession, "correlations").keep(packed, "blocks")
    right = left.select(*[F.col(c).alias(f"other_{c}") for c in left.columns])
    # Every two blocks meet once, in an order that deals them evenly over the tasks.
    i, j = F.col("block"), F.col("other_block")
    once = (i == j) | ((i < j) == ((i + j) % 2 == 0))
    return left.crossJoin(right).where(once).mapInPandas(_block_pairs(min_days, min_corr), PAIR_SCHEMA)


def correlation_clusters(pairs: DataFrame) -> DataFrame:
    """Each correlated symbol with its cluster, named by its first symbol, and the cluster's size."""
    # The components read the edges more than once, and finding them is the costly part.
    edges = Workspace(pairs.sparkSession, "correlation_clusters").keep(pairs.select("symbol_a", "symbol_b"), "edges")
    labels = connected_components(edges, "symbol_a", "symbol_b")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("node").alias("symbol"), F.col("label").alias("cluster"), "size")
