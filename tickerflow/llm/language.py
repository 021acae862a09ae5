"""Language identification by the nearest centroid.

A text becomes a vector of letter n-gram weights (TF-IDF, length 1). Each
language has several centroids, found by clustering its training vectors, so a
language written in different styles needs no common centre. A text gets the
language of the centroid with the greatest cosine. It is rejected when it lies
farther out than nearly all texts of that language lie from centroids learned
without them, where short texts are allowed the smaller cosines they have.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.llm.text import beside

#: Dimensions of the hashed n-gram vectors.
DIMENSIONS = 8192
#: With fewer distinct n-grams, a text's greatest possible cosine shrinks with their square root.
ENOUGH = 200
UNKNOWN = "und"

#: ASCII characters other than letters count as spaces.
_SPACES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def gram_counts(text: str) -> np.ndarray:
    """Counts of the hashed one- to three-byte n-grams of the lower-cased text."""
    b = np.frombuffer((" " + text.lower() + " ").encode("utf-8", "surrogatepass").translate(_SPACES), np.uint8).astype(np.uint32)
    grams = [b, (b[:-1] << 8 | b[1:]) + (1 << 24), (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) + (2 << 24)]
    cells = np.concatenate(grams) * np.uint32(2654435761) >> np.uint32(32 - DIMENSIONS.bit_length() + 1)
    return np.bincount(cells, minlength=DIMENSIONS)


@dataclass(frozen=True)
class Centroids:
    languages: list[str]
    vectors: np.ndarray
    weights: np.ndarray
    #: The least cosine accepted for each centroid, for texts with ``ENOUGH`` n-grams.
    floors: np.ndarray

    def nearest(self, text: str) -> tuple[str, float, bool]:
        """(language, cosine, rejected)"""
        if not self.languages:
            return UNKNOWN, 0.0, True
        counts = gram_counts(text)
        cosines = self.vectors @ _normalised(np.log1p(counts) * self.weights)
        best = int(cosines.argmax())
        return self.languages[best], float(np.clip(cosines[best], 0, 1)), bool(cosines[best] < self.floors[best] * _reach(counts))


def _normalised(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-12)


def _reach(counts: np.ndarray) -> np.ndarray:
    return np.sqrt(np.minimum(1, np.count_nonzero(counts, axis=-1) / ENOUGH))


def fit(docs: DataFrame, usable: Column, per_language: int = 300, clusters: int = 4, lowest: float = 0.01, slack: float = 0.6,
        id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Centroids:
    """Centroids learned from ``docs`` where ``usable`` holds and language and text are known.

    At most ``per_language`` texts of each language are used, chosen by a hash of
    their id. A text is rejected below ``slack`` times the ``lowest`` quantile of
    its language's held-out cosines; ``slack`` leaves room for texts odder
    than most. A language with one distinct text takes the quantile of all.
    """
    known = docs.where(usable & F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    order = Window.partitionBy(lang_col).orderBy(F.xxhash64(id_col), id_col)
    chosen = known.select(F.col(lang_col).alias("lang"), id_col).withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language)
    texts = known.select(F.col(id_col), F.col(text_col).alias("text")).join(chosen.dropDuplicates([id_col]), id_col).select("lang", "text")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"lang": batch["lang"], "counts": [np.log1p(gram_counts(t)).astype(np.float16).tobytes() for t in batch["text"]]})

    rows = sorted(map(tuple, texts.mapInPandas(count, "lang string, counts binary").collect()))
    if not rows:
        return Centroids([], np.zeros((0, DIMENSIONS)), np.ones(DIMENSIONS), np.zeros(0))
    vectors = np.array([np.frombuffer(c, np.float16) for _, c in rows], np.float32)
    weights = np.log((1 + len(rows)) / (1 + (vectors > 0).sum(0))).astype(np.float32) + 1
    vectors = _normalised(vectors * weights)
    labels = np.array([lang for lang, _ in rows])
    names, centres, held_out = [], [], {}
    for lang in sorted(set(labels)):
        own = vectors[labels == lang]
        found = _clustered(own, clusters)
        names += [lang] * len(found)
        centres.append(found)
        held_out[lang] = _held_out_cosines(own, clusters)
    every = np.concatenate(list(held_out.values()))
    floor = {lang: slack * float(np.quantile(c if len(c) else every, lowest)) if len(every) else 0.0 for lang, c in held_out.items()}
    return Centroids(names, np.concatenate(centres), weights, np.array([floor[lang] for lang in names]))


def _held_out_cosines(vectors: np.ndarray, clusters: int) -> np.ndarray:
    """Each distinct text's cosine with the nearest centroid of the half that it isn't in, as if no text were short.

    Empty for a single text.
    """
    vectors = np.unique(vectors, axis=0)
    if len(vectors) < 2:
        return np.zeros(0)
    halves = vectors[::2], vectors[1::2]
    return np.concatenate([(a @ _clustered(b, clusters).T).max(1) / _reach(a) for a, b in (halves, halves[::-1])])


def _clustered(vectors: np.ndarray, k: int) -> np.ndarray:
    """Centres of at most ``k`` clusters by spherical k-means, begun from texts that are far from each other."""
    k = min(k, len(vectors))
    centres = vectors[:1]
    while len(centres) < k:
        centres = np.vstack([centres, vectors[(vectors @ centres.T).max(1).argmin()]])
    for _ in range(20):
        own = (vectors @ centres.T).argmax(1)
        centres = np.array([_normalised(vectors[own == c].sum(0)) if (own == c).any() else centres[c] for c in range(k)])
    own = (vectors @ centres.T).argmax(1)
    return centres[np.unique(own)]


def identify(docs: DataFrame, centroids: Centroids, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (cosine, 0 to 1) and ``rejected``.

    Texts that are null or have no letter are ``und`` with score 0 and rejected.
    Columns of ``docs`` stay as they are, apart from any with these names.
    """
    model = docs.sparkSession.sparkContext.broadcast(centroids)

    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def run(texts: pd.Series) -> pd.DataFrame:
        found = [model.value.nearest(t) if t and any(map(str.isalpha, t)) else (UNKNOWN, 0.0, True) for t in texts]
        return pd.DataFrame(found, columns=["lang_pred", "score", "rejected"])

    return beside(docs, run(F.col(text_col)), "lang_pred", "score", "rejected")
