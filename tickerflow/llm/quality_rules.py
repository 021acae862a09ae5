"""Text quality from a sparse ensemble of rules.

Shallow trees over text statistics suggest conjunctive rules such as "many
symbols and few distinct words". A logistic model with a lasso penalty keeps the
few that matter, and these become one Spark column expression.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerflow.llm.text import split_words

#: Share of the text's bytes: letters (with all of UTF-8 beyond ASCII), capitals, digits, sentence marks, other symbols, bars.
CLASSES = {
    "letters": [b for b in range(256) if b >= 128 or chr(b).isalpha()],
    "capitals": list(range(65, 91)),
    "digits": list(range(48, 58)),
    "sentence_marks": list(b".,;:?'\"()-"),
    "symbols": list(b"#$%&*+/<=>@[\\]^_`{}~"),
    "bars": list(b"|"),
    "exclamations": list(b"!"),
    "line_ends": list(b"\n"),
}
STATISTICS = [*CLASSES, "words", "word_length", "distinct_words", "top_word", "distinct_lines"]


def statistics(text: str | None) -> list[float]:
    """The values of ``STATISTICS``; null and empty texts give zeros."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = split_words(text)
    if not words:
        return [0.0] * len(STATISTICS)
    counts = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    n, common = len(words), Counter(words)
    lines = raw.split(b"\n")
    return [float(counts[c].sum()) / len(raw) for c in CLASSES.values()] + [
        float(n), sum(map(len, words)) / n, len(common) / n, max(common.values()) / n, len(set(lines)) / len(lines)
    ]


def with_statistics(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id`` and a double column for each of ``STATISTICS``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = pd.DataFrame([statistics(t) for t in batch["text"]], columns=STATISTICS, dtype="float64")
            yield pd.concat([batch["doc_id"].astype("Int64").reset_index(drop=True), values], axis=1)

    schema = "doc_id long, " + ", ".join(f"{s} double" for s in STATISTICS)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(run, schema)


@dataclass(frozen=True)
class RuleModel:
    """Rules as SQL conditions with their weights, and the constant term."""

    constant: float
    rules: list[tuple[str, float]]

    def score(self) -> Column:
        """Probability of label 1 over the statistics columns."""
        total = F.lit(self.constant)
        for rule, weight in self.rules:
            total = total + F.when(F.expr(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def tree_rules(description: str) -> list[str]:
    """The condition of every node below the root in a tree's printed form."""
    path: list[str] = []
    rules = []
    for depth, feature, relation, value in re.findall(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", description, re.M):
        level = len(depth)
        path = [p for p in path if p[0] < level] + [(level, f"{STATISTICS[int(feature)]} {relation} {value}D")]
        rules.append(" AND ".join(sorted({condition for _, condition in path})))
    return rules


def fit(training: DataFrame, label: str = "label", trees: int = 20, depth: int = 3, penalty: float = 0.002) -> RuleModel:
    """Rules learned from all rows of ``training``, which has the statistics and a 0/1 label.

    Rows with a null label are left out. With a single class, or no rows at all,
    the model is a constant.
    """
    data = training.where(F.col(label).isNotNull()).select(*STATISTICS, F.col(label).cast("double").alias("label"))
    rows, ones = data.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if ones in (0, rows):
        return RuleModel(float(np.log((ones + 0.5) / (rows - ones + 0.5))), [])
    vectors = VectorAssembler(inputCols=STATISTICS, outputCol="features").transform(data).select("features", "label")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=11).fit(vectors)
    rules = sorted({rule for tree in forest.trees for rule in tree_rules(tree.toDebugString)})
    held = data.select("label", *[F.expr(rule).cast("double").alias(f"r{i}") for i, rule in enumerate(rules)])
    fires = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="features").transform(held)
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, maxIter=60).fit(fires.select("features", "label"))
    weights = lasso.coefficients.toArray()
    return RuleModel(float(lasso.intercept), [(rule, float(w)) for rule, w in zip(rules, weights) if w])
