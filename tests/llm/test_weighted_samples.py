"""Fingerprint likeness against the exact generalised Jaccard similarity."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tickerflow.llm.weighted_samples import fingerprint, likeness


def exact(a, b):
    x, y = (Counter(zip([None, *t.split()], t.split())) for t in (a, b))
    return sum((x & y).values()) / max(1, sum((x | y).values()))


def test_likeness_estimates_similarity(spark):
    rng = random.Random(4)
    pairs = []
    for n in range(300):  # words differ between pairs, so that errors are independent
        words = [rng.choice("abcdefghijk") * rng.randint(1, 2) + str(n) for _ in range(rng.randint(20, 300))]
        cut = rng.randrange(len(words))
        pairs.append((" ".join(words), " ".join(words[:cut] + [rng.choice("abcxyz") + str(n) for _ in words[cut:]])))
    df = spark.createDataFrame(pairs, "a string, b string").withColumn("like", likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))))
    errors = [r["like"] - exact(r["a"], r["b"]) for r in df.collect()]
    assert abs(sum(errors) / len(errors)) < 0.01
    assert sum(e * e for e in errors) / len(errors) < 1.5 * 0.25 / 64


def test_long_unrelated_texts_are_not_alike(spark):
    rng = random.Random(6)
    words = lambda letter: [letter + str(rng.randrange(5_000)) for _ in range(100_000)]
    a, b, c = words("a"), words("b"), words("c")
    rows = [(" ".join(a), " ".join(b)), (" ".join(a), " ".join(a[:60_000] + c[:40_000]))]
    df = spark.createDataFrame(rows, "a string, b string").select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("like"))
    unrelated, edited = (r["like"] for r in df.collect())
    assert unrelated <= 1 / 64 and abs(edited - exact(*rows[1])) < 0.2


def test_equal_and_empty_texts(spark):
    rows = spark.createDataFrame([("a b a b",), ("a b a b",), ("",), (None,), (" ",), ("a",)], "t string").select(fingerprint(F.col("t")).alias("f")).collect()
    f = [r["f"] for r in rows]
    assert f[0] == f[1] and f[2] == f[3] == f[4] == "0" * 256 and len({f[0], f[2], f[5]}) == 3
