"""Removal of repeated passages against a brute-force comparison of all windows."""

import random
from collections import Counter

import pytest

from tickerflow.llm.recompression import remove_repeats


def brute_force(texts, window):
    words = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        out.append((len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode()))
    return out


def made_up_texts(seed, n=150):
    """Random words with copied passages, runs of one word and short periods, made up for the test."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcde") for _ in range(rng.randint(1, 4)))
    passages = [[word() for _ in range(rng.randint(20, 70))] for _ in range(12)]
    texts = []
    for _ in range(n):
        parts = []
        for _ in range(rng.randint(1, 4)):
            kind = rng.random()
            if kind < 0.4:
                passage = rng.choice(passages)
                cut = rng.randrange(len(passage) // 2)
                parts += passage[cut : rng.randint(cut, len(passage))]
            elif kind < 0.5:
                parts += [rng.choice("ab")] * rng.randint(5, 90)
            elif kind < 0.6:
                parts += [word() for _ in range(rng.randint(2, 5))] * rng.randint(3, 20)
            else:
                parts += [word() for _ in range(rng.randint(1, 60))]
        texts.append(" ".join(parts))
    return texts + rng.sample(texts, 10)


@pytest.mark.parametrize("window", [35, 12, 3, 1])
def test_equals_brute_force(spark, window):
    texts = [*made_up_texts(window), None, "", " \n", "Zz", "a b  c"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = remove_repeats(docs, window).orderBy("doc_id").select("n_words", "n_removed", "kept").collect()
    assert [tuple(r) for r in got] == brute_force(texts, window)


def test_repeated_rows_and_other_columns(spark):
    text = " ".join("abcdefgh")
    docs = spark.createDataFrame([(1, text, "x"), (1, text, "x"), (None, "solo text", "y")], "doc_id long, text string, kept string")
    got = sorted(map(tuple, remove_repeats(docs, 4).select("doc_id", "n_words", "n_removed", "kept").collect()), key=str)
    assert got == [(1, 8, 8, ""), (1, 8, 8, ""), (None, 2, 0, "solo text")]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_columns_named_like_helpers_stay(spark):
    docs = spark.createDataFrame([(1, "a b c", "x", 5)], "doc_id long, text string, _key string, row int")
    assert remove_repeats(docs, window=2).select("_key", "row", "kept").collect() == [("x", 5, "a b c")]
