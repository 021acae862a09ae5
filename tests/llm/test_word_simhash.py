"""SimHash groups against a comparison of all pairs."""

import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tickerflow.llm import word_simhash


def plain_simhash(text):
    words = [w for w in (text or "").translate({i: " " for i in range(9, 14)}).split(" ") if w]
    words = ["".join(c.lower() if c.isascii() else c for c in w) for w in words]
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(marks, ids):
    """The least id reachable by links of three bits or fewer, by comparing all pairs."""
    marks = np.array(marks, np.uint64)
    near = np.bitwise_count(marks[:, None] ^ marks[None, :]) <= 3
    label = np.array(ids)
    while True:
        after = np.where(near, label[None, :], max(ids) + 1).min(1)
        if (after == label).all():
            return label.tolist()
        label = after


@pytest.mark.parametrize("text", [None, "", " \t", "One", "one  TWO", "Ä b\x0bC", "x y z", "A b C d e F g h i j"])
def test_fingerprint_of_single_texts(spark, text):
    assert word_simhash.simhash(text) % 2**64 == plain_simhash(text)


def test_hash_is_the_one_spark_has(spark):
    assert word_simhash.simhash("Ab c d") == spark.range(1).select(F.xxhash64(F.lit("ab c d"))).first()[0]


def test_every_pair_within_three_bits_shares_a_key():
    draw, near = random.Random(3), word_simhash.near_codewords()
    assert (near[:, 0] >= 0).all()
    marks = [draw.getrandbits(64) for _ in range(4000)]
    others = [m ^ sum(1 << b for b in draw.sample(range(64), draw.randint(1, 3))) for m in marks]
    held = [set(zip(at.tolist(), keys.tolist())) for keys, at in (word_simhash.keys_of(np.array(m, np.uint64), near) for m in (marks, others))]
    assert {at for at, _ in held[0] & held[1]} == set(range(4000))


def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    # Invented for this test: families of texts that differ in a few words, one large.
    monkeypatch.setattr(word_simhash, "BLOCK", 40)
    draw, texts = random.Random(5), [None, "", "a", "A", "a b"]
    for family in range(25):
        words = [draw.choice("abcdefghij") * draw.randint(1, 9) for _ in range(draw.choice([5, 60, 300]))]
        for _ in range(300 if family == 3 else 12):
            copy = list(words)
            copy[draw.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
    rows = [(3 * i + 7, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string").repartition(5)
    got = {r["doc_id"]: r for r in word_simhash.near_duplicates(docs).collect()}
    marks = [plain_simhash(t) for t in texts]
    expected = plain_components(marks, [r[0] for r in rows])
    assert len(set(expected)) < len(set(marks))
    assert [(got[r[0]]["simhash"] % 2**64, got[r[0]]["component_id"]) for r in rows] == list(zip(marks, expected))


def test_repeated_and_null_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c"), (4, "a b c"), (4, "a b c"), (None, "q r s t"), (1, None)], "doc_id long, text string")
    got = [(r["doc_id"], r["component_id"]) for r in word_simhash.near_duplicates(docs).collect()]
    assert sorted(got, key=str) == [(1, 1), (4, 4), (4, 4), (None, 4), (None, None)]
    assert word_simhash.near_duplicates(docs.where("false")).collect() == []
