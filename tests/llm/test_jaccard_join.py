"""The similarity join against a brute-force comparison of all pairs."""

import random

import pytest

from tickerflow.llm.jaccard_join import JaccardRule, _in_blocks, _marked, near_copies


def brute_force(rows, words, percent):
    sets = []
    for _, text in rows:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i : i + words]) for i in range(len(w) - words + 1)} or ({tuple(w)} if w else set()))
    root, links = list(range(len(rows))), [0] * len(rows)
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                a, b = root[i], root[j]
                root = [b if r == a else r for r in root]
    ids = [min(rows[j][0] for j in range(len(rows)) if root[j] == root[i]) for i in range(len(rows))]
    return sorted((rows[i][0], len(sets[i]), ids[i], links[i]) for i in range(len(rows)))


def made_up_texts(seed, n=160):
    """Texts of random short words, some of them edited copies of earlier ones."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        if rows and rng.random() < 0.6:
            words = (rng.choice(rows[-12:])[1] or "a").split()
            for _ in range(rng.choice([0, 1, 1, 2, 3])):
                words[rng.randrange(len(words))] = rng.choice("abcdefgh") * 3
        else:
            words = [rng.choice("abcdefghij") * rng.randint(1, 3) for _ in range(rng.choice([2, 5, 40, 120]))]
        rows.append((i * 3 + 1, " ".join(words)))
    return rows


@pytest.mark.parametrize("words,percent,block", [(4, 85, 2_000_000), (5, 80, 300), (2, 60, 900)])
def test_groups_equal_brute_force(spark, words, percent, block):
    rows = made_up_texts(words) + [(9001, None), (9002, ""), (9003, " \t "), (9004, "One"), (9005, "one"), (9006, "one two"), (9007, "one two")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, set_key string")
    got = near_copies(docs, JaccardRule(words, percent, block=block))
    assert sorted(map(tuple, got.collect())) == brute_force(rows, words, percent)


@pytest.mark.parametrize("block", [2_000_000, 20_000])
def test_every_link_of_a_large_group_counts(spark, block):
    words = [f"w{i}" for i in range(200)]
    rows = [(i, " ".join(words[:i] + ["new"] + words[i + 1 :])) for i in range(200)] + [(200 + i, " ".join(words)) for i in range(100)]
    got = near_copies(spark.createDataFrame(rows, "doc_id long, text string"), JaccardRule(block=block)).collect()
    assert {(r["component_id"], r["n_links"]) for r in got} == {(0, 299)} and len(got) == 300


def test_repeated_and_null_ids(spark):
    text = "one two three four five six"
    docs = spark.createDataFrame([(None, text), (7, text), (7, "other words here"), (None, "alone")], "doc_id long, text string")
    got = sorted(map(tuple, near_copies(docs).collect()), key=str)
    assert got == sorted([(None, 2, 7, 1), (7, 2, 7, 1), (7, 1, 7, 0), (None, 1, None, 0)], key=str)


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_blocks_meet_only_where_lengths_allow_links(spark):
    rule = JaccardRule(words=4, percent=85, block=500)
    members = spark.range(400).selectExpr("id AS row_key", "xxhash64(id) AS set_key", "1L AS family", "10 + id AS n", "1L AS copies")
    sets = {r["row_key"] + 10: r for r in _in_blocks(members, rule).collect()}
    for n, r in sets.items():
        assert all(r["first"] <= sets[m]["own"] <= r["last"] for m in sets if 100 * min(m, n) >= 85 * max(m, n))
    blocks = 1 + max(r["own"] for r in sets.values())
    # Each set once went to all blocks of its family.
    assert blocks > 150 and sum(r["last"] - r["first"] + 1 for r in sets.values()) < 0.3 * blocks * len(sets)


def test_only_wanted_texts_are_moved(spark):
    docs = spark.range(20_000).selectExpr("xxhash64(id) AS row_key", "id", "'text' AS text")
    found = {r["id"] for r in _marked(docs, docs.where("id % 100 = 0")).collect()}
    assert found >= set(range(0, 20_000, 100)) and len(found) < 220
