"""Packing: every word placed once, no conflict, and the tightest compatible bin taken."""

import random
from collections import defaultdict

from tickerflow.llm.packing import Bins, pack


def test_tightest_compatible_bin():
    rng, bins, state = random.Random(1), Bins(100), []
    for _ in range(3000):
        size, source, cluster = rng.randint(1, 100), 1 << rng.randrange(6), 1 << rng.randrange(6, 200)
        fits = [b for b in state if b[0] >= size and not (b[1] & source or b[2] & cluster)]
        number = bins.place(size, source, cluster)
        if fits:
            assert state[number][0] == min(b[0] for b in fits) and state[number] in fits
        else:
            assert number == len(state)
            state.append((100, 0, 0))
        room, sources, clusters = state[number]
        state[number] = room - size, sources | source, clusters | cluster


def test_all_words_and_no_conflicts(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(f"w{i // 2}" for _ in range(rng.choice([1, 7, 30, 75]))), rng.choice(["hot", "hot", "a", "b", "c", None])) for i in range(600)]
    rows += [(900, None, "a"), (901, " ", "a"), (None, "x y", "a"), (None, "x y", "a")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, source string, cluster int")
    words, bins = defaultdict(int), defaultdict(list)
    for r in pack(docs, capacity=32, shard=100).collect():
        words[r["doc_id"]] += r["n_words"]
        bins[r["bin_id"]].append(r)
    expected = defaultdict(int)
    for i, text, _ in rows:
        if text and text.split():
            expected[i] += len(text.split())
    assert words == expected
    for held in bins.values():
        assert sum(r["n_words"] for r in held) <= 32
        sources = [r["source"] for r in held if r["source"]]
        assert len(sources) == len(set(sources))


def test_pieces_carry_their_text(spark):
    long = "  é1\u00a0x\tb\n\n" + " ".join(f"w{i}\r\n" for i in range(70)) + " "
    rows = [(1, long, "a"), (2, "short  one", "a"), (2, "another\none", None), (None, " x y", "b"), (None, "z", "b"), (5, " ", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = pack(docs, capacity=32, with_text=True).collect()
    assert all(len(r["text"].encode().split()) == r["n_words"] for r in got)
    pieces = sorted((r["first_word"], r["text"]) for r in got if r["doc_id"] == 1)
    assert [first for first, _ in pieces] == [0, 32, 64] and "".join(text for _, text in pieces) == long
    assert sorted(r["text"] for r in got if r["doc_id"] != 1) == sorted(t for i, t, _ in rows[1:5])
    places = [[r[c] for c in ("bin_id", "doc_id", "first_word", "n_words")] for r in got]
    assert sorted(places, key=str) == sorted(([r[c] for c in ("bin_id", "doc_id", "first_word", "n_words")] for r in pack(docs, capacity=32).collect()), key=str)


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0
