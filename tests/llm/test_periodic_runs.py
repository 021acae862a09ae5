"""Runs of repeated words against a search of every period at every place."""

import random

import numpy as np
import pytest

from tickerflow.llm import periodic_runs


def plain_runs(words):
    """Every stretch and period tried in turn."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                found.setdefault((start, end - start), period)
            start = end - period + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def collapsed(words, runs):
    gone = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def invented_texts():
    """Made up for this test: few different words, with stretches repeated at many periods."""
    draw = random.Random(11)
    for _ in range(400):
        words = []
        while draw.random() < 0.85:
            part = [draw.choice("abcdef"[: draw.randint(1, 6)]) for _ in range(draw.choice([1, 2, 3, 7, 9, 16, 17, 33, 64]))]
            words += (part * draw.choice([1, 1, 3, 4, 5, 9]))[: draw.randint(1, 400)]
        yield words


def test_equals_a_search_of_every_period(spark):
    texts = list(invented_texts())
    rows = spark.createDataFrame([(i, " \n".join(t)) for i, t in enumerate(texts)], "id int, text string").repartition(3)
    got = {r["id"]: r for r in periodic_runs.find_runs(rows).collect()}
    assert sum(len(plain_runs(t)) for t in texts) > 500
    for i, words in enumerate(texts):
        expected = plain_runs(words)
        assert [(r["start"], r["length"], r["period"]) for r in got[i]["runs"]] == expected
        assert got[i]["collapsed"] == collapsed(words, expected)


@pytest.mark.parametrize("period", [9, 16, 17, 100, 1000, 2499])
def test_long_periods(period):
    # Some words occur twice within the period, one far more often.
    part = np.random.default_rng(period).integers(0, period // 2 + 1, period)
    codes = np.concatenate([[-5, -6], np.tile(part, 4), part[:1], [-7]])
    start, end, found = periodic_runs.runs_of(codes, len(codes))
    assert (2, 2 + 4 * period + 1, period) in set(zip(start.tolist(), end.tolist(), found.tolist()))


def test_odd_rows_and_columns(spark):
    rows = [(1, None, "x"), (2, "", "x"), (3, "a a a a a", "x"), (4, "a a a a a a", "x"), (4, "a a a a a a", "x"), (5, "é b " * 6, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, runs string")
    found = periodic_runs.find_runs(docs)
    assert found.columns == ["doc_id", "text", "runs", "collapsed"]
    got = sorted((r["doc_id"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in found.collect())
    assert got == [(1, [], ""), (2, [], ""), (3, [], "a a a a a"), (4, [(0, 6, 1)], "a"), (4, [(0, 6, 1)], "a"), (5, [(0, 6, 1)], "é b")]
    assert periodic_runs.find_runs(docs.where("false")).collect() == []
