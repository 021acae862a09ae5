"""The recurrent network: gradients, learning and scoring. Insults are stand-ins made up for the test."""

import random

import numpy as np
from pyspark.sql import functions as F

from tickerflow.llm import toxicity
from tickerflow.llm.toxicity import Network, cells_of, fit, score, windows_of, words_of


def made_up_texts(n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 6))) for _ in range(rng.randint(1, 150))]
        if toxic := i % 3 == 0:
            words[rng.randrange(len(words))] = "zonk" + rng.choice(["", "er", "ing", "ab"])
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_gradients_match_differences():
    net = Network.new(np.random.default_rng(1))
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}
    words = [f"w{i}x" for i in range(9)]
    steps, filled = np.random.default_rng(2).integers(0, 9, (4, 6)), np.arange(6) < np.array([[6], [3], [1], [5]])
    labels, cells = np.array([1.0, 0, 1, 0]), cells_of(words)

    def loss():
        z = net.forward(net.projected(net.inputs(cells)), steps, filled)
        return float(np.mean(np.log1p(np.exp(z)) - labels * z))

    for name, g in net.gradients(cells, steps, filled, labels).items():
        at = np.unravel_index(np.abs(g).argmax(), g.shape)
        before = net.p[name][at]
        net.p[name][at] = before + 1e-3
        up = loss()
        net.p[name][at] = before - 1e-3
        assert abs((up - loss()) / 2e-3 - g[at]) < 0.02 * abs(g[at]) + 1e-6, name
        net.p[name][at] = before


def test_windows_overlap_and_cover():
    lengths = np.array([0, 1, 32, 33, 100])
    text, places, filled = windows_of(lengths)
    begins = np.cumsum(lengths) - lengths
    for t, n in enumerate(lengths):
        assert {*(places[text == t][filled[text == t]] - begins[t])} == {*range(n)}
    assert (text == 3).sum() == 2 and 2 * toxicity.STRIDE <= toxicity.WINDOW


def test_learns_unseen_forms(spark):
    columns = "doc_id long, text string, toxic int"
    known = spark.createDataFrame(made_up_texts(500, 1), columns)
    net = fit(known, known)
    rows = spark.createDataFrame(made_up_texts(300, 2), columns).withColumn("p", score(F.col("text"), net)).collect()
    assert np.mean([(r["p"] >= 0.5) == (r["toxic"] == 1) for r in rows]) > 0.93


def test_odd_texts_and_single_class(spark):
    docs = spark.createDataFrame([(1, None, 1), (2, "", 1), (3, " .. ", None), (4, "one word " * 4000, 1)], "doc_id long, text string, toxic int")
    scores = [r[0] for r in docs.select(score(F.col("text"), fit(docs, docs))).collect()]
    assert scores[:3] == [0, 0, 0] and 0 < scores[3] <= 1
    assert fit(docs.limit(0), docs).p["shift"][0] == 0 and words_of("It's ÉTÉ") == ["it", "s", "été"]


def test_finds_insults_wherever_windows_begin(spark):
    columns = "doc_id long, text string, toxic int"
    known = spark.createDataFrame(made_up_texts(500, 1), columns)
    scorer = toxicity.Scorer(fit(known, known))
    words = ["abc", "deed", "face", "hag"] * 20
    assert min(scorer.scores([" ".join([*words[:i], "zonker", *words[i:]]) for i in range(80)])) >= 0.5
    assert scorer.scores([" ".join(words)])[0] < 0.5
