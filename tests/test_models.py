"""Correlation pairs against brute force, components, and the learned models."""

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.counting import counted
from tickerflow.operators.correlation import correlation_clusters, correlation_pairs
from tickerflow.operators.models import sector_from_description, symbol_clusters, symbol_features
from tickerflow.plans import jobs


@pytest.mark.parametrize("block_size", [1, 2, 256])
def test_correlation_pairs_match_brute_force(spark, block_size):
    rng = random.Random(3)
    base = [rng.gauss(0, 0.01) for _ in range(300)]
    rows = []
    for s, noise in [("A", 0.001), ("B", 0.002), ("C", 0.05), ("D", 0.0), ("E", 0.001)]:
        for d in range(300):
            if s == "E" and d < 100:
                continue  # E has only 200 common days with the others
            r = base[d] + rng.gauss(0, noise) if noise else 0.0  # D never moves: zero variance
            if s == "B" and d % 17 == 0:
                r = None  # gaps
            rows.append((s, d, r))
    df = spark.createDataFrame(rows, "symbol string, day int, ret double").withColumn(
        "trade_date", F.date_add(F.lit("2020-01-01").cast("date"), F.col("day")))
    pairs = correlation_pairs(df, block_size=block_size).collect()
    got = {(r.symbol_a, r.symbol_b): (r.common_days, r.corr) for r in pairs}
    assert len(pairs) == len(got)
    series = {}
    for s, d, r in rows:
        if r is not None:
            series.setdefault(s, {})[d] = r
    expect = {}
    for a, b in itertools.combinations(sorted(series), 2):
        days = sorted(set(series[a]) & set(series[b]))
        x = np.array([series[a][d] for d in days])
        y = np.array([series[b][d] for d in days])
        if len(days) < 250 or x.std() == 0 or y.std() == 0:
            continue
        c = float(np.corrcoef(x, y)[0, 1])
        if c >= 0.8:
            expect[(a, b)] = (len(days), c)
    assert set(got) == set(expect) and ("A", "B") in expect
    for k in expect:
        assert got[k][0] == expect[k][0] and abs(got[k][1] - expect[k][1]) < 1e-9


def test_returns_are_computed_once_however_many_blocks_meet(spark):
    days = spark.range(300).select(F.date_add(F.lit("2020-01-01").cast("date"), F.col("id").cast("int")).alias("trade_date"), F.sin("id").alias("ret"))
    symbols = spark.createDataFrame([(s,) for s in "ABCDEF"], "symbol string")
    returns, seen = counted(spark, symbols.crossJoin(days))
    pairs = correlation_pairs(returns, block_size=1, symbols=symbols).collect()
    assert sorted((r.symbol_a, r.symbol_b) for r in pairs) == list(itertools.combinations("ABCDEF", 2))
    assert seen.value == 6 * 300


def test_correlation_only_counts_common_days(spark):
    """A jump on a day that the other symbol lacks changes nothing, and a symbol that is still on the common days has no correlation."""
    wave = [math.sin(d) / 100 for d in range(300)]
    series = {"A": wave, "B": [1e6, *wave[1:]], "C": [None, *wave[1:]], "D": [1.0] + [0.1] * 299}
    rows = [(s, d, r) for s, returns in series.items() for d, r in enumerate(returns)]
    df = spark.createDataFrame(rows, "symbol string, day int, ret double").withColumn(
        "trade_date", F.date_add(F.lit("2020-01-01").cast("date"), F.col("day")))
    got = {(r.symbol_a, r.symbol_b): (r.common_days, round(r.corr, 9)) for r in correlation_pairs(df).collect()}
    # B and D both jump on the first day, which hides all other days.
    assert got == {("A", "C"): (299, 1.0), ("B", "C"): (299, 1.0), ("B", "D"): (300, 1.0)}


def test_clusters_compute_the_pairs_once(spark):
    pairs, seen = counted(spark, spark.createDataFrame([("a", "b"), ("b", "c")], "symbol_a string, symbol_b string"))
    assert {r.size for r in correlation_clusters(pairs).collect()} == {3}
    assert seen.value == 2


def test_correlation_clusters(spark):
    edges = spark.createDataFrame([("a", "b"), ("b", "c"), ("x", "y"), ("c", "d"), ("p", "q"), ("q", "y")],
                                  "symbol_a string, symbol_b string")
    got = {r.symbol: (r.cluster, r.size) for r in correlation_clusters(edges).collect()}
    assert got == {"a": ("a", 4), "b": ("a", 4), "c": ("a", 4), "d": ("a", 4),
                   "p": ("p", 4), "q": ("p", 4), "x": ("p", 4), "y": ("p", 4)}


def test_sector_model_out_of_sample(spark, data_dir):
    df = jobs.sector_from_description(spark, f"{data_dir}/sf0.1")
    rows = df.collect()
    assert len({r.symbol for r in rows}) == len(rows) and {r.fold for r in rows} <= set(range(5))
    acc = sum(r.sector == r.predicted_sector for r in rows) / len(rows)
    assert acc >= 0.8


def test_every_labelled_row_gets_a_sector(spark):
    text = "This company makes {} for customers in many countries and regions."
    rows = [(f"S{i}", sector, text.format(sector * 3)) for i, sector in enumerate(["chips"] * 6 + ["banks"] * 2 + ["ships"])]
    kpis = spark.createDataFrame([*rows, ("X", None, rows[0][2]), ("Y", "banks", "short")], "symbol string, sector string, description string")
    got = {r.symbol: r.predicted_sector for r in sector_from_description(kpis).collect()}
    assert sorted(got) == [s for s, _, _ in rows] and None not in got.values()
    assert sector_from_description(kpis.where("symbol = 'S0'")).collect()[0].predicted_sector is None


def test_screening_features_are_computed_once(spark):
    days = spark.range(10).select(F.date_add(F.lit("2020-01-01").cast("date"), F.col("id").cast("int")).alias("trade_date"), F.sin("id").alias("ret"))
    symbols = spark.createDataFrame([(s, float(i)) for i, s in enumerate("ABCDEF")], "symbol string, pe_ratio_trailing double")
    returns, seen = counted(spark, symbols.select("symbol").crossJoin(days))
    assert len(symbol_clusters(symbol_features(returns, symbols), k=2).collect()) == 6
    assert seen.value == 60


def test_close_forecast_one_positive_forecast_per_symbol(spark, data_dir):
    df = jobs.close_forecast(spark, f"{data_dir}/sf0.01").collect()
    assert df and all(r.forecast_close is None or r.forecast_close > 0 for r in df)
