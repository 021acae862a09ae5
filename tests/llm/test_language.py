"""Language identification on held-out texts."""

import random

import pytest
from pyspark.sql import functions as F

from tickerflow.llm.language import fit, identify


def test_held_out_accuracy(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    training = F.col("doc_id") % 3 != 0
    got = identify(docs.where(~training), fit(docs, training))
    n, right, rejected = got.agg(F.count("*"), F.sum((F.col("lang") == F.col("lang_pred")).cast("int")), F.sum(F.col("rejected").cast("int"))).first()
    assert right >= 0.98 * n and rejected <= 0.005 * n


@pytest.mark.parametrize("unknown", ["en", "fr", "de", "es"])
def test_unknown_language_and_random_letters_are_rejected(spark, sf001, unknown):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text", "lang")
    foreign, training = F.col("lang") == unknown, F.col("doc_id") % 3 != 0
    model = fit(docs, training & ~foreign)
    kept = identify(docs.where(foreign | ~training), model).groupBy(foreign.alias("foreign")).agg(F.avg((~F.col("rejected")).cast("int")).alias("kept"))
    kept = {r["foreign"]: r["kept"] for r in kept.collect()}
    assert kept[True] <= 0.05 and kept[False] >= 0.99
    # Garbage made up for the test.
    rng = random.Random(5)
    garbage = ["".join(rng.choice("abcdefghijklmnopqrstuvwxyz    ") for _ in range(n)) for n in (60, 200, 1000, 5000) for _ in range(10)]
    assert all(model.nearest(text)[2] for text in garbage)


def test_odd_texts_and_columns(spark):
    rows = [(1, "the cat and the dog", "en", 9), (2, "le chat et le chien", "fr", 9), (3, None, "en", 9), (4, "12 34 !", "en", 9), (5, "", None, 9), (6, "the hat", None, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    got = {r["doc_id"]: r for r in identify(docs, fit(docs, F.lit(True))).collect()}
    assert [got[i]["lang_pred"] for i in range(1, 7)] == ["en", "fr", "und", "und", "und", "en"]
    assert got[3]["rejected"] and got[5]["score"] == 0 and 0 < got[6]["score"] <= 1
    assert identify(docs.limit(0), fit(docs, F.lit(False))).count() == 0
    assert {r["lang_pred"] for r in identify(docs, fit(docs, F.lit(False))).collect()} == {"und"}


def test_number_signs_are_no_letters(spark):
    docs = spark.createDataFrame([(i, "plain words of one language", "en") for i in range(3)], "doc_id long, text string, lang string")
    odd = spark.createDataFrame([("½ ²", 1), ("Ⅷ 7_", 2), ("½ words", 3)], "text string, _found int")
    rows = identify(odd, fit(docs, F.lit(True))).collect()
    assert [(r["lang_pred"], r["_found"]) for r in rows] == [("und", 1), ("und", 2), ("en", 3)]
