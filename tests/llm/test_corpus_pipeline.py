"""The corpus pipeline: each stage on rows made up for the test, and the whole on a table."""

import random

import corpus_pipeline as pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_text(seed, n=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijk") for _ in range(rng.randint(2, 8))) for _ in range(n))


def table(spark, rows):
    return spark.createDataFrame([(i, t, "en", "web", len(t or "")) for i, t in rows], COLUMNS)


def kept(docs):
    return sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=str)


def test_language_stage_drops_texts_without_letters(spark):
    docs = table(spark, [(1, "some plain words"), (2, "½ ² 7"), (3, None), (None, "some plain words")])
    assert kept(pipeline.known_language(spark, docs, "")) == [(1, "some plain words"), (None, "some plain words")]


def test_one_of_each_group_stays(spark):
    a, b, c = made_up_text(1, 200), made_up_text(2), made_up_text(3)
    near = a.replace(a.split()[100], "changed", 1)
    rows = [(7, a), (3, near), (9, a), (5, b), (5, b), (3, c), (None, c + " x"), (None, None), (None, None), (8, "")]
    docs = table(spark, rows)
    # Id 3 has a copy of 7 and a text of its own; c is also in a row without id.
    expected = [(3, near), (3, c), (5, b), (8, ""), (None, None)]
    found = pipeline.one_of_each_group(spark, docs, "")
    assert found.columns == docs.columns and kept(found) == sorted(expected, key=str)
    assert kept(pipeline.one_of_each_group(spark, docs.where("false"), "")) == []


def test_repeated_passages_and_personal_data_go(spark):
    passage = made_up_text(4, 60)
    docs = table(spark, [(1, "first  " + passage), (2, passage + " second"), (3, "kept  as it is, a@b.org")])
    docs = pipeline.without_repeats(spark, docs, "")
    assert kept(docs) == [(1, "first"), (2, "second"), (3, "kept  as it is, a@b.org")]
    docs = pipeline.without_personal_data(spark, docs, "")
    assert kept(docs)[2] == (3, "kept  as it is, [EMAIL]") and docs.columns == table(spark, [(1, "")]).columns


def test_sequences_can_be_built_from_the_result(spark, sf001):
    rows = pipeline.run(spark, sf001).collect()
    assert rows and all(len(r["text"].encode().split()) == r["n_words"] for r in rows)
