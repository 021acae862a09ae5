"""Jobs over a folder of tables: each applies one operator with production parameters to a whole table.

Every job takes ``(spark, folder)``. Columns that end in ``_sha256`` are digests
of the operators' real outputs, for comparing runs without storing the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm import jaccard_join, language, neighbours, packing, pair_merges, personal_data, quality_rules, recompression, toxicity, word_simhash
from tickerflow.session import Workspace
from tickerflow.sources.tables import read_raw


def _held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that training never sees."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality score from rules learned on four fifths of the labelled ones."""
    stats = Workspace(spark, "quality").keep(quality_rules.with_statistics(read_raw(spark, folder, "documents")), "statistics")
    labelled = stats.where(~_held_out(5, 0)).join(read_raw(spark, folder, "labels").select("doc_id", "quality"), "doc_id")
    model = quality_rules.fit(labelled, "quality")
    scored = stats.select("doc_id", _held_out(5, 0).alias("held_out"), model.score().alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's group of near copies: four-word shingles, similarity 0.85."""
    return jaccard_join.near_copies(read_raw(spark, folder, "documents"), jaccard_join.JaccardRule(words=4, percent=85))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document goes in training sequences of 2048 words."""
    return packing.pack(read_raw(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 35 words or more that occur elsewhere."""
    left = recompression.remove_repeats(read_raw(spark, folder, "documents").select("doc_id", "text"), window=35)
    return left.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned on three quarters of the documents."""
    docs = read_raw(spark, folder, "documents")
    held_out = _held_out(4, 2)
    found = language.identify(docs.select("doc_id", "text"), language.fit(docs, ~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity score from a network trained on four fifths of the labelled ones."""
    docs, held_out = read_raw(spark, folder, "documents").select("doc_id", "text"), _held_out(5, 0)
    net = toxicity.fit(docs, read_raw(spark, folder, "labels").where(~held_out))
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity.score(F.col("text"), net).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return neighbours.nearest(read_raw(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token count, with digests of its token ids and of the text they decode to."""
    coded = pair_merges.encode_texts(read_raw(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def personal_items(spark: SparkSession, folder: str) -> DataFrame:
    """How many items of personal data every document holds, and where."""
    found = personal_data.find_personal_data(read_raw(spark, folder, "documents").select("doc_id", "text"))
    named = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = F.filter("personal", lambda s: s["kind"].isin(*personal_data.BASE_KINDS))
    kinds = F.transform("personal", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kinds, k)).cast("long") for k in personal_data.BASE_KINDS]
    counts = [(F.size(kinds) - n).alias(f"n_{k}") for k, n in zip(personal_data.BASE_KINDS, counts)]
    return found.select("doc_id", *counts, F.sha2(named(base).cast("binary"), 256).alias("base_sha256"), named(F.col("personal")).alias("spans"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint, as 16 hexadecimal digits, and its group of near duplicates."""
    found = word_simhash.near_duplicates(read_raw(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")
