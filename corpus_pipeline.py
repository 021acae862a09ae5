"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)`` and returns a table; ``run`` writes it
to the shared folder and hands it to the next. All but the last return the
columns of ``documents``. Rows with a null or repeated id pass through the stages
like others; rows that are equal in all columns are copies of one document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerflow.llm import jaccard_join, language, packing, personal_data, recompression
from tickerflow.session import Workspace
from tickerflow.sources.tables import read_raw


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the corpus itself teaches; texts without letters or far from all of them go."""
    return language.identify(docs, language.fit(docs, F.lit(True))).where("not rejected").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies, the one with the least id: five-word shingles, similarity 0.8."""
    # Ids can be null or shared, so a hash of the whole row stands for it.
    keyed = docs.select(F.xxhash64(*docs.columns).alias("key"), F.struct(*docs.columns).alias("row"))
    groups = jaccard_join.near_copies(keyed.select("key", "row.text"), id_col="key")
    groups = groups.select(F.col("doc_id").alias("key"), "component_id").distinct()
    members = keyed.select("key", "row.doc_id").distinct().join(groups, "key")
    least = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "key")).alias("least"))
    return keyed.join(least.select("least.key"), "key", "left_semi").dropDuplicates(["key"]).select("row.*")


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of 50 words or more that occur elsewhere; untouched texts keep their white space."""
    return _with_text(docs, recompression.remove_repeats(docs, window=50), F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text")))


def without_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by the name of its kind."""
    return _with_text(docs, personal_data.find_personal_data(docs), F.col("masked"))


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every piece of every document in the training sequences, with the piece's text."""
    return packing.pack(docs, with_text=True)


def _with_text(docs: DataFrame, found: DataFrame, text) -> DataFrame:
    return found.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


STAGES = [
    ("language", known_language),
    ("near copies", one_of_each_group),
    ("repeated passages", without_repeats),
    ("personal data", without_personal_data),
    ("packing", sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``."""
    work = Workspace(spark, "corpus")
    docs = read_raw(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = work.keep(stage(spark, docs, folder), str(number))
        if number:
            work.drop(str(number - 1))
    return docs
