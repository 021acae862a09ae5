"""Quality rules on held-out documents."""

from pyspark.sql import functions as F

from tickerflow.llm.quality_rules import STATISTICS, fit, with_statistics


def test_held_out_accuracy(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    stats = with_statistics(spark.read.parquet(f"{folder}/documents.parquet")).cache()
    data = stats.join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").withColumnRenamed("quality", "label")
    training = F.col("doc_id") % 4 != 0
    model = fit(data.where(training))
    assert 0 < len(model.rules) < 60
    scored = data.where(~training).withColumn("score", model.score())
    assert scored.agg(F.avg(((F.col("score") >= 0.5) == (F.col("label") == 1)).cast("double"))).first()[0] > 0.95


def test_odd_texts_and_single_class(spark):
    docs = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "Good words here.", "x"), (None, " \n", "x")], "doc_id long, text string, words string")
    stats = with_statistics(docs)
    rows = {r["doc_id"]: r for r in stats.collect()}
    assert rows[3]["words"] == 3 and all(rows[i][s] == 0 for i in (1, 2, None) for s in STATISTICS)
    for data in (stats.withColumn("label", F.lit(1)), stats.limit(0).withColumn("label", F.lit(1))):
        model = fit(data)
        assert not model.rules and all(0.4 < r[0] < 1 for r in stats.select(model.score()).collect())
