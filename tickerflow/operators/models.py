"""Learned models over fundamentals and prices, trained with Spark ML."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, IDF, IndexToString, RegexTokenizer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerflow.session import Workspace

FOLDS = 5
MIN_DESCRIPTION = 50


def description_folds(kpis: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Labelled rows (sector and a description of 50+ characters) with a stable fold.

    Each sector is dealt over the folds in turn, so that small ones are missing
    from as few training sets as possible.
    """
    turn = F.row_number().over(Window.partitionBy("sector").orderBy(F.xxhash64("symbol"), "symbol"))
    return kpis.where(F.col("sector").isNotNull() & (F.char_length("description") >= MIN_DESCRIPTION)).select(
        "symbol", "sector", "description", F.pmod(turn + F.xxhash64("sector") % folds, F.lit(folds)).cast("int").alias("fold")
    )


def _sector_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StringIndexer(inputCol="sector", outputCol="label"),
        RegexTokenizer(inputCol="description", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 16),
        IDF(inputCol="tf", outputCol="features"),
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0),
    ])


def sector_from_description(kpis: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Out-of-fold sector predictions from the business description alone.

    For each fold a model is fitted on the other folds only; predictions are
    mapped back to that model's own sector labels, so every prediction is a
    sector seen in training. A company that is alone in its sector still gets a
    row. Where the other folds are empty the prediction is null.
    """
    data = description_folds(kpis, folds)
    parts = []
    for k in range(folds):
        train = data.where(F.col("fold") != k)
        test = data.where(F.col("fold") == k)
        if train.isEmpty():
            parts.append(test.select("symbol", "sector", "fold", F.lit(None).cast("string").alias("predicted_sector")))
            continue
        model = _sector_pipeline().fit(train)
        # Scoring leaves out the label indexer, which knows only the sectors of the training rows.
        scored = PipelineModel(model.stages[1:]).transform(test)
        to_text = IndexToString(inputCol="prediction", outputCol="predicted_sector", labels=model.stages[0].labels)
        parts.append(to_text.transform(scored).select("symbol", "sector", "fold", "predicted_sector"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def symbol_features(returns: DataFrame, latest_profiles: DataFrame) -> DataFrame:
    """Screening features per symbol: mean daily return, return volatility and trailing P/E."""
    stats = returns.where(F.col("ret").isNotNull()).groupBy("symbol").agg(
        F.avg("ret").alias("mean_return"), F.stddev_samp("ret").alias("volatility"), F.count(F.lit(1)).alias("days")
    )
    pe = latest_profiles.select("symbol", F.col("pe_ratio_trailing").alias("pe"))
    finite = F.col("pe").isNotNull() & ~F.isnan("pe") & (F.abs("pe") != F.lit(float("inf")))
    j = stats.join(pe, "symbol", "left").withColumn("pe", F.when(finite, F.col("pe")))
    # Training reads the features many times; the returns behind them are the costly part.
    j = Workspace(returns.sparkSession, "symbol_features").keep(j, "features")
    # Symbols without a usable P/E take the median of the others, so every symbol can be clustered.
    med = j.select(F.median("pe")).scalar()
    return j.withColumn("pe", F.coalesce(F.col("pe"), med, F.lit(0.0))).where(
        F.col("volatility").isNotNull() & (F.col("days") >= 2)
    )


def symbol_clusters(features: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """K-means clusters of standardised screening features."""
    assembled = VectorAssembler(inputCols=["mean_return", "volatility", "pe"], outputCol="raw").transform(features)
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(assembled).transform(assembled)
    n = scaled.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    return model.transform(scaled).select(
        "symbol", F.col("cluster").cast("int"), "mean_return", "volatility", "pe"
    )


def close_forecast(daily: DataFrame, lookback: int = 20) -> DataFrame:
    """Next-day close forecast per symbol: the last close grown by the mean log return of the last ``lookback`` days."""
    w = Window.partitionBy("symbol").orderBy("trade_date")
    lr = daily.where(F.col("close") > 0).select(
        "symbol", "trade_date", "close", F.log(F.col("close") / F.lag("close").over(w)).alias("_lr"),
        F.row_number().over(Window.partitionBy("symbol").orderBy(F.col("trade_date").desc())).alias("_back"),
    )
    recent = lr.where(F.col("_back") <= lookback)
    g = recent.groupBy("symbol").agg(
        F.max(F.struct("trade_date", "close")).alias("_last"), F.avg("_lr").alias("drift"),
        F.count("_lr").alias("days_used"),
    )
    return g.select(
        "symbol", F.col("_last.trade_date").alias("as_of"), F.col("_last.close").alias("last_close"),
        F.coalesce("drift", F.lit(0.0)).alias("drift"), "days_used",
        (F.col("_last.close") * F.exp(F.coalesce("drift", F.lit(0.0)))).alias("forecast_close"),
    )
