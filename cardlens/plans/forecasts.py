"""Forecast card prices some pulls ahead, learned from past pulls and tested on the latest ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.operators.panel import daily_prices, snapshot_calendar
from cardlens.session import checkpointed, fresh_folder
from cardlens.sources import tables

HORIZON = 7        # pulls ahead
TEST_PULLS = 28
LAGS = (1, 3, 7, 14)
FEATURES = ("level", *(f"step_{k}" for k in LAGS), "from_mean", "spread", "seen")


def examples(daily: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """One row per card and pull with a price above 0 then and ``horizon`` pulls later (``actual``).

    Features come from the card's prices up to the pull only: their log, its steps over past pulls, its
    distance from the mean of the last 14 pulls, their spread and number. Pulls are numbered over the whole
    table, so a card that misses one is not taken to be a pull earlier."""
    priced = (daily.where("price > 0").join(snapshot_calendar(daily), "time_pulled")
              .select("id", "time_pulled", "snapshot_index", "price", F.log("price").alias("level")))
    card = Window.partitionBy("id").orderBy("snapshot_index")
    at = lambda column, k: F.max(column).over(card.rangeBetween(k, k))
    recent = card.rangeBetween(-13, 0)
    rows = priced.select("*", at("price", horizon).alias("actual"), F.avg("level").over(recent).alias("mean"),
                         F.coalesce(F.stddev_samp("level").over(recent), F.lit(0.0)).alias("spread"),
                         (F.count("level").over(recent) / 14.0).alias("seen"),
                         *(F.coalesce(F.col("level") - at("level", -k), F.lit(0.0)).alias(f"step_{k}") for k in LAGS))
    return rows.where("actual is not null").withColumn("from_mean", F.col("level") - F.col("mean")).drop("mean")


def split_pulls(rows: DataFrame, pulls: int, horizon: int = HORIZON, test_pulls: int = TEST_PULLS) -> tuple[DataFrame, DataFrame]:
    """(training, test) examples. Tests are the last ``test_pulls`` pulls that have one ``horizon`` later;
    what a training example foretells was known at the first of them."""
    first = max(1, pulls - horizon - test_pulls + 1)
    return rows.where(F.col("snapshot_index") + horizon <= first), rows.where(F.col("snapshot_index") >= first)


def learn(training: DataFrame):
    """Linear model of the log price change, fitted with Huber's loss, since the error that counts is the
    absolute one; None without examples."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression
    rows = training.withColumn("label", F.log(F.col("actual") / F.col("price")))
    if rows.isEmpty():
        return None
    return Pipeline(stages=[VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
                            LinearRegression(loss="huber", epsilon=1.05, regParam=1e-4, maxIter=100)]).fit(rows)


def forecasts_of(model, rows: DataFrame) -> DataFrame:
    """Examples with their predicted price: the price itself without a model."""
    # a change beyond e**20 is no forecast; the bound keeps predictions above 0
    change = F.greatest(F.least(F.col("change"), F.lit(20.0)), F.lit(-20.0))
    changed = rows.withColumn("change", F.lit(0.0)) if model is None else model.transform(rows).withColumnRenamed("prediction", "change")
    return changed.select("id", "time_pulled", "price", "actual", (F.col("price") * F.exp(change)).alias("prediction"))


def price_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each card's price seven pulls ahead, for the latest pulls; the fitted model is saved."""
    daily = daily_prices(tables.price_panel(spark, root))
    pulls = daily.select("time_pulled").distinct().count()
    training, test = split_pulls(checkpointed(examples(daily)), pulls)
    model = learn(training)
    if model is not None:
        model.write().save(fresh_folder(spark, "price_forecast_model"))
    return forecasts_of(model, test)
