"""Event study: card prices around the dates on which restriction lists take effect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.operators.panel import daily_prices
from cardlens.plans.status import DEFAULT_STATUS, listed_status, restriction_history
from cardlens.sources import tables

DAYS = 14      # length of the windows before and after a list date


def list_calendar(history: DataFrame) -> DataFrame:
    """Each list date after the first, with the one before it. There is one row per list."""
    dates = history.select(F.col("date").alias("list_date")).distinct()
    return dates.withColumn("previous", F.lag("list_date").over(Window.orderBy("list_date"))).where("previous is not null")


def window_means(daily: DataFrame, calendar: DataFrame, days: int = DAYS) -> DataFrame:
    """Per list date and card, the mean price of the days before the date and from it on, and the card's
    last name before it. Cards without a price on both sides are left out.

    The calendar is spread over the days of its windows, so a price meets only the dates near it."""
    near = calendar.select("list_date", "previous", F.explode(F.sequence(F.lit(-days), F.lit(days - 1))).alias("day"))
    near = near.select("list_date", "previous", F.date_add("list_date", F.col("day")).alias("date_pulled"), (F.col("day") < 0).alias("early"))
    named = F.when(F.col("early") & F.col("name").isNotNull(), F.struct("time_pulled", "name"))
    return (daily.where("price > 0").join(near, "date_pulled").groupBy("list_date", "previous", "id")
            .agg(F.avg(F.when(F.col("early"), F.col("price"))).alias("price_before"),
                 F.avg(F.when(~F.col("early"), F.col("price"))).alias("price_after"), F.max(named)["name"].alias("name"))
            .where("price_before is not null and price_after is not null")
            .withColumn("change", F.col("price_after") / F.col("price_before") - 1))


def price_effects(daily: DataFrame, history: DataFrame, days: int = DAYS) -> DataFrame:
    """One row per list date and card whose status changed: both statuses, mean prices and change, the
    median change of the cards whose status did not change, and the difference."""
    listed = listed_status(history)
    at = lambda date, status: listed.select(F.col("card_name").alias("name"), F.col("date").alias(date), F.col("status").alias(status))
    moves = (window_means(daily, list_calendar(history), days)
             .join(at("list_date", "new"), ["name", "list_date"], "left").join(at("previous", "old"), ["name", "previous"], "left")
             .withColumns({"old_status": F.coalesce("old", F.lit(DEFAULT_STATUS)), "new_status": F.coalesce("new", F.lit(DEFAULT_STATUS))}))
    market = moves.where("old_status = new_status").groupBy("list_date").agg(F.median("change").alias("market_change"))
    return (moves.where("old_status != new_status").join(market, "list_date", "left")
            .select("list_date", "id", "name", "old_status", "new_status", "price_before", "price_after", "change", "market_change",
                    (F.col("change") - F.col("market_change")).alias("effect")))


def status_change_price_effect(spark: SparkSession, root: str) -> DataFrame:
    """How card prices move when a card's status changes, against cards whose status did not."""
    history = restriction_history(tables.status_lists(spark, root), tables.status_index(spark, root))
    return price_effects(daily_prices(tables.price_panel(spark, root)), history)
