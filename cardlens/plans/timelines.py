"""What held when: the pull calendar, card versions over all payloads, and statuses at each pull."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.functions.columns import file_date
from cardlens.operators.panel import daily_prices
from cardlens.plans.status import DEFAULT_STATUS, listed_status, restriction_history
from cardlens.sources import tables


def calendar_of(panel: DataFrame) -> DataFrame:
    """One row per day from the first to the last date in the file names, days without a file included."""
    named = (panel.withColumn("day", file_date("source_file")).where("day is not null").groupBy("day")
             .agg(F.count_distinct("source_file").alias("files"), F.min("time_pulled").alias("pulled_at"), F.min("landed_at").alias("landed_at")))
    days = named.agg(F.min("day").alias("a"), F.max("day").alias("b")).where("a is not null").select(F.explode(F.sequence("a", "b")).alias("day"))
    status = (F.when(F.col("files").isNull(), "missed").when(F.to_date("pulled_at") > F.col("day"), "late").otherwise("on time"))
    return days.join(named, "day", "left").select("day", status.alias("status"), F.coalesce("files", F.lit(0)).cast("long").alias("files"),
                                                  "pulled_at", "landed_at")


def pull_calendar(spark: SparkSession, root: str) -> DataFrame:
    """On-time, late and missed days of the daily price pulls."""
    return calendar_of(tables.price_panel(spark, root))


VERSIONED = ("name", "desc", "humanReadableCardType", "ban_tcg", "ban_ocg")


def versions_of(feed: DataFrame) -> DataFrame:
    """Runs of payloads in which a card's text and statuses stay the same, with the time each held."""
    values = F.struct("name", "desc", "humanReadableCardType", "banlist_info.ban_tcg", "banlist_info.ban_ocg")
    per_payload = feed.groupBy("id", "pulled_at").agg(F.min_by(values, "position").alias("v"))
    order = Window.partitionBy("id").orderBy("pulled_at")
    begun = (per_payload.withColumn("before", F.lag("v").over(order)).where(~F.col("v").eqNullSafe(F.col("before"))))
    return begun.select("id", F.row_number().over(order).alias("version"), F.col("pulled_at").alias("valid_from"),
                        F.lead("pulled_at").over(order).alias("valid_to"), *(F.col(f"v.{c}").alias(c) for c in VERSIONED))


def card_versions(spark: SparkSession, root: str) -> DataFrame:
    """Version history of every catalog card over all payloads."""
    return versions_of(tables.card_feed(spark, root))


def status_at(daily: DataFrame, history: DataFrame) -> DataFrame:
    """The status in force at each pull and the one at the list date before it.

    Every list date is spread over the days on which it is the latest one, so pulls find theirs by an
    equality join; that table has one row per day."""
    order = Window.orderBy("date")
    until = daily.agg(F.max("date_pulled")).first()[0]
    lists = history.select("date").distinct().select(
        "date", F.lag("date").over(order).alias("previous_date"), F.lead("date").over(order).alias("next_date"))
    last = F.greatest("date", F.coalesce(F.date_sub("next_date", 1), F.lit(until).cast("date")))
    days = lists.select(F.explode(F.sequence("date", last)).alias("date_pulled"), F.col("date").alias("list_date"), "previous_date")
    listed = listed_status(history)
    now = listed.select(F.col("card_name").alias("name"), F.col("date").alias("list_date"), F.col("status").alias("_now"))
    before = listed.select(F.col("card_name").alias("name"), F.col("date").alias("previous_date"), F.col("status").alias("_before"))
    known = lambda date, status: F.when(F.col("name").isNotNull() & F.col(date).isNotNull(), F.coalesce(status, F.lit(DEFAULT_STATUS)))
    return (daily.join(days, "date_pulled", "left").join(now, ["name", "list_date"], "left").join(before, ["name", "previous_date"], "left")
            .select("id", "time_pulled", "name", "price", "list_date", known("list_date", "_now").alias("status"),
                    known("previous_date", "_before").alias("previous_status")))


def status_as_of_pull(spark: SparkSession, root: str) -> DataFrame:
    """Each card's TCG status at every price pull, without looking ahead."""
    history = restriction_history(tables.status_lists(spark, root), tables.status_index(spark, root))
    return status_at(daily_prices(tables.price_panel(spark, root)), history)
