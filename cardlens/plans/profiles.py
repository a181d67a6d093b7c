"""Profiles of sets and product families, and links from the list site's cards to the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.functions.columns import unicode_strip
from cardlens.operators.catalog import latest_payload
from cardlens.plans.catalog import set_level_table
from cardlens.session import checkpointed, fresh_folder
from cardlens.sources import tables

KEY_TERMS = 10


def profile_of(printings: DataFrame) -> DataFrame:
    """Cards, printings, rarities and market value per set."""
    priced = F.when(F.col("price").isNotNull(), F.struct("price", (-F.col("card_id")).alias("card")))
    per_set = printings.where("set_name is not null").groupBy("set_name").agg(
        F.count_distinct("card_id").alias("cards"), F.count("*").alias("printings"), F.count_distinct("rarity").alias("rarities"),
        F.sum("price").alias("total_price"), F.median("price").alias("median_price"), F.max(priced).alias("top"))
    return per_set.select("set_name", "cards", "printings", "rarities", "total_price", "median_price",
                          (-F.col("top.card")).alias("top_card_id"), F.try_divide("top.price", "total_price").alias("top_share"))


def set_profile(spark: SparkSession, root: str) -> DataFrame:
    """Demographics of every set in the latest payload that has printings."""
    return profile_of(set_level_table(latest_payload(tables.card_feed(spark, root).where(F.size("card_sets") > 0))))


def key_terms(cards: DataFrame, top: int = KEY_TERMS) -> DataFrame:
    """The words with the greatest tf-idf per family, from one row per card."""
    cards = cards.where("archetype is not null")
    families = cards.select("archetype").distinct().count()
    word = F.explode(F.regexp_extract_all(F.col("desc"), F.lit(r"\p{L}+"), F.lit(0)))
    counts = checkpointed(cards.select("archetype", word.alias("word")).withColumn("word", F.lower("word"))
                          .groupBy("archetype", "word").agg(F.count("*").alias("count")))
    spread = counts.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") < families)
    scored = counts.join(spread, "word").withColumn("score", F.col("count") * F.log(F.lit(float(families)) / F.col("n")))
    order = Window.partitionBy("archetype").orderBy(F.desc("score"), "word")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("archetype", "rank", "word", "count", "score")


def family_key_terms(spark: SparkSession, root: str) -> DataFrame:
    """The ten words that set each product family's card texts apart."""
    cards = latest_payload(tables.card_feed(spark, root)).groupBy("id").agg(F.min_by(F.struct("archetype", "desc"), "position").alias("c"))
    return key_terms(cards.select("c.*"))


def card_links(lists: DataFrame, feed: DataFrame) -> DataFrame:
    """Catalog candidates of every list-site card by trimmed, lower-cased name, old names included."""
    compared = lambda c: F.nullif(F.lower(unicode_strip(c)), F.lit("")).alias("key")
    site = lists.select("card_id", compared("card_name")).distinct()
    catalog = feed.select("id", compared("name")).where("key is not null").distinct()
    found = site.join(catalog, "key", "left").groupBy("card_id").agg(
        F.count_distinct("key").alias("names"), F.count_distinct("id").alias("candidates"), F.min("id").alias("least"))
    return found.select("card_id", "names", "candidates", F.when(F.col("candidates") == 1, F.col("least")).alias("catalog_id"))


def status_card_links(spark: SparkSession, root: str) -> DataFrame:
    """The catalog card of every list-site card; those without exactly one are written to a report."""
    links = checkpointed(card_links(tables.status_lists(spark, root), tables.card_feed(spark, root)))
    links.where("candidates != 1").write.parquet(fresh_folder(spark, "unlinked_status_cards"))
    return links
