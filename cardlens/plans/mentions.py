"""Which cards name other cards in their texts, and the groups of cards that hang together this way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlens.operators.components import components
from cardlens.plans.landed import card_elements, payload_elements
from cardlens.session import checkpointed, fresh_folder
from cardlens.sources import tables


def current_cards(elements: DataFrame) -> DataFrame:
    """Name and text of each card as its last element gives them."""
    place = F.struct("landed_at", "payload_file", "position")
    return (elements.where("id is not null").groupBy("id")
            .agg(F.max_by(F.struct("name", "desc"), place).alias("c")).select("id", "c.name", "c.desc"))


def quoted_texts(text: str, quotes: int) -> F.Column:
    """All different texts between two straight quotes that hold up to ``quotes`` further ones."""
    parts = F.split(text, '"')
    spans = lambda k: F.when(F.size(parts) > k + 2, F.transform(
        F.sequence(F.lit(2), F.size(parts) - 1 - k), lambda i: F.array_join(F.slice(parts, i, k + 1), '"')))
    return F.array_distinct(F.flatten(F.filter(F.array(*(spans(k) for k in range(quotes + 1))), lambda a: a.isNotNull())))


def mentions_of(elements: DataFrame) -> DataFrame:
    """(id, mentioned): pairs of different cards where the text of one holds a name of the other in quotes.

    A card goes by every name that it has had. What stands between quotes is looked up among the names by
    hash, so no text is compared with all names."""
    names = elements.where("id is not null and name != ''").select("name", F.col("id").alias("mentioned")).distinct()
    quotes = names.agg(F.max(F.length(F.regexp_replace("name", '[^"]', "")))).first()[0] or 0
    quoted = current_cards(elements).select("id", F.explode(quoted_texts("desc", quotes)).alias("name"))
    return quoted.join(names, "name").where("id != mentioned").select("id", "mentioned").distinct()


def mention_network(elements: DataFrame, mentions: DataFrame) -> DataFrame:
    """Per card its name, the cards that it mentions and that mention it, and its group's least id."""
    count = lambda by, name: mentions.groupBy(F.col(by).alias("id")).agg(F.count("*").alias(name))
    groups = components(mentions).withColumnRenamed("node", "id")
    zero = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return (current_cards(elements).join(count("id", "mentions"), "id", "left").join(count("mentioned", "mentioned_by"), "id", "left")
            .join(groups, "id", "left")
            .select("id", "name", zero("mentions"), zero("mentioned_by"), F.coalesce("component", "id").alias("cluster_id")))


def card_mention_network(spark: SparkSession, root: str) -> DataFrame:
    """Mentions in both directions and the connected group of every card; the pairs are written as a table."""
    elements = checkpointed(card_elements(payload_elements(tables.read_table(spark, root, "catalog_files")))
                            .select("id", "name", "desc", "landed_at", "payload_file", "position"))
    out = fresh_folder(spark, "card_mentions")
    mentions_of(elements).write.parquet(out)
    return mention_network(elements, spark.read.parquet(out))
