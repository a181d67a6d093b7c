"""Connected components of a large link table, by alternating star contraction.

Each round ties every node to the smallest node it knows of, first from the larger side and then from
the smaller one, which about squares the reach; a chain of n nodes takes a number of rounds in the
order of log n. Minima are combined before each shuffle, so a node with very many links is no burden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.session import checkpointed


def _stars(links: DataFrame) -> DataFrame:
    """One contraction of links (a, b) with a > b."""
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
             .union(least.where("low < a").select("a", F.col("low").alias("b"))).distinct())
    small = large.groupBy("a").agg(F.min("b").alias("low"))
    return (large.join(small, "a").select(F.when(F.col("b") > F.col("low"), F.col("b")).otherwise(F.col("a")).alias("a"),
                                          F.col("low").alias("b")).distinct())


def components(links: DataFrame) -> DataFrame:
    """(node, component) of every node that has a link; the component is its smallest node.

    ``links`` has two columns of one orderable type. Null ends and links of a node to itself are
    ignored, repeated links count once, and no links give no rows."""
    a, b = links.columns
    # greatest and least skip nulls, so a link with a null end becomes one of a node to itself
    links = checkpointed(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
                         .where("a != b").distinct())
    state = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct())
        state, links = now, checkpointed(_stars(links))
