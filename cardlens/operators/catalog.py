"""Flattening and feature steps of the nested catalog payload.

Each card element carries its printings as an array; ``posexplode`` turns them into rows while
keeping the array index, so "first" always means (position, set index) order and never the
physical order of a shuffle's output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions import domains as D
from cardlens.functions.columns import clean_price, literal_as, parse_ymd, word_count

VENDORS = ("tcgplayer_price", "ebay_price", "amazon_price", "coolstuffinc_price")
MISC_COUNTS = ("views", "viewsweek", "upvotes", "downvotes")


def first_misc(field: str) -> Column:
    """A field of the first ``misc_info`` element (null when the list is null or empty)."""
    return F.get(F.col("misc_info"), 0)[field]


def first_vendor(field: str) -> Column:
    return F.get(F.col("card_prices"), 0)[field]


def distinct_elements(feed: DataFrame) -> DataFrame:
    """One row per payload element: rows equal in (pulled_at, position) are copies of one element."""
    return feed.dropDuplicates(["pulled_at", "position"])


def clustered_elements(feed: DataFrame, by: tuple = ("id", "pulled_at")) -> DataFrame:
    """Elements hash-partitioned by (card, payload) with copies dropped inside each partition.

    Every later step of a printing job (explode, per-printing grouping, per-card counts) groups by
    keys that start with (id, pulled_at), so this is the only shuffle those jobs need. A card holds
    a few elements per payload, so even a card with thousands of printings is a handful of rows
    here; its printings are generated after the shuffle, inside the task. Partitioned ``by`` the card
    alone, the rows also meet tables of cards without another shuffle."""
    return feed.repartition(*by).dropDuplicates(["id", "pulled_at", "position"])


def latest_payload(feed: DataFrame) -> DataFrame:
    """Rows of the greatest ``pulled_at``; the time is found first so the scan can skip the rest."""
    latest = feed.agg(F.max("pulled_at")).first()[0]
    if latest is None:
        return feed.where(F.lit(False))
    return feed.where(F.col("pulled_at") == literal_as(latest, feed.schema["pulled_at"].dataType))


def explode_sets(feed: DataFrame) -> DataFrame:
    """One row per ``card_sets`` element with its zero-based ``set_index``; null or empty lists
    give no row. All card columns are kept, and ``s`` holds the set struct."""
    return feed.select("*", F.posexplode("card_sets").alias("set_index", "s"))


def flatten_printings(feed: DataFrame) -> DataFrame:
    """Printing rows with cleaned set and vendor prices and the raw release date strings."""
    x = explode_sets(feed)
    return x.select(
        F.col("id").alias("card_id"), "pulled_at", "position", F.col("set_index").cast("int").alias("set_index"),
        "name", F.col("s.set_name").alias("set_name"), F.col("s.set_code").alias("set_code"),
        F.col("s.set_rarity").alias("rarity"), F.col("s.set_rarity_code").alias("rarity_code"),
        clean_price(F.col("s.set_price")).alias("price"),
        *[clean_price(first_vendor(v)).alias(v) for v in VENDORS],
        first_misc("tcg_date").alias("tcg_date"), first_misc("ocg_date").alias("ocg_date"),
    )


def first_non_null(value: str, *order: str) -> Column:
    """Aggregate: the value of the earliest row (by ``order``) where it is non-null."""
    return F.min(F.when(F.col(value).isNotNull(), F.struct(*[F.col(o) for o in order], F.col(value))))[value]


def dedup_printings(printings: DataFrame, counts_before: bool = True, carry: tuple = ()) -> DataFrame:
    """One row per (card, pull, set name, rarity) with its first row's position and set index, the
    first non-null set code and the ``carry`` columns of that first row; null keys form their own
    groups.

    ``num_printings`` and ``num_rarities`` count rows and distinct non-null rarities of the card
    and pull, before deduplication when ``counts_before`` and after it otherwise. The counts are
    windows over (card, pull), so on input clustered by those keys nothing is shuffled again."""
    keys = ["card_id", "pulled_at", "set_name", "rarity"]
    first = F.min(F.struct("position", "set_index", *carry))
    g = printings.groupBy(*keys).agg(
        first.alias("_first"),
        first_non_null("set_code", "position", "set_index").alias("set_code"),
        F.count(F.lit(1)).alias("_rows"))
    card = Window.partitionBy("card_id", "pulled_at")
    counted = (F.sum("_rows") if counts_before else F.count(F.lit(1))).over(card)
    return g.select(
        *keys, F.col("_first.position").alias("first_position"), F.col("_first.set_index").alias("first_set_index"),
        *[F.col(f"_first.{c}").alias(c) for c in carry], "set_code",
        counted.cast("long").alias("num_printings"),
        F.size(F.collect_set("rarity").over(card)).cast("long").alias("num_rarities"))


def vendor_spread(df: DataFrame) -> DataFrame:
    """Row-wise mean, max, min, range and sample std of the non-null vendor prices."""
    vals = F.array_compact(F.array(*[F.col(v) for v in VENDORS]))
    k = F.size(vals)
    mean = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x) / k
    sq = F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    return df.select(
        "*",
        F.when(k > 0, mean).alias("average_price"),
        F.array_max(vals).alias("max_price"),
        F.array_min(vals).alias("min_price"),
        (F.array_max(vals) - F.array_min(vals)).alias("price_range"),
        F.when(k >= 2, F.sqrt(sq / (k - 1))).alias("price_stddev"),
    )


def release_features(df: DataFrame, as_of: Column) -> DataFrame:
    """Market exclusivity from raw dates, parsed dates, days since release, first market, delay."""
    raw_tcg, raw_ocg = first_misc("tcg_date"), first_misc("ocg_date")
    tcg, ocg = parse_ymd(raw_tcg), parse_ymd(raw_ocg)
    first_market = (F.when((tcg < ocg) | ocg.isNull(), F.lit("TCG"))
                    .when((ocg < tcg) | tcg.isNull(), F.lit("OCG"))
                    .otherwise(F.lit("Unknown")))
    return df.select(
        "*",
        tcg.alias("tcg_date_parsed"), ocg.alias("ocg_date_parsed"),
        raw_ocg.isNull().cast("int").alias("is_tcg_exclusive"),
        raw_tcg.isNull().cast("int").alias("is_ocg_exclusive"),
        F.datediff(as_of, tcg).alias("days_since_tcg_release"),
        F.datediff(as_of, ocg).alias("days_since_ocg_release"),
        first_market.alias("first_market"),
        F.abs(F.datediff(tcg, ocg)).alias("market_delay"),
    )


def overridden_attribute(frame: Column, attribute: Column) -> Column:
    """'Spell' or 'Trap' for spell and trap frames, else the raw attribute."""
    return (F.when(frame == "spell", F.lit("Spell")).when(frame == "trap", F.lit("Trap"))
            .otherwise(attribute))


def text_features(df: DataFrame) -> DataFrame:
    """Distinct format count, word count of the text, archetype flag, attribute override."""
    formats = first_misc("formats")
    return df.select(
        "*",
        F.when(formats.isNull(), F.lit(0)).otherwise(F.size(F.array_distinct(formats))).cast("int").alias("num_formats"),
        word_count("desc").alias("desc_length"),
        F.col("archetype").isNotNull().cast("int").alias("has_archetype"),
        overridden_attribute(F.col("frameType"), F.col("attribute")).alias("attribute_final"),
    )


def domain_fills(df: DataFrame) -> DataFrame:
    """Statuses checked against the four known values (else Not Banned) with their ranks;
    level, scale and link value outside their ranges as null; archetype and attribute fills."""
    out = df
    for market in ("tcg", "ocg", "goat"):
        status = D.status_or_default(F.col("banlist_info")[f"ban_{market}"])
        out = out.withColumn(f"banlist_{market}", status).withColumn(
            f"banlist_{market}_rank", D.domain_rank(F.col(f"banlist_{market}"), D.STATUS_ORDER))
    return (out
            .withColumn("level", D.in_range(F.col("level"), D.LEVEL_RANGE))
            .withColumn("scale", D.in_range(F.col("scale"), D.SCALE_RANGE))
            .withColumn("linkval", D.in_range(F.col("linkval"), D.LINKVAL_RANGE))
            .withColumn("archetype", F.coalesce(F.col("archetype"), F.lit(D.FILLS["archetype"])))
            .withColumn("attribute", F.coalesce(overridden_attribute(F.col("frameType"), F.col("attribute")),
                                                F.lit(D.FILLS["attribute"]))))


CARD_TEXT_FIELDS = (("Card Name: ", "name"), ("Description: ", "desc"), ("Type: ", "humanReadableCardType"))

# The six-part card text used for pairwise ranking: labels and columns in order; the parts are
# joined by a bar followed by two spaces.
BREAKDOWN_TEXT_FIELDS = (("Card Name: ", "name"), ("Card Type: ", "humanReadableCardType"),
                         ("Card Race: ", "race"), ("Card Level: ", "level"),
                         ("Card Attribute: ", "attribute"), ("Card Description: ", "desc"))
BREAKDOWN_TEXT_SEP = " |  "


def compose_text(fields=CARD_TEXT_FIELDS, sep: str = " | ") -> Column:
    """``Label: value`` parts joined by ``sep``; a null value is an empty string."""
    parts = [F.concat(F.lit(label), F.coalesce(F.col(c).cast("string"), F.lit(""))) for label, c in fields]
    return F.concat_ws(sep, *parts)


def release_month(raw_date: Column) -> Column:
    return F.trunc(parse_ymd(raw_date), "month")
