"""Catalog jobs: the nested payload flattened to printings, deduplicated, and turned into the
per-card features of the daily snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.functions import domains as D
from cardlens.functions.columns import clean_price, parse_ymd
from cardlens.operators import catalog as C
from cardlens.operators.ranking import ordered_row_number
from cardlens.session import checkpointed, fresh_folder
from cardlens.sources import snapshots, tables


def _feed(spark: SparkSession, root: str) -> DataFrame:
    return C.distinct_elements(tables.card_feed(spark, root))


def flatten_printings(spark: SparkSession, root: str) -> DataFrame:
    """One row per card and set entry of every payload, with cleaned set and vendor prices."""
    return C.flatten_printings(_feed(spark, root))


def dedup_printings(spark: SparkSession, root: str) -> DataFrame:
    """One row per card, set and rarity of each payload for cards with a release date string,
    with printing counts taken before deduplication."""
    p = C.flatten_printings(C.clustered_elements(tables.card_feed(spark, root)))
    kept = p.where(F.col("tcg_date").isNotNull() | F.col("ocg_date").isNotNull())
    return C.dedup_printings(kept, counts_before=True).select(
        "card_id", "pulled_at", "set_name", "rarity", "first_position", "first_set_index", "set_code",
        "num_printings", "num_rarities")


def set_level_table(feed: DataFrame) -> DataFrame:
    """Narrow set-level snapshot rows: first row per card, set and rarity; counts after dedup."""
    p = C.flatten_printings(C.clustered_elements(feed))
    g = C.dedup_printings(p, counts_before=False, carry=("name", "rarity_code", "price"))
    return g.select("card_id", "name", "set_name", "rarity", "rarity_code", "price",
                    F.col("pulled_at").alias("time_pulled"), "set_code", "num_printings", "num_rarities")


SET_LEVEL_COLUMNS = ["card_id", "name", "set_name", "rarity", "rarity_code", "price", "time_pulled",
                     "set_code", "num_printings", "num_rarities"]


def set_level_snapshot(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Narrow set-level snapshot per payload, written partitioned by pull and read back.

    With a ``target``, the snapshot table there is continued: pulls it holds already are replaced."""
    out = target or fresh_folder(spark, "set_level_snapshot")
    snapshots.write_snapshot(set_level_table(tables.card_feed(spark, root)), out)
    return snapshots.read_snapshot(spark, out, SET_LEVEL_COLUMNS)


def vendor_price_spread(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned vendor prices of every card element and their row-wise spread."""
    f = _feed(spark, root).select(
        F.col("id").alias("card_id"), "pulled_at", "position",
        *[clean_price(C.first_vendor(v)).alias(v) for v in C.VENDORS])
    return C.vendor_spread(f)


def market_release_features(spark: SparkSession, root: str) -> DataFrame:
    """Release dates, exclusivity, days since release, first market and delay per card element."""
    f = C.release_features(_feed(spark, root), F.to_date(F.col("pulled_at")))
    return f.select(
        F.col("id").alias("card_id"), "pulled_at", "position",
        F.col("tcg_date_parsed").alias("tcg_date"), F.col("ocg_date_parsed").alias("ocg_date"),
        "is_tcg_exclusive", "is_ocg_exclusive", "days_since_tcg_release", "days_since_ocg_release",
        "first_market", "market_delay")


def card_text_features(spark: SparkSession, root: str) -> DataFrame:
    """Format count, word count, archetype flag and attribute override per card element."""
    f = C.text_features(_feed(spark, root))
    return f.select(F.col("id").alias("card_id"), "pulled_at", "position", "num_formats",
                    "desc_length", "has_archetype", F.col("attribute_final").alias("attribute"))


def status_domain_fills(spark: SparkSession, root: str) -> DataFrame:
    """Restriction statuses and ordinal fields checked against their domains, with fills."""
    f = C.domain_fills(_feed(spark, root))
    return f.select(
        F.col("id").alias("card_id"), "pulled_at", "position",
        "banlist_tcg", "banlist_tcg_rank", "banlist_ocg", "banlist_ocg_rank",
        "banlist_goat", "banlist_goat_rank", "level", "scale", "linkval", "archetype", "attribute")


def first_printing_latest_payload(spark: SparkSession, root: str) -> DataFrame:
    """Per card of the latest payload with a valid TCG date: its earliest-dated first printing."""
    return first_printings(C.latest_payload(_feed(spark, root)))


def first_printings(feed: DataFrame) -> DataFrame:
    """Per card: the printing row with the smallest (TCG date, position, set index) among rows with a
    parseable TCG date; cards without one are dropped."""
    x = C.explode_sets(feed)
    x = x.withColumn("tcg_date", parse_ymd(C.first_misc("tcg_date"))).where(F.col("tcg_date").isNotNull())
    best = F.min(F.struct("tcg_date", "position", "set_index", F.col("s.set_name").alias("set_name"),
                          F.col("s.set_code").alias("set_code"), F.col("s.set_rarity").alias("set_rarity")))
    g = x.groupBy(F.col("id").alias("card_id")).agg(best.alias("b"))
    return g.select("card_id", "b.tcg_date", "b.position", F.col("b.set_index").cast("int").alias("set_index"),
                    "b.set_name", "b.set_code", "b.set_rarity")


def compose_card_text(spark: SparkSession, root: str) -> DataFrame:
    """Embedding input text of every element of the latest payload."""
    latest = C.latest_payload(_feed(spark, root))
    return latest.select(F.col("id").alias("card_id"), "position", C.compose_text().alias("embed_text"))


def printing_composite_keys(spark: SparkSession, root: str) -> DataFrame:
    """Printing key of card id, rarity code and set code for every printing of the latest payload,
    with the number of printings that share it."""
    x = C.explode_sets(C.latest_payload(_feed(spark, root)))
    keyed = x.select("position", F.col("set_index").cast("int").alias("set_index"), F.col("id").alias("card_id"),
                     F.concat_ws("_", F.col("id").cast("string"),
                                 F.coalesce(F.col("s.set_rarity_code"), F.lit("")),
                                 F.coalesce(F.col("s.set_code"), F.lit(""))).alias("unique_id"))
    dup = keyed.groupBy("unique_id").agg(F.count(F.lit(1)).alias("duplicates"))
    return keyed.join(dup, on="unique_id", how="inner").select(
        "position", "set_index", "card_id", "unique_id", "duplicates")


ROLLUP_MEASURES = ("price",) + C.VENDORS + C.MISC_COUNTS
ROLLUP_STATS = ("mean", "max", "min", "std", "median")


def rollup_measures(feed: DataFrame) -> DataFrame:
    """Printing-level measures: cleaned set price, vendor prices and view and vote counts."""
    x = C.explode_sets(feed)
    return x.select(
        "pulled_at", F.col("id").alias("card_id"),
        clean_price(F.col("s.set_price")).alias("price"),
        *[clean_price(C.first_vendor(v)).alias(v) for v in C.VENDORS],
        *[C.first_misc(m).cast("double").alias(m) for m in C.MISC_COUNTS])


def entity_rollup_of(measures: DataFrame, keys=("pulled_at", "card_id")) -> DataFrame:
    """Mean, max, min, sample std and exact median of every measure per key."""
    aggs = []
    for m in ROLLUP_MEASURES:
        aggs += [F.avg(m).alias(f"{m}_mean"), F.max(m).alias(f"{m}_max"), F.min(m).alias(f"{m}_min"),
                 F.stddev_samp(m).alias(f"{m}_std"), F.percentile(F.col(m), F.lit(0.5)).alias(f"{m}_median")]
    return measures.groupBy(*keys).agg(*aggs)


def entity_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Per pull and card: five statistics of nine printing-level measures.

    Elements are clustered by (card, payload) once; the printings and their statistics are then
    computed inside those partitions."""
    return entity_rollup_of(rollup_measures(C.clustered_elements(tables.card_feed(spark, root))))


ENCODED_FIELDS = (("humanReadableCardType", "subtype_code"), ("race", "race_code"),
                  ("archetype", "archetype_code"), ("attribute", "attribute_code"), ("frameType", "frame_code"))


def encode_labels_of(df: DataFrame, fields=ENCODED_FIELDS, missing: str = "Unknown") -> DataFrame:
    """Zero-based codes in ascending code-point order of each field's distinct values.

    All fields' dictionaries come from one pass: the fields are stacked as (code, value) pairs,
    made distinct and numbered by a window partitioned by field, so each window partition holds
    one field's distinct values. The dictionary is materialised once and joined back per field,
    broadcast after a size check."""
    out = df
    for field, _ in fields:
        out = out.withColumn(field, F.coalesce(F.col(field), F.lit(missing)))
    pairs = F.array(*[F.struct(F.lit(code).alias("code_name"), F.col(field).alias("value")) for field, code in fields])
    stacked = out.select(F.explode(pairs).alias("kv")).select("kv.*").distinct()
    numbered = stacked.withColumn(
        "code", (F.row_number().over(Window.partitionBy("code_name").orderBy("value")) - 1).cast("int"))
    dictionary = checkpointed(numbered)
    for field, code in fields:
        d = dictionary.where(F.col("code_name") == code).select(F.col("value").alias(field), F.col("code").alias(code))
        out = out.join(d, on=field, how="inner")
    return out


def encode_labels(spark: SparkSession, root: str) -> DataFrame:
    """Codes of the nominal card fields of the latest payload."""
    latest = C.latest_payload(_feed(spark, root)).select(
        F.col("id").alias("card_id"), "position", *[f for f, _ in ENCODED_FIELDS])
    return encode_labels_of(latest).select("card_id", "position", *[c for _, c in ENCODED_FIELDS])


def latest_release_rows(feed: DataFrame) -> DataFrame:
    x = C.explode_sets(C.latest_payload(feed))
    return x.select("archetype", "pulled_at", C.release_month(C.first_misc("tcg_date")).alias("release_month"))


def family_release_counts(spark: SparkSession, root: str) -> DataFrame:
    """Printings per family and release month in the latest payload, newest month first."""
    rows = latest_release_rows(_feed(spark, root))
    g = rows.groupBy("archetype", "release_month").agg(F.count(F.lit(1)).alias("printings"))
    return g.orderBy(F.desc_nulls_last("release_month"), F.asc_nulls_last("archetype"))


def family_recency_of(rows: DataFrame) -> DataFrame:
    fam = rows.where(F.col("archetype").isNotNull()).groupBy("archetype").agg(
        F.max("release_month").alias("latest_month"), F.max("pulled_at").alias("_as_of"))
    return fam.select("archetype", "latest_month",
                      F.datediff(F.to_date("_as_of"), F.col("latest_month")).alias("days_since"))


def family_release_recency(spark: SparkSession, root: str) -> DataFrame:
    """Per family: its latest release month and whole days from it to the payload date."""
    return family_recency_of(latest_release_rows(_feed(spark, root)))


def family_staleness_histogram(spark: SparkSession, root: str, width: int = 30, above: int = 90) -> DataFrame:
    """Printings of the latest payload by days since their family's latest release, in ``width``-day
    bins, for families without a release for more than ``above`` days."""
    from cardlens.plans.prices import width_histogram
    rows = latest_release_rows(_feed(spark, root))
    fam = family_recency_of(rows)
    per_row = rows.where(F.col("archetype").isNotNull()).join(fam.select("archetype", "days_since"), on="archetype")
    return width_histogram(per_row.where(F.col("days_since") > above), "days_since", width)


def stale_families(spark: SparkSession, root: str, days: int = 3650) -> DataFrame:
    """Families with no new release for more than ``days`` days, most stale first."""
    stale = family_release_recency(spark, root).where(F.col("days_since") > days)
    bucket = -F.floor(F.col("days_since") / F.lit(365))
    ranked = ordered_row_number(stale, [F.desc("days_since"), F.asc("archetype")], bucket, name="rank")
    return ranked.select("rank", "archetype", "latest_month", "days_since")


STATIC_KEYS = ["id", "name", "set_name", "set_code", "set_rarity"]
STATIC_COLUMNS = ["type", "frameType", "race", "attribute", "archetype", "level"]


def static_lookup(feed: DataFrame) -> DataFrame:
    """Static columns per printing key of the latest payload, from its first (position, set) row."""
    x = C.explode_sets(C.latest_payload(feed)).select(
        "id", "name", F.col("s.set_name").alias("set_name"), F.col("s.set_code").alias("set_code"),
        F.col("s.set_rarity").alias("set_rarity"), "position", "set_index", *STATIC_COLUMNS)
    first = F.min(F.struct("position", "set_index", *STATIC_COLUMNS))
    g = x.groupBy(*STATIC_KEYS).agg(first.alias("f"))
    return g.select(*STATIC_KEYS, *[F.col(f"f.{c}").alias(c) for c in STATIC_COLUMNS])


def enrich_from_latest(panel: DataFrame, lookup: DataFrame) -> DataFrame:
    """Left-join static columns onto every panel row; keys match null to null.

    The lookup has one row per printing of one payload. Adaptive execution broadcasts it while it is
    small and shuffles both sides beyond that."""
    lk = lookup.select(*[F.col(k).alias(f"_k_{k}") for k in STATIC_KEYS], *STATIC_COLUMNS)
    cond = [panel[k].eqNullSafe(lk[f"_k_{k}"]) for k in STATIC_KEYS]
    j = panel.join(lk, on=cond, how="left")
    return j.select("id", "time_pulled", "name", "set_name", "set_code", "set_rarity", *STATIC_COLUMNS)


def static_enrichment(spark: SparkSession, root: str) -> DataFrame:
    """Static card columns from the latest payload on every historical price row."""
    return enrich_from_latest(tables.price_panel(spark, root), static_lookup(_feed(spark, root)))


# ---------------------------------------------------------------- the 56-column daily snapshot

SNAPSHOT_COLUMNS = [
    "card_id", "name", "desc", "pend_desc", "monster_desc", "type", "subtype", "frame", "race",
    "archetype", "atk", "def", "level", "attribute", "linkval", "linkmarkers", "scale",
    "set_name", "rarity", "rarity_code", "price", "tcgplayer_price", "ebay_price", "amazon_price",
    "coolstuffinc_price", "banlist_tcg", "banlist_ocg", "banlist_goat", "has_effect", "views",
    "viewsweek", "upvotes", "downvotes", "formats", "tcg_date", "ocg_date", "md_rarity", "konami_id",
    "time_pulled", "set_code", "num_printings", "num_rarities", "num_formats", "has_archetype",
    "average_price", "max_price", "min_price", "price_range", "price_stddev", "is_tcg_exclusive",
    "is_ocg_exclusive", "days_since_tcg_release", "days_since_ocg_release", "first_market",
    "market_delay", "desc_length",
]


ELEMENT_FIELDS = ["name", "desc", "pend_desc", "monster_desc", "type", "humanReadableCardType", "frameType",
                  "race", "archetype", "atk", "def", "level", "attribute", "linkval", "linkmarkers", "scale",
                  "card_prices", "banlist_info", "misc_info"]


def catalog_snapshot(feed: DataFrame) -> DataFrame:
    """The deduplicated 56-column feature snapshot of every payload.

    Steps in order: flatten printings, keep cards with a release date string, count printings and
    rarities, keep the first row per (card, set, rarity) with its first non-null set code, add
    spread, release and text features, check domains (so an unknown status ends as Not Banned and
    an unknown rarity as null), fill, and give every row its card's latest name.

    Elements are shuffled once, by card; the printings, their grouping, the counts and the join with
    the card names, a narrow aggregate with one row per card, stay inside those partitions."""
    dated = C.first_misc("tcg_date").isNotNull() | C.first_misc("ocg_date").isNotNull()
    x = C.explode_sets(C.clustered_elements(feed, by=("id",)).where(dated)).select(
        F.col("id").alias("card_id"), "pulled_at", "position", "set_index",
        F.col("s.set_name").alias("set_name"), F.col("s.set_rarity").alias("rarity"),
        F.col("s.set_code").alias("set_code"), F.col("s.set_rarity_code").alias("rarity_code"),
        F.col("s.set_price").alias("set_price"), *ELEMENT_FIELDS)
    g = C.dedup_printings(x, counts_before=True, carry=("rarity_code", "set_price", *ELEMENT_FIELDS))
    rows = C.vendor_spread(g.select("*", *[clean_price(C.first_vendor(v)).alias(v) for v in C.VENDORS]))
    rows = C.release_features(rows, F.to_date(F.col("pulled_at")))
    rows = C.text_features(rows)
    rows = C.domain_fills(rows)
    snap = rows.select(
        "card_id", "name", "desc", "pend_desc", "monster_desc", "type",
        F.col("humanReadableCardType").alias("subtype"), F.col("frameType").alias("frame"), "race",
        "archetype", "atk", "def", "level", "attribute", "linkval", "linkmarkers", "scale",
        "set_name", D.in_domain(F.col("rarity"), D.RARITY_ORDER).alias("rarity"),
        "rarity_code", clean_price(F.col("set_price")).alias("price"),
        *C.VENDORS, "banlist_tcg", "banlist_ocg", "banlist_goat",
        *[C.first_misc(m).alias(m) for m in ("has_effect",) + C.MISC_COUNTS],
        C.first_misc("formats").alias("formats"),
        F.col("tcg_date_parsed").alias("tcg_date"), F.col("ocg_date_parsed").alias("ocg_date"),
        F.coalesce(C.first_misc("md_rarity"), F.lit(D.FILLS["md_rarity"])).alias("md_rarity"),
        C.first_misc("konami_id").alias("konami_id"),
        F.col("pulled_at").alias("time_pulled"), "set_code", "num_printings", "num_rarities",
        "num_formats", "has_archetype", "average_price", "max_price", "min_price", "price_range",
        "price_stddev", "is_tcg_exclusive", "is_ocg_exclusive", "days_since_tcg_release",
        "days_since_ocg_release", "first_market", "market_delay", "desc_length")
    names = latest_names(feed.where(dated & (F.size("card_sets") > 0)), "id", "name", "pulled_at")
    named = snap.join(names.withColumnRenamed("id", "card_id"), on="card_id", how="left")
    return named.withColumn("name", F.col("_latest_name")).select(*SNAPSHOT_COLUMNS)


def latest_names(df: DataFrame, key: str, name: str, time: str) -> DataFrame:
    """Per entity: the name of its most recent row with a non-null name (one row per entity)."""
    return (df.where(F.col(name).isNotNull()).groupBy(key)
            .agg(F.max(F.struct(time, name))[name].alias("_latest_name")))


def standardize_names(df: DataFrame, key: str, name: str, time: str) -> DataFrame:
    """Every row gets its entity's most recent non-null name; all-null entities stay null."""
    latest = latest_names(df, key, name, time)
    return df.join(latest, on=key, how="left").withColumn(name, F.col("_latest_name")).drop("_latest_name")


def daily_catalog_snapshot(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Daily catalog job: the 56-column snapshot written per pull and read back.

    With a ``target``, the snapshot table there is continued: pulls it holds already are replaced."""
    out = target or fresh_folder(spark, "catalog_snapshot")
    snapshots.write_snapshot(catalog_snapshot(tables.card_feed(spark, root)), out)
    return snapshots.read_snapshot(spark, out, SNAPSHOT_COLUMNS)
