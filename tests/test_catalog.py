"""Catalog flattening, features and domains on small hand-built payload rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cardlens.functions.columns import clean_price, file_date, word_count
from cardlens.operators import catalog as C
from cardlens.plans import catalog
from tests.builders import card, card_set, day, misc


def test_clean_price_rules(spark):
    df = spark.createDataFrame([("1.50",), ("0.00",), ("",), ("0",), ("x",), (None,), ("1e3",)], "p STRING")
    assert [r[0] for r in df.select(clean_price("p")).collect()] == [1.5, None, None, 0.0, None, None, None]


def test_word_count_uses_unicode_whitespace(spark):
    df = spark.createDataFrame([(" a  b ",), ("",), (None,), ("x y\r\nz\tw",)], "t STRING")
    assert [r[0] for r in df.select(word_count("t")).collect()] == [2, 0, 0, 4]


def test_file_date_forms(spark):
    df = spark.createDataFrame([("daily_prices_2025-07-06.csv",), ("daily_prices_2025_07_06.csv",),
                                ("daily_prices_backup.csv",), ("x_2025-13-40.csv",)], "f STRING")
    got = [r[0] for r in df.select(file_date("f")).collect()]
    assert [str(g) if g else None for g in got] == ["2025-07-06", "2025-07-06", None, None]


def test_null_or_empty_sets_give_no_printing_rows(spark):
    feed = card(spark, [dict(id=1, position=0, card_sets=None), dict(id=2, position=1, card_sets=[]),
                        dict(id=3, position=2, card_sets=[card_set()], card_prices=[])])
    rows = C.flatten_printings(feed).collect()
    assert [r["card_id"] for r in rows] == [3]
    assert all(rows[0][v] is None for v in C.VENDORS)


def test_vendor_spread_examples(spark):
    feed = card(spark, [dict(id=1, position=0, card_prices=[("1", "3", None, None)]),
                        dict(id=2, position=1, card_prices=[("5", None, None, None)])])
    spark_rows = {r["card_id"]: r for r in C.vendor_spread(
        feed.select(F.col("id").alias("card_id"), *[clean_price(C.first_vendor(v)).alias(v) for v in C.VENDORS])
    ).collect()}
    a, b = spark_rows[1], spark_rows[2]
    assert (a["average_price"], a["price_range"]) == (2.0, 2.0)
    assert a["price_stddev"] == pytest.approx(1.414214, abs=1e-6)
    assert (b["average_price"], b["price_range"], b["price_stddev"]) == (5.0, 0.0, None)


def test_release_features_examples(spark):
    feed = card(spark, [dict(id=1, position=0, misc_info=[misc("2020-01-01", "bad")]),
                        dict(id=2, position=1, misc_info=[misc("2020-01-01", "2020-01-01")]),
                        dict(id=3, position=2, misc_info=None)])
    rows = {r["id"]: r for r in C.release_features(feed, F.to_date("pulled_at")).collect()}
    assert (rows[1]["is_tcg_exclusive"], rows[1]["first_market"], rows[1]["market_delay"]) == (0, "TCG", None)
    assert (rows[2]["first_market"], rows[2]["market_delay"]) == ("Unknown", 0)
    assert (rows[3]["is_tcg_exclusive"], rows[3]["is_ocg_exclusive"]) == (1, 1)


def test_domains_and_fills(spark):
    feed = card(spark, [dict(id=1, position=0, level=14, scale=3, linkval=7, banlist_info=("Banned", None, "Limited"),
                             frameType="spell", attribute=None, archetype=None),
                        dict(id=2, position=1, level=4, banlist_info=None, attribute=None, frameType="effect")])
    rows = {r["id"]: r for r in C.domain_fills(feed).collect()}
    a, b = rows[1], rows[2]
    assert (a["level"], a["scale"], a["linkval"]) == (None, 3, None)
    assert (a["banlist_tcg"], a["banlist_tcg_rank"], a["banlist_goat"], a["banlist_goat_rank"]) == ("Not Banned", 0, "Limited", 2)
    assert (a["attribute"], a["archetype"]) == ("Spell", "None")
    assert (b["level"], b["banlist_ocg"], b["attribute"]) == (4, "Not Banned", "None")


def test_dedup_keeps_first_row_and_first_code(spark):
    sets = [card_set(code=None, price="1.00"), card_set(code="B", price="2.00")]
    feed = card(spark, [dict(id=1, position=0, card_sets=sets, misc_info=[misc("2020-01-01")])])
    d = C.dedup_printings(C.flatten_printings(feed)).collect()
    assert len(d) == 1 and d[0]["set_code"] == "B" and d[0]["num_printings"] == 2 and d[0]["first_set_index"] == 0
    s = catalog.set_level_table(feed).collect()
    assert len(s) == 1 and (s[0]["set_code"], s[0]["price"], s[0]["num_printings"]) == ("B", 1.0, 1)


def test_copies_of_an_element_count_once(spark):
    row = dict(id=1, position=0, card_sets=[card_set()], misc_info=[misc("2020-01-01")])
    feed = C.distinct_elements(card(spark, [row, row]))
    assert C.flatten_printings(feed).count() == 1


def test_snapshot_has_56_columns_and_domains(spark):
    feed = card(spark, [dict(id=1, position=0, name="Old", card_sets=[card_set(rarity="Mythic Foil")],
                             misc_info=[misc("2020-01-01")], banlist_info=("Banned", None, None)),
                        dict(id=1, position=0, name="New", pulled_at=day(7),
                             card_sets=[card_set()], misc_info=[misc("2020-01-01")])])
    snap = catalog.catalog_snapshot(feed)
    assert snap.columns == catalog.SNAPSHOT_COLUMNS and len(snap.columns) == 56
    rows = snap.collect()
    assert {r["name"] for r in rows} == {"New"}
    old = [r for r in rows if r["rarity"] is None][0]
    assert old["banlist_tcg"] == "Not Banned"


def test_first_printing_drops_cards_without_dates(spark):
    feed = card(spark, [dict(id=1, position=0, card_sets=[card_set()], misc_info=[misc(None, "2020-01-01")]),
                        dict(id=2, position=1, card_sets=[card_set(), card_set(name="Other")],
                             misc_info=[misc("2019-05-01")])])
    rows = catalog.first_printings(feed).collect()
    assert [(r["card_id"], r["set_index"], str(r["tcg_date"])) for r in rows] == [(2, 0, "2019-05-01")]


def test_snapshot_moves_each_element_once(spark):
    feed = card(spark, [dict(id=1, position=0, card_sets=[card_set()], misc_info=[misc("2020-01-01")])])
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:   # as with tables too large to broadcast: the elements and the card names are shuffled by card
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        plan = catalog.catalog_snapshot(feed)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("Exchange hashpartitioning") == 2
