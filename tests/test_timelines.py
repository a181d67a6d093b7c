"""Calendar, versions, statuses at a pull, set and family profiles, and landed payloads on small rows."""

from __future__ import annotations

import datetime as dt
import json

from cardlens.plans import annotation, profiles, timelines


def day(n: int) -> dt.date:
    return dt.date(2025, 1, n)


def noon(n: int) -> dt.datetime:
    return dt.datetime(2025, 1, n, 12)


def test_calendar_tells_late_and_missed_days(spark):
    rows = [("p_2025-01-01.csv", noon(1), noon(9)), ("p_2025-01-03.csv", noon(4), noon(4)), ("undated.csv", noon(8), noon(8))]
    got = timelines.calendar_of(spark.createDataFrame(rows, "source_file string, time_pulled timestamp_ntz, landed_at timestamp_ntz"))
    assert {r["day"]: (r["status"], r["files"]) for r in got.collect()} == {
        day(1): ("on time", 1), day(2): ("missed", 0), day(3): ("late", 1)}


def test_versions_end_when_values_change_and_may_return(spark):
    feed = spark.createDataFrame(
        [(1, noon(d), p, "a", text, "t", None) for d, p, text in [(1, 0, "x"), (1, 1, "other"), (2, 0, "x"), (4, 0, None), (5, 0, None), (6, 0, "x")]],
        "id long, pulled_at timestamp_ntz, position int, name string, desc string, humanReadableCardType string, "
        "banlist_info struct<ban_tcg:string,ban_ocg:string>")
    got = [(r["version"], r["valid_from"], r["valid_to"], r["desc"]) for r in timelines.versions_of(feed).orderBy("version").collect()]
    assert got == [(1, noon(1), noon(4), "x"), (2, noon(4), noon(6), None), (3, noon(6), None, "x")]


def test_status_never_looks_ahead(spark):
    history = spark.createDataFrame([("a", day(3), "Limited"), ("b", day(6), "Forbidden")], "card_name string, date date, status string")
    rows = [(i, noon(d), day(d), name, 1.0) for i, (d, name) in enumerate([(2, "a"), (3, "a"), (5, "b"), (6, "a"), (9, "b"), (9, "c"), (9, None)])]
    daily = spark.createDataFrame(rows, "id long, time_pulled timestamp_ntz, date_pulled date, name string, price double")
    got = [(r["list_date"], r["status"], r["previous_status"]) for r in timelines.status_at(daily, history).orderBy("id").collect()]
    free = "Not Banned"
    assert got == [(None, None, None), (day(3), "Limited", None), (day(3), free, None), (day(6), free, "Limited"),
                   (day(6), "Forbidden", free), (day(6), free, free), (day(6), None, None)]


def test_set_profile_breaks_price_ties_by_card(spark):
    rows = [(2, "s", "r", 3.0), (1, "s", "r", 3.0), (1, "s", None, None), (1, "t", None, None), (1, None, "r", 1.0)]
    got = profiles.profile_of(spark.createDataFrame(rows, "card_id long, set_name string, rarity string, price double"))
    assert {tuple(r) for r in got.collect()} == {("s", 2, 3, 1, 6.0, 3.0, 1, 0.5), ("t", 1, 1, 0, None, None, None, None)}


def test_key_terms_leave_out_common_words(spark):
    cards = spark.createDataFrame([("f", "Draw fire, FIRE"), ("g", "draw ice"), (None, "ice"), ("h", None)], "archetype string, desc string")
    got = [(r["archetype"], r["rank"], r["word"], r["count"]) for r in profiles.key_terms(cards).orderBy("archetype", "rank").collect()]
    assert got == [("f", 1, "fire", 2), ("f", 2, "draw", 1), ("g", 1, "ice", 1), ("g", 2, "draw", 1)]


def test_list_cards_link_through_old_names(spark):
    lists = spark.createDataFrame([(1, " Old NAME"), (2, "twin"), (3, "nobody"), (4, None)], "card_id long, card_name string")
    feed = spark.createDataFrame([(7, "old name"), (7, "new name"), (8, "Twin"), (9, "twin "), (9, None)], "id long, name string")
    assert {tuple(r) for r in profiles.card_links(lists, feed).collect()} == {(1, 1, 1, 7), (2, 1, 2, None), (3, 1, 0, None), (4, 0, 0, None)}


def test_log_update_keeps_other_rows_and_can_be_repeated(spark):
    log = spark.createDataFrame([(1, "n", "Old", "j", "t", "m", 1), (1, "n", "Kept", "j", "t", "m", None), (2, "n", "Kept", "j", "t", "m", 1)],
                                "card_id long, card_name string, category string, justification string, card_text string, model string, run int")
    answers = spark.createDataFrame([(1, 1, "m", "New", "New", "k")], "item_id long, run int, model string, raw_category string, category string, justification string")
    panel = spark.createDataFrame([(1, noon(1), "z", "old"), (1, noon(2), "y", "new")], "id long, time_pulled timestamp_ntz, name string, desc string")
    once = annotation.updated_log(log, answers, panel)
    rows = sorted(map(tuple, once.collect()), key=str)
    assert len(rows) == 3 and (1, "y", "New", "k", "new", "m", 1) in rows
    assert sorted(map(tuple, annotation.updated_log(once, answers, panel).collect()), key=str) == rows
