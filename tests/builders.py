"""Small input tables built inside tests, with every column of the real schemas."""

from __future__ import annotations

import datetime as dt

from cardlens.sources import schemas

PANEL_DEFAULTS = dict(name="Card", desc="text", set_name="Set", set_code="S-1", set_rarity="Common",
                      set_price=1.0, tcgplayer_price=1.0, tcg_months_since_rel=10.0, source_file=None,
                      landed_at=None)


def day(i: int) -> dt.datetime:
    return dt.datetime(2025, 7, 1, 20, 0, 0) + dt.timedelta(days=i)


def panel(spark, rows: list[dict]):
    """Price panel rows; each dict needs ``id`` and ``day`` (an int) and may override columns."""
    out = []
    for r in rows:
        v = {**PANEL_DEFAULTS, **r}
        t = day(v.pop("day"))
        v.setdefault("time_pulled", t)
        v["date_pulled"] = v["time_pulled"].date()
        v["source_file"] = v["source_file"] or f"daily_prices_{v['date_pulled'].isoformat()}.csv"
        v["landed_at"] = v["landed_at"] or v["time_pulled"] + dt.timedelta(minutes=5)
        out.append(tuple(v[c] for c in schemas.PRICE_PANEL_COLUMNS))
    return spark.createDataFrame(out, schemas.PRICE_PANEL)


def card(spark, rows: list[dict]):
    """card_feed rows; each dict needs ``id`` and ``position`` and may set any field."""
    names = ["id", "pulled_at", "payload_file", "position", "name", "desc", "pend_desc", "monster_desc", "type",
             "humanReadableCardType", "frameType", "race", "archetype", "atk", "def", "level", "attribute",
             "linkval", "linkmarkers", "scale", "card_sets", "card_prices", "banlist_info", "misc_info"]
    out = []
    for r in rows:
        v = {"pulled_at": day(0), "payload_file": "payload.json", **r}
        out.append(tuple(v.get(c) for c in names))
    return spark.createDataFrame(out, schemas.CARD_FEED)


def card_set(name="Set", code="S-1", rarity="Common", rarity_code="(C)", price="1.00"):
    return (name, code, rarity, rarity_code, price)


def misc(tcg_date=None, ocg_date=None, formats=None, views=None):
    return (1, views, None, None, None, formats, tcg_date, ocg_date, None, None)
