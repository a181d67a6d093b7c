"""Declared schemas of the tables the jobs read, as Spark DDL. Every column is nullable."""

from __future__ import annotations

PRICE_PANEL = (
    "`id` BIGINT, `name` STRING, `desc` STRING, `set_name` STRING, `set_code` STRING, "
    "`set_rarity` STRING, `set_price` DOUBLE, `tcgplayer_price` DOUBLE, "
    "`tcg_months_since_rel` DOUBLE, `time_pulled` TIMESTAMP_NTZ, `date_pulled` DATE, "
    "`source_file` STRING, `landed_at` TIMESTAMP_NTZ"
)

PRICE_PANEL_COLUMNS = ["id", "name", "desc", "set_name", "set_code", "set_rarity", "set_price",
                       "tcgplayer_price", "tcg_months_since_rel", "time_pulled", "date_pulled",
                       "source_file", "landed_at"]

CARD_SET = "STRUCT<set_name: STRING, set_code: STRING, set_rarity: STRING, set_rarity_code: STRING, set_price: STRING>"
CARD_PRICE = ("STRUCT<tcgplayer_price: STRING, ebay_price: STRING, amazon_price: STRING, "
              "coolstuffinc_price: STRING>")
BANLIST_INFO = "STRUCT<ban_tcg: STRING, ban_ocg: STRING, ban_goat: STRING>"
MISC_INFO = ("STRUCT<has_effect: INT, views: BIGINT, viewsweek: BIGINT, upvotes: BIGINT, downvotes: BIGINT, "
             "formats: ARRAY<STRING>, tcg_date: STRING, ocg_date: STRING, md_rarity: STRING, konami_id: BIGINT>")

# Fields of one card element of the catalog payload, in payload order.
CARD_FIELDS_DDL = (
    "`id` BIGINT, `name` STRING, `desc` STRING, `pend_desc` STRING, `monster_desc` STRING, "
    "`type` STRING, `humanReadableCardType` STRING, `frameType` STRING, `race` STRING, "
    "`archetype` STRING, `atk` INT, `def` INT, `level` INT, `attribute` STRING, `linkval` INT, "
    "`linkmarkers` ARRAY<STRING>, `scale` INT, "
    f"`card_sets` ARRAY<{CARD_SET}>, `card_prices` ARRAY<{CARD_PRICE}>, "
    f"`banlist_info` {BANLIST_INFO}, `misc_info` ARRAY<{MISC_INFO}>"
)

CARD_ELEMENT = CARD_FIELDS_DDL

# The landed payload document: {"data": [card, ...]}.
CATALOG_PAYLOAD = f"`data` ARRAY<STRUCT<{CARD_FIELDS_DDL.replace('`', '')}>>"

CARD_FEED = (
    "`id` BIGINT, `pulled_at` TIMESTAMP_NTZ, `payload_file` STRING, `position` INT, "
    "`name` STRING, `desc` STRING, `pend_desc` STRING, `monster_desc` STRING, `type` STRING, "
    "`humanReadableCardType` STRING, `frameType` STRING, `race` STRING, `archetype` STRING, "
    "`atk` INT, `def` INT, `level` INT, `attribute` STRING, `linkval` INT, "
    "`linkmarkers` ARRAY<STRING>, `scale` INT, "
    f"`card_sets` ARRAY<{CARD_SET}>, `card_prices` ARRAY<{CARD_PRICE}>, "
    f"`banlist_info` {BANLIST_INFO}, `misc_info` ARRAY<{MISC_INFO}>"
)

STATUS_LISTS = (
    "`format` STRING, `date` DATE, `card_name` STRING, `status` STRING, `card_id` BIGINT, "
    "`pretty_url` STRING, `type` STRING"
)

STATUS_INDEX = (
    "`format` STRING, `date` DATE, `payload_ok` BOOLEAN")

MODEL_RESPONSES = (
    "`request_id` STRING, `item_id` BIGINT, `run` INT, `step` INT, `model` STRING, `response` STRING"
)

LABEL_LOG = (
    "`card_id` BIGINT, `card_name` STRING, `category` STRING, `justification` STRING, "
    "`card_text` STRING, `model` STRING, `run` INT"
)

PAIR_JUDGMENTS = (
    "`item1` BIGINT, `item2` BIGINT, `breakdown1` STRING, `breakdown2` STRING, `decision` STRING"
)

TEXT_VECTORS = (
    "`embed_text` STRING, `embedding` ARRAY<FLOAT>")

PROMPT_CHAIN = (
    "`chain` STRING, `step` INT, `prompt` STRING")

TABLES = {
    "price_panel": PRICE_PANEL,
    "card_feed": CARD_FEED,
    "status_lists": STATUS_LISTS,
    "status_index": STATUS_INDEX,
    "model_responses": MODEL_RESPONSES,
    "label_log": LABEL_LOG,
    "pair_judgments": PAIR_JUDGMENTS,
    "text_vectors": TEXT_VECTORS,
    "prompt_chain": PROMPT_CHAIN,
}
