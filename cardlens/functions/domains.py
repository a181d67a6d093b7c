"""Ordered value domains of the catalog snapshot and the fill values for missing entries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Restriction statuses, least to most restricted.
STATUS_ORDER = ["Not Banned", "Semi-Limited", "Limited", "Forbidden"]

# The three restricted statuses kept in a restriction history.
RESTRICTED = ["Forbidden", "Limited", "Semi-Limited"]

# Printing rarities in the catalog's own order, from Common to the rarest and the special markers.
RARITY_ORDER = [
    "Common",
    "Short Print",
    "Super Short Print",
    "Rare",
    "Super Rare",
    "Ultra Rare",
    "Secret Rare",
    "Normal Parallel Rare",
    "Duel Terminal Normal Parallel Rare",
    "Duel Terminal Rare Parallel Rare",
    "Duel Terminal Super Parallel Rare",
    "Duel Terminal Ultra Parallel Rare",
    "Duel Terminal Normal Rare Parallel Rare",
    "Super Parallel Rare",
    "Ultra Parallel Rare",
    "Shatterfoil Rare",
    "Mosaic Rare",
    "Starfoil",
    "Starfoil Rare",
    "Gold Rare",
    "Premium Gold Rare",
    "Gold Secret Rare",
    "Platinum Rare",
    "Platinum Secret Rare",
    "Extra Secret Rare",
    "Extra Secret",
    "Ultra Secret Rare",
    "Prismatic Secret Rare",
    "Collector's Rare",
    "Ultimate Rare",
    "Ghost/Gold Rare",
    "Ghost Rare",
    "Starlight Rare",
    "Quarter Century Secret Rare",
    "10000 Secret Rare",
    "Ultra Rare (Pharaoh's Rare)",
    "European debut",
    "European & Oceanian debut",
    "Oceanian debut",
    "New",
    "Reprint",
    "2",
    "3",
    "Cr",
]

# Integer ranges of the ordinal card fields (inclusive).
LEVEL_RANGE = (0, 13)
SCALE_RANGE = (0, 13)
LINKVAL_RANGE = (1, 6)

# Fill values of the snapshot for missing entries.
FILLS = {
    "archetype": "None",
    "attribute": "None",
    "banlist_tcg": "Not Banned",
    "banlist_ocg": "Not Banned",
    "banlist_goat": "Not Banned",
    "md_rarity": "Unknown",
}


def in_domain(c: Column, values: list[str]) -> Column:
    """The value when it is one of ``values`` (exact), else null."""
    return F.when(c.isin(*values), c)


def in_range(c: Column, bounds: tuple[int, int]) -> Column:
    lo, hi = bounds
    return F.when(c.between(lo, hi), c)


def domain_rank(c: Column, values: list[str]) -> Column:
    """Zero-based position of the value in its ordered domain; null outside it."""
    return (F.nullif(F.array_position(F.array(*[F.lit(v) for v in values]), c), F.lit(0)) - 1).cast("int")


def status_or_default(c: Column) -> Column:
    """A restriction status inside the four known ones, anything else (``Banned``, null) as Not Banned."""
    return F.coalesce(in_domain(c, STATUS_ORDER), F.lit("Not Banned"))
