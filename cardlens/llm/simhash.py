"""Near-duplicate documents by SimHash fingerprints that differ in at most three bits.

The 64 bits are dealt into five parts. Three differing bits leave at least two parts equal, so near
fingerprints meet at one of ten places, each named by two parts. Those that meet are compared there, and
one link is kept for each that is reached, not one for every pair.

Where many fingerprints share a place, the bits that may still differ are dealt into five parts again, which
leads to ten finer places. This ends when so few bits are left that a place holds few fingerprints by
construction, so no place is compared as a whole however many texts are alike, and no link is lost.

Defined results: texts without words have fingerprint zero, as do null texts, and are linked like any
other. Documents with equal fingerprints are linked. Rows without ``doc_id`` take part, but never
name a group: in one without any id, ``component_id`` is null. Rows that repeat an id count as one
document.
"""

from __future__ import annotations

import functools
import itertools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.operators.components import components
from cardlens.session import checkpointed

SHINGLE = 3
MAX_BITS = 3
PARTS = 5                                      # two of them are equal if three bits differ
FEW = 1000                                     # so many fingerprints of one place are compared directly
LAST_BITS = 10                                 # a place that leaves no more bits open holds few in any case
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1
_BYTE = np.arange(8) * 256


def text_fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """Signed 64-bit fingerprint: each bit is 1 if it is set in more than half of the shingle hashes."""
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle, len(words)))), strict=False)
    hashes = np.fromiter((xxhash.xxh64_intdigest(x, 42) for x in map(b" ".join, runs)), np.uint64)
    # how often each bit is set, from how often each byte value occurs at each of the eight places
    counts = np.bincount((hashes.view(np.uint8).reshape(-1, 8) + _BYTE).ravel(), minlength=2048)
    set_bits = counts.reshape(8, 256) @ _BITS
    return int(np.packbits((2 * set_bits > len(hashes)).ravel(), bitorder="little").view(np.int64)[0])


def fingerprint(text: str = "text", shingle: int = SHINGLE) -> Column:
    def of(column: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(x.as_py(), shingle) for x in column], pa.int64())
    return F.arrow_udf(of, "long")(text)


def _signed(x: int) -> int:
    return x - 2**64 if x >= 2**63 else x


def _finer(mask: int) -> list[int]:
    """``mask`` with two more parts of the bits that it leaves open, in all ten ways."""
    free = [b for b in range(64) if not mask >> b & 1]
    parts = [sum(1 << b for b in free[i::PARTS]) for i in range(PARTS)]
    return [_signed((mask | x | y) % 2**64) for x, y in itertools.combinations(parts, PARTS - MAX_BITS)]


def _ties(places: pa.Array) -> pa.Array:
    """Per list of fingerprints, links that connect all those at distance 3 or less: one for each that is reached."""
    size, a, b = [0], [], []
    for place in places:
        left = place.values.to_numpy().view(np.uint64)
        found = 0
        while len(left):
            reached, left = [left[0]], left[1:]
            while reached and len(left):
                x = reached.pop()
                near = np.bitwise_count(left ^ x) <= MAX_BITS
                if near.any():
                    new = left[near]
                    a.append(np.full(len(new), x))
                    b.append(new)
                    found += len(new)
                    reached.extend(new)
                    left = left[~near]
        size.append(size[-1] + found)
    ends = [pa.array(np.concatenate(x).view(np.int64) if x else [], pa.int64()) for x in (a, b)]
    return pa.ListArray.from_arrays(pa.array(size, pa.int32()), pa.StructArray.from_arrays(ends, names=["a", "b"]))


def near_links(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints ``fp`` at distance 3 or less.

    Not every such pair gets a link of its own, but its two ends are always connected."""
    spark, place = fingerprints.sparkSession, ["mask", "key"]
    ties = F.arrow_udf(_ties, "array<struct<a:long,b:long>>")
    rows = fingerprints.select("fp", F.explode(F.array(*map(F.lit, _finer(0)))).alias("mask"))
    links = []
    while True:
        rows = rows.select("mask", F.col("fp").bitwiseAND(F.col("mask")).alias("key"), "fp")
        met = checkpointed(rows.groupBy(*place).agg(F.count("*").alias("n"), F.min("fp").alias("a"), F.max("fp").alias("b")).where("n > 1"))
        few = (F.col("n") <= FEW) | (F.bit_count("mask") >= 64 - LAST_BITS)
        links.append(met.where((F.col("n") == 2) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= MAX_BITS)).select("a", "b"))
        links.append(rows.join(met.where((F.col("n") > 2) & few).select(*place), place).groupBy(*place)
                     .agg(F.collect_list("fp").alias("all")).select(F.explode(ties("all")).alias("link")).select("link.*"))
        many = met.where(~few)
        masks = [r["mask"] for r in many.select("mask").distinct().collect()]
        if not masks:
            return functools.reduce(DataFrame.union, links).distinct()
        finer = spark.createDataFrame([(m, x) for m in masks for x in _finer(m % 2**64)], "mask long, finer long")
        rows = checkpointed(rows.join(many.select(*place), place).join(F.broadcast(finer), "mask")
                            .select("fp", F.col("finer").alias("mask")).distinct())


def _members(docs: DataFrame, shingle: int) -> DataFrame:
    """Per row of ``docs``: doc_id, hash of the text, fingerprint, and of its group the smallest doc_id and hash."""
    rows = checkpointed(docs.select("doc_id", F.xxhash64("text").alias("hash"), fingerprint("text", shingle).alias("fp")))
    # each fingerprint goes to ten places, so the partitions must not be merged by their size now
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    first = checkpointed(rows.groupBy("fp").agg(F.min("doc_id").alias("id"), F.min("hash").alias("least")).repartition(parts, "fp"))
    groups = components(near_links(first))
    tied = first.join(groups, first["fp"] == groups["node"], "left").select(
        "fp", "id", "least", F.coalesce("component", "fp").alias("component"))
    heads = tied.groupBy("component").agg(F.min("id").alias("component_id"), F.min("least").alias("least"))
    return rows.join(tied.select("fp", "component").join(heads, "component").drop("component"), "fp")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """Per row of ``docs``: doc_id, its fingerprint (64-bit number) and component_id, the smallest
    doc_id that it reaches through fingerprints at most three bits apart."""
    return _members(docs, shingle).select("doc_id", F.col("fp").alias("fingerprint"), "component_id")


def one_per_group(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with only the document of the smallest id of each near-duplicate group.

    If no document of a group has an id, one text of it stays."""
    stays = F.when(F.col("component_id").isNull(), F.col("hash") == F.col("least")).otherwise(F.col("doc_id").eqNullSafe(F.col("component_id")))
    extra = _members(docs, shingle).where(~stays).select(F.col("doc_id").alias("id"), "hash").distinct()
    return docs.join(extra, docs["doc_id"].eqNullSafe(extra["id"]) & (F.xxhash64(docs["text"]) == extra["hash"]), "left_anti")
