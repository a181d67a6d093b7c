"""Find documents that hold benchmark questions, word for word or with other numbers and names.

Every text is read as a template: numbers, names (capitalised words) and units of measure become
typed placeholders; case is ignored elsewhere. Windows of template words are hash-joined with the windows of the benchmark.
A hit with other values counts only if the window holds ``min_literals`` ordinary words, and if the placeholders are filled consistently: one benchmark value always stands for
one value of the document and the other way round, as in a question whose figures were swapped. Windows
that a document repeats word for word count whatever they consist of.

The benchmark's windows are looked up in blocks of at most ``BLOCK_WINDOWS``; every block is sent to
the executors once and meets all documents, so what is sent is bounded for a benchmark of any size.

Defined results: null and empty texts match nothing, nor do benchmark texts under three words, which
``too_short`` lists. Benchmark
texts shorter than a window are compared whole. Repeated benchmark rows are listed once; a null item id counts as -1.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardlens.llm import words

WINDOW = 10
MIN_LITERALS = 6
MIN_WORDS = 3       # shorter benchmark texts, such as "Yes", would match nearly anything
BLOCK_WINDOWS = 500_000

# units of measure and currencies that count as placeholders
UNITS = ("mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms lb lbs "
         "pound pounds ounce ounces ml l liter liters litre litres second seconds minute minutes hour hours day "
         "days week weeks month months year years cent cents dollar dollars euro euros percent kmh mph").split()


class Templates(NamedTuple):
    """Benchmark windows of one length, sorted by hash: of templates, or of the words themselves."""

    length: int
    hashes: np.ndarray
    items: np.ndarray
    values: np.ndarray | None   # per template window, the hashes of its placeholder values, 0 for
                                # ordinary words; None for windows of the words themselves


def _unit_hashes() -> np.ndarray:
    chunk = next(words.chunks(pa.array([" ".join(UNITS)])))
    return np.sort(chunk.hash)


def template(c: words.Chunk, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Template hash of each word, and its value if it is a placeholder (else 0)."""
    lead, after, third = (c.data[np.minimum(c.start + i, len(c.data) - 1)] if len(c.data) else c.data for i in range(3))
    number = words.BYTE_CLASS[lead] == 1
    # a capital, from A to Z or in UTF-8 from U+00C0 to U+00DE, with a small letter after it: text all
    # in capitals holds no names
    latin = (lead == 0xC3) & (after >= 0x80) & (after <= 0x9E)
    after = np.where(latin, third, after)
    name = (latin | (lead >= 65) & (lead <= 90)) & (after >= 97) & (after <= 122)
    unit = units[np.minimum(np.searchsorted(units, c.hash), len(units) - 1)] == c.hash
    slot = np.select([number, unit, name], [1, 2, 3], 0)
    return np.where(slot > 0, slot.astype(np.uint64), c.hash), np.where(slot > 0, c.hash, np.uint64(0))


def _windows(c: words.Chunk, shape: np.ndarray, value: np.ndarray, length: int, min_literals: int = 0):
    """Hashes of all windows, and which lie in one text and hold enough ordinary words."""
    hashes = words.run_hashes(shape, length)
    n = len(hashes)
    plain = np.concatenate([[0], np.cumsum(value == 0)])
    good = (c.row[:n] == c.row[length - 1:length - 1 + n]) & (plain[length:length + n] - plain[:n] >= min_literals)
    return hashes, good


def benchmark_templates(items: np.ndarray, texts: pa.Array, window: int, min_literals: int) -> list[Templates]:
    units, found = _unit_hashes(), {}
    for c in words.chunks(texts):
        shape, value = template(c, units)
        size = np.bincount(c.row, minlength=len(c.bounds) - 1)
        for length in np.unique(np.minimum(size, window)[size >= min(MIN_WORDS, window)]).tolist():
            for exact in (True, False):
                hashes, good = _windows(c, c.hash if exact else shape, value, length, 0 if exact else min_literals)
                at = np.flatnonzero(good & (np.minimum(size, window)[c.row[:len(hashes)]] == length))
                found.setdefault((length, exact), []).append(
                    (hashes[at], items[c.first + c.row[at]], value[at[:, None] + np.arange(0 if exact else length)]))
    out = []
    for (length, exact), parts in sorted(found.items()):
        hashes, owner, value = (np.concatenate(p) for p in zip(*parts, strict=True))
        order = np.argsort(hashes, kind="stable")
        if len(order):
            out.append(Templates(length, hashes[order], owner[order], None if exact else value[order]))
    return out


def consistent(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether equal values of ``a`` stand for equal values of ``b`` and the other way round."""
    pairs = set(zip(a.tolist(), b.tolist(), strict=True))
    return len(pairs) == len({x for x, _ in pairs}) == len({y for _, y in pairs})


def _matches(index: list[Templates], min_literals: int):
    units = _unit_hashes()

    def of(column: pa.Array) -> pa.Array:
        out: list[list[int]] = [[] for _ in range(len(column))]
        for c in words.chunks(column):
            shape, value = template(c, units)
            for t in index:
                exact = t.values is None
                hashes, good = _windows(c, c.hash if exact else shape, value, t.length, 0 if exact else min_literals)
                first = np.minimum(np.searchsorted(t.hashes, hashes), len(t.hashes) - 1)
                for at in np.flatnonzero(good & (t.hashes[first] == hashes)).tolist():
                    mine, k, found = value[at:at + t.length], first[at], out[c.first + c.row[at]]
                    while k < len(t.hashes) and t.hashes[k] == hashes[at]:
                        if t.items[k] not in found and (exact or consistent(t.values[k], mine)):
                            found.append(int(t.items[k]))
                        k += 1
        return pa.array([sorted(x) for x in out], pa.list_(pa.int64()))
    return F.arrow_udf(of, "array<long>")


def matched_items(benchmark: DataFrame, window: int = WINDOW, min_literals: int = MIN_LITERALS,
                  block_windows: int = BLOCK_WINDOWS, text: str = "text") -> Column:
    """Column: sorted ids of the benchmark items found in each text."""
    rows = benchmark.where(F.length("text") > 0).select(
        F.coalesce("item_id", F.lit(-1)).cast("long").alias("item_id"), "text").distinct()
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-size // block_windows) or 1   # a text has fewer windows than characters
    found = []
    for i in range(blocks):
        part = rows.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == i).toArrow()
        index = benchmark_templates(part["item_id"].to_numpy(), part["text"].combine_chunks(), window, min_literals)
        found.append(_matches(index, min_literals)(text))
    out = found[0]
    for more in found[1:]:
        out = F.array_union(out, more)
    return F.array_sort(out) if blocks > 1 else out


def too_short(benchmark: DataFrame) -> DataFrame:
    """The benchmark rows with too few words to be looked for."""
    count = F.arrow_udf(lambda texts: pa.array(np.concatenate([np.zeros(0, int), *(np.bincount(c.row, minlength=len(c.bounds) - 1) for c in words.chunks(texts))])), "long")
    return benchmark.where(count("text") < MIN_WORDS)


def contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Documents that hold benchmark questions, with the ids of the questions."""
    return (docs.select("doc_id", matched_items(benchmark, **options).alias("item_ids"))
            .where(F.size("item_ids") > 0))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that hold benchmark questions."""
    return docs.where(F.size(matched_items(benchmark, **options)) == 0)
