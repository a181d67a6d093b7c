"""Nearest vectors by multi-index hashing.

A rotation learned from a bounded sample turns each vector into 64 bits, so that near vectors differ in few
of them. The code's eight bytes are indexed one by one. If two codes differ in at most 8 t + 7 bits,
one of their bytes differs in at most t, so a query that looks up all values within t bits of each of
its bytes meets every code within that radius. A pair that meets in several bytes counts in the first
of them only. Codes within the radius are compared by their vectors, and each block of the index returns
a query's nearest. ``t`` is the least with which the sample's own nearest neighbours are met. Queries
that meet fewer than ``k`` vectors look through all of them.

The values of a byte are few, so a value's vectors and queries are cut into blocks of bounded size, and
no vector or group of copies is too frequent for a task.

Defined results: vectors that are null, zero or hold null or non-finite numbers take no part; shorter
ones count as ending in zeros. Of rows with one id the least vector counts, and rows without an id are
left out. Ties go to the smaller id.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.llm.vectors import matrix, padded
from cardlens.session import checkpointed

NEIGHBOURS = 10
FIT_ROWS = 20_000   # vectors, picked by hash, that the rotation and the radius are learned from
PROBES = 200        # of them, those whose nearest neighbours set the radius
MET = 0.97          # share of these neighbours that must lie within the radius
BITS, BYTES = 64, 8
BLOCK, QUERY_BLOCK = 1024, 256


class Codes(NamedTuple):
    mean: np.ndarray
    rotation: np.ndarray      # one column per bit
    reach: int                # bits in which one byte of a neighbour's code may differ


def _bits(x: np.ndarray, mean: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    return np.packbits((x - mean) @ rotation > 0, axis=1).view(np.uint64).ravel()


def _square_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum(0.0, (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T)


def learn_codes(sample: np.ndarray, k: int, rounds: int = 30) -> Codes:
    """Rotate the leading principal directions so that the sample's coordinates come close to -1 and 1."""
    n, size = sample.shape
    mean = sample.mean(axis=0) if n else np.zeros(size)
    x = sample - mean
    directions = np.linalg.eigh(x.T @ x)[1][:, ::-1][:, :BITS]
    directions = np.pad(directions, ((0, 0), (0, BITS - directions.shape[1])))
    x = x @ directions
    turn = np.linalg.qr(np.random.default_rng(0).normal(size=(BITS, BITS)))[0]
    for _ in range(rounds):
        u, _, v = np.linalg.svd(np.where(x @ turn > 0, 1.0, -1.0).T @ x)
        turn = (u @ v).T
    rotation = directions @ turn
    if n <= k + 1:
        return Codes(mean, rotation, BYTES)
    codes, probes = _bits(sample, mean, rotation), np.arange(0, n, max(1, n // PROBES))
    far = _square_distances(sample[probes], sample)
    far[np.arange(len(probes)), probes] = np.inf
    near = np.argpartition(far, k - 1, axis=1)[:, :k]
    differing = np.bitwise_count(codes[probes][:, None] ^ codes[near])
    return Codes(mean, rotation, int(np.quantile(differing, MET, method="higher")) // BYTES)


def _sample(vectors: DataFrame, n: int, size: int) -> np.ndarray:
    """At most FIT_ROWS vectors, picked by the hash of their ids."""
    order = F.xxhash64("id")
    share = min(1.0, 1.1 * FIT_ROWS / max(n, 1))
    rows = vectors.where(order <= F.lit(int(-2**63 + share * (2**64 - 2**12)))).orderBy(order, "id").limit(FIT_ROWS)
    return matrix(rows.select("vector").toArrow().column(0).combine_chunks(), size)


def _code(codes: Codes, size: int) -> Column:
    mean, rotation = codes.mean, codes.rotation
    return F.arrow_udf(lambda column: pa.array(_bits(matrix(column, size), mean, rotation).view(np.int64)), "long")("vector")


def _byte(place: Column) -> Column:
    return F.expr("shiftrightunsigned(code, 8 * place)").bitwiseAND(F.lit(255)).cast("int")


def _blocks(entries: DataFrame, block: int, side: str) -> DataFrame:
    """Pack the entries of each byte value into blocks of about ``block`` vectors."""
    # a byte has 256 values, so this table has at most 2,048 rows
    sizes = entries.groupBy("place", "value").agg(F.ceil(F.count("*") / block).alias("parts"))
    packed = (entries.join(F.broadcast(sizes), ["place", "value"])
              .groupBy("place", "value", F.pmod(F.xxhash64("id"), "parts").alias("part"))
              .agg(F.collect_list(F.struct("id", "code", "vector")).alias("all")))
    return packed.select("place", "value", F.col("all.id").alias(f"{side}_id"), F.col("all.code").alias(f"{side}_code"),
                         F.flatten("all.vector").alias(f"{side}_vector"))


def _nearest(size: int, reach: int, k: int):
    """Of each pair of blocks, the ``k`` nearest vectors of every query."""
    def of(batches):
        for batch in batches:
            for row in range(len(batch)):
                get = lambda name, row=row, batch=batch: batch.column(name)[row].values
                ids, query_ids = get("v_id").to_numpy(), get("q_id").to_numpy()
                x, q = (get(f"{side}_vector").to_numpy().astype(np.float64).reshape(-1, size) for side in "vq")
                differ = get("q_code").to_numpy().view(np.uint64)[:, None] ^ get("v_code").to_numpy().view(np.uint64)
                by_byte = np.bitwise_count(differ[:, :, None].view(np.uint8))
                met = ((by_byte <= reach).argmax(axis=2) == batch.column("place")[row].as_py()) & (query_ids[:, None] != ids)
                met &= by_byte.sum(axis=2) <= BYTES * reach + BYTES - 1
                far = np.where(met, _square_distances(q, x), np.inf)
                # rounding may change the order of nearly equal distances, so those around the last one stay
                last = np.partition(far, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
                slack = 1e-12 * ((q * q).sum(axis=1) + (x * x).sum(axis=1).max())
                i, j = np.nonzero(met & (far <= (last + slack)[:, None]))
                score = np.sqrt(((q[i] - x[j]) ** 2).sum(axis=1))
                order = np.lexsort((ids[j], score, i))
                i, j, score = i[order], j[order], score[order]
                kept = np.arange(len(i)) - np.searchsorted(i, i) < k
                yield pa.RecordBatch.from_pydict({"query_id": query_ids[i[kept]], "vec_id": ids[j[kept]], "score": score[kept]})
    return of


def _search(vectors: DataFrame, queries: DataFrame, size: int, reach: int, k: int) -> DataFrame:
    """The ``k`` nearest vectors that each query meets when bytes may differ in ``reach`` bits."""
    places = 1 if reach >= BYTES else BYTES        # when all values are near, one byte finds everything
    near = F.array(*(F.lit(x) for x in range(256) if x.bit_count() <= reach))
    entries = lambda rows: (rows.select("*", F.explode(F.array(*(F.lit(p) for p in range(places)))).alias("place"))
                            .withColumn("value", _byte(F.col("place"))))
    looked_up = entries(queries).withColumn("value", F.explode(F.transform(near, lambda x: F.col("value").bitwiseXOR(x))))
    # both sides grow with the table, so neither is ever broadcast
    met = (_blocks(entries(vectors), BLOCK, "v").join(_blocks(looked_up, QUERY_BLOCK, "q").hint("merge"), ["place", "value"])
           .mapInArrow(_nearest(size, reach, k), "query_id long, vec_id long, score double"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return met.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(table: DataFrame, is_query: Column, k: int = NEIGHBOURS) -> DataFrame:
    """Per row of ``vec_id`` and ``embedding`` that ``is_query`` picks, the ``k`` other vectors found
    nearest by Euclidean distance: query_id, rank (from 1), vec_id and score (the distance)."""
    rows, size = padded(table.where(F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()), "embedding")
    rows = rows.groupBy("vec_id").agg(F.min("embedding").alias("vector")).withColumnRenamed("vec_id", "id")
    n = rows.count()
    if n < 2:
        return rows.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score")).limit(0)
    codes = learn_codes(_sample(rows, n, size), k)
    coded = checkpointed(rows.withColumn("code", _code(codes, size)))
    queries = coded.join(table.where(is_query).select(F.col("vec_id").alias("id")).distinct(), "id", "left_semi")
    found = checkpointed(_search(coded, queries, size, codes.reach, k))
    if codes.reach >= BYTES:
        return found
    full = found.where(F.col("rank") == min(k, n - 1)).select(F.col("query_id").alias("id"))
    short = checkpointed(queries.join(full, "id", "left_anti"))
    if short.isEmpty():
        return found
    return (found.join(short.select(F.col("id").alias("query_id")), "query_id", "left_anti")
            .union(_search(coded, short, size, BYTES, k)))
