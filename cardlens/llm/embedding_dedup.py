"""Link embedding vectors of one label whose cosine reaches a threshold, by an epsilon grid order join.

Unit vectors with a cosine of at least c lie within eps = sqrt(2 - 2c) of each other, and so do their
projections onto the leading principal directions. Vectors are sorted by label and by their cells in
a grid of width eps over those directions, and cut into blocks. Sequence intervals are then joined
recursively: two intervals whose bounding boxes are more than eps apart are skipped with all they
hold, others are split, until blocks meet blocks. Only those compute cosines, in double precision.

Equal vectors are compared once. A pair of blocks reports how many vectors each vector links with and
one representative for each linked group, not its pairs, so a large group of copies stays small.

Defined results: a vector without a label, or that is null, zero, or holds null or non-finite numbers,
links with nothing and is its own component. Vectors of different lengths are not compared. Exactly
repeated rows are one vector; extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.operators.components import components
from cardlens.session import checkpointed

MIN_COSINE = 0.98
DIRECTIONS = 4
BLOCK = 512
FANOUT = 8


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of unit length."""
    m = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    m = m / np.abs(m).max(axis=1, keepdims=True)
    return m / np.linalg.norm(m, axis=1, keepdims=True)


def _by_length(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row numbers, unit vectors) of the vectors of each length."""
    sizes = batch.column("embedding").value_lengths().to_numpy()
    for size in np.unique(sizes):
        at = np.flatnonzero(sizes == size)
        yield at, _matrix(batch.column("embedding").take(pa.array(at)))


def principal_directions(vectors: DataFrame, count: int) -> np.ndarray:
    """Leading eigenvectors of the second moments of all unit vectors, one per column. Shorter vectors
    count as ending in zeros."""
    def moments(batches):
        total = np.zeros((0, 0))
        for b in batches:
            for _, m in _by_length(b):
                n = max(len(total), m.shape[1])
                total = np.pad(total, (0, n - len(total)))
                total[:m.shape[1], :m.shape[1]] += m.T @ m
        i, j = np.nonzero(total)
        yield pa.RecordBatch.from_pydict({"i": pa.array(i, pa.int32()), "j": pa.array(j, pa.int32()), "x": total[i, j]})

    cells = (vectors.select("embedding").mapInArrow(moments, "i int, j int, x double")
             .groupBy("i", "j").agg(F.sum("x").alias("x")).toPandas())
    size = int(cells["i"].max()) + 1 if len(cells) else 1
    total = np.zeros((size, size))
    total[cells["i"], cells["j"]] = cells["x"]
    return np.linalg.eigh(total)[1][:, ::-1][:, :count]


def _place(directions: np.ndarray):
    """Column function: coordinates of vectors along the principal directions."""
    def of(column: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([column], ["embedding"])
        out = np.zeros((len(column), directions.shape[1]))
        for at, m in _by_length(batch):
            out[at] = m @ directions[:m.shape[1]]
        return pa.array(list(out), pa.list_(pa.float64()))
    return F.arrow_udf(of, "array<double>")


BLOCK_COLUMNS = "part int, nth int, low array<double>, high array<double>, ids array<long>, weights array<long>, vectors array<float>"


def _cut(block: int):
    """Cut the sorted vectors of a partition into blocks of one label and one vector length."""
    def of(batches):
        from pyspark import TaskContext
        part, nth = TaskContext.get().partitionId(), 0
        schema = pa.schema([("part", pa.int32()), ("nth", pa.int32()), ("low", pa.list_(pa.float64())), ("high", pa.list_(pa.float64())),
                            ("ids", pa.list_(pa.int64())), ("weights", pa.list_(pa.int64())), ("vectors", pa.list_(pa.float32()))])
        for b in batches:
            kind = np.column_stack([b.column("label").to_numpy(), b.column("embedding").value_lengths().to_numpy()]).astype(np.float64)
            at = np.stack(b.column("at").to_numpy(zero_copy_only=False)) if len(b) else np.zeros((0, 1))
            edges = [0, *(np.flatnonzero((kind[1:] != kind[:-1]).any(axis=1)) + 1).tolist(), len(b)]
            cuts = [(i, min(i + block, hi)) for lo, hi in zip(edges[:-1], edges[1:], strict=True) for i in range(lo, hi, block)]
            for lo, hi in cuts:
                box = np.column_stack([kind[lo:hi], at[lo:hi]])
                piece = b.slice(lo, hi - lo)
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "nth": nth, "low": box.min(axis=0), "high": box.max(axis=0), "ids": piece.column("id").to_numpy(),
                    "weights": piece.column("copies").to_numpy(), "vectors": piece.column("embedding").flatten().to_numpy(zero_copy_only=False)}], schema)
                nth += 1
    return of


def _near_blocks(boxes: DataFrame, count: int, eps: float) -> DataFrame:
    """Pairs (a, b) of blocks, a <= b, that are at most ``eps`` apart, by recursive descent."""
    levels = 0
    while FANOUT ** levels < count:
        levels += 1
    fold = lambda c, f: F.array(*(f(F.col(c)[i]) for i in range(DIRECTIONS + 2)))
    apart = F.aggregate(F.zip_with(F.zip_with("a.low", "b.high", lambda x, y: x - y), F.zip_with("b.low", "a.high", lambda x, y: x - y),
                                   lambda x, y: F.greatest(x, y, F.lit(0.0))), F.lit(0.0), lambda s, x: s + x * x)
    pairs = boxes.sparkSession.range(1).select(F.lit(0).cast("long").alias("a"), F.lit(0).cast("long").alias("b"))
    for level in range(levels - 1, -1, -1):
        nodes = boxes.groupBy(F.floor(F.col("block") / FANOUT ** level).alias("node")).agg(
            fold("low", F.min).alias("low"), fold("high", F.max).alias("high")) if level else boxes.withColumnRenamed("block", "node")
        nodes = nodes.withColumn("parent", F.floor(F.col("node") / FANOUT))
        pairs = (pairs.withColumnsRenamed({"a": "pa", "b": "pb"})
                 .join(nodes.alias("a"), F.expr("pa = a.parent")).join(nodes.alias("b"), F.expr("pb = b.parent and a.node <= b.node"))
                 .where(apart <= eps * eps * (1 + 1e-9)).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")))
        pairs = checkpointed(pairs)
    return pairs


def _groups(linked: np.ndarray, ids_a: np.ndarray, ids_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id that each row and column reaches through the links of one pair of blocks."""
    a, b = ids_a.copy(), ids_b.copy()
    top = np.iinfo(np.int64).max
    while True:
        new_b = np.minimum(b, np.where(linked, a[:, None], top).min(axis=0))
        new_a = np.minimum(a, np.where(linked, new_b[None, :], top).min(axis=1))
        if (new_a == a).all() and (new_b == b).all():
            return a, b
        a, b = new_a, new_b


def _compare(min_cosine: float):
    def of(batches):
        for batch in batches:
            for row in range(len(batch)):
                get = lambda c, row=row, batch=batch: batch.column(c)[row].values.to_numpy(zero_copy_only=False)
                sides = [(ids := get(f"{s}_ids"), get(f"{s}_weights"), _matrix(pa.FixedSizeListArray.from_arrays(
                    pa.array(v := get(f"{s}_vectors")), len(v) // len(ids)))) for s in ("a", "b")]
                (ids_a, weights_a, a), (ids_b, weights_b, b) = sides
                same = batch.column("a")[row].as_py() == batch.column("b")[row].as_py()
                linked = a @ b.T >= min_cosine
                if same:
                    np.fill_diagonal(linked, False)
                rows, columns = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
                if not len(rows):
                    continue
                linked = linked[np.ix_(rows, columns)]
                to_a, to_b = _groups(linked, ids_a[rows], ids_b[columns])
                found = [(ids_a[rows], linked @ weights_b[columns], to_a)]
                if not same:
                    found.append((ids_b[columns], weights_a[rows] @ linked, to_b))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*found, strict=True)],
                                                 ["id", "n_links", "group"])
    return of


def near_vectors(table: DataFrame, min_cosine: float = MIN_COSINE, block: int = BLOCK) -> DataFrame:
    """Per row of ``vec_id``, ``label`` and ``embedding``: vec_id, n_links (other vectors linked
    directly), component_id (smallest vec_id reachable by links) and kept (vec_id = component_id)."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.forall("embedding", number)
              & F.exists("embedding", lambda x: x != 0))
    rows = table.select("vec_id", "label", F.col("embedding").cast("array<float>").alias("embedding"))
    good = rows.where(usable).distinct()
    distinct = checkpointed(good.groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("copies")))
    alone = rows.where(~F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))

    eps = float(np.sqrt(max(0.0, 2 - 2 * min_cosine)))
    directions = principal_directions(distinct, DIRECTIONS)
    directions = np.pad(directions, ((0, 0), (0, DIRECTIONS - directions.shape[1])))
    count = distinct.count()
    cells = [F.floor(F.col("at")[i] / eps) for i in range(DIRECTIONS)]
    order = ["label", F.size("embedding"), *cells, "id"]
    placed = distinct.withColumn("at", _place(directions)("embedding"))
    parts = max(1, -(-count // (16 * block)))
    cut = checkpointed(placed.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                       .select("id", "copies", "label", "embedding", "at").mapInArrow(_cut(block), BLOCK_COLUMNS))
    # number the blocks along the whole order: one count per partition
    sizes = {r["part"]: r["n"] for r in cut.groupBy("part").agg(F.count("*").alias("n")).collect()}
    before, total = {}, 0
    for part in sorted(sizes):
        before[part], total = total, total + sizes[part]
    shift = F.element_at(F.create_map(*(F.lit(x) for kv in before.items() for x in kv)), F.col("part")) if before else F.lit(0)
    blocks = cut.withColumn("block", (shift + F.col("nth")).cast("long"))

    pairs = _near_blocks(blocks.select("block", "low", "high"), total, eps)
    side = lambda s: blocks.select(F.col("block").alias(s), *(F.col(c).alias(f"{s}_{c}") for c in ("ids", "weights", "vectors")))
    links = checkpointed(pairs.repartition("a", "b").join(side("a"), "a").join(side("b"), "b")
                         .mapInArrow(_compare(min_cosine), "id long, n_links long, group long"))
    groups = components(links.select("id", "group"))
    linked = (distinct.join(links.groupBy("id").agg(F.sum("n_links").alias("n")), "id", "left")
              .join(groups.withColumnRenamed("node", "id"), "id", "left")
              .select("label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component_id")))
    return (good.join(linked, ["label", "embedding"]).select("vec_id", "n_links", "component_id").union(alone)
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
