"""Exact quantiles and quantile bins.

Two quantile rules are in use. The *linear* rule, v(i) + f(v(i+1) - v(i)) with (n-1)q = i + f,
is Spark's ``percentile`` aggregate; it keeps a value-to-count map per group and merges partial
maps, so repeated prices cost nothing extra. The *nearest-rank* rule takes the sorted value at
index floor((n-1)q + 0.5); we find it from (group, value, count) rows and a running sum, so the
per-group sort only ever sees distinct values.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def nearest_quantiles(df: DataFrame, group_cols: Sequence[str], value: str,
                      quantiles: Mapping[str, float]) -> DataFrame:
    """Per group: ``n`` non-null values and, for each named q, the value at sorted index
    floor((n - 1) q + 0.5). Groups without a non-null value give no row."""
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*group_cols, value).agg(F.count(F.lit(1)).alias("_c")))
    ordered = Window.partitionBy(*group_cols).orderBy(value)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    ranked = (counts.withColumn("_hi", F.sum("_c").over(running))
              .withColumn("_n", F.sum("_c").over(whole)))
    picks = []
    for name, q in quantiles.items():
        k = F.floor((F.col("_n") - 1) * F.lit(float(q)) + F.lit(0.5))
        hit = (F.col("_hi") - F.col("_c") <= k) & (k < F.col("_hi"))
        picks.append(F.max(F.when(hit, F.col(value))).alias(name))
    return ranked.groupBy(*group_cols).agg(F.max("_n").alias("n"), *picks)


def linear_quantile_array(value: str | Column, qs: Sequence[float]) -> Column:
    """Exact linear quantiles of a column as one array aggregate, in the order of ``qs``."""
    v = F.col(value) if isinstance(value, str) else value
    return F.percentile(v.cast("double"), F.array(*[F.lit(float(q)) for q in qs]))


def linear_quantiles(df: DataFrame, group_cols: Sequence[str], value: str,
                     quantiles: Mapping[str, float]) -> DataFrame:
    """Per group: ``n`` non-null values and each named linear quantile (null without values)."""
    names = list(quantiles)
    arr = linear_quantile_array(value, [quantiles[k] for k in names])
    out = df.groupBy(*group_cols).agg(F.count(value).alias("n"), arr.alias("_q"))
    return out.select(*group_cols, "n", *[F.col("_q")[i].alias(k) for i, k in enumerate(names)])


def decile_edges(value: str | Column, q: int) -> Column:
    """Aggregate: the linear quantiles at 0, 1/q, ..., 1, with repeated edges merged."""
    return F.array_distinct(linear_quantile_array(value, [i / q for i in range(q + 1)]))


def bin_of(value: str | Column, edges: str | Column) -> Column:
    """Bin i holds edge(i) < v <= edge(i+1); the minimum goes to bin 0; null stays null."""
    v = F.col(value) if isinstance(value, str) else value
    e = F.col(edges) if isinstance(edges, str) else edges
    below = F.size(F.filter(e, lambda x: x < v))
    return F.when(v.isNotNull(), F.greatest(below - 1, F.lit(0)))


def bin_bounds(edges: str | Column, b: str | Column) -> tuple[Column, Column]:
    """(lower, upper) edges of bin ``b``; a single edge gives lower = upper."""
    e = F.col(edges) if isinstance(edges, str) else edges
    b = F.col(b) if isinstance(b, str) else b
    lower = F.get(e, b)
    upper = F.coalesce(F.get(e, b + 1), lower)
    return lower, upper


def bin_count(edges: str | Column) -> Column:
    """Number of bins of an edge array: one fewer than the edges, and one for a constant column."""
    e = F.col(edges) if isinstance(edges, str) else edges
    return F.greatest(F.size(e) - 1, F.lit(1))


def check_distinct_edges(edges: DataFrame, q: int, edge_col: str = "edges") -> None:
    """Raise when any group's ``q + 1`` quantile edges were not all distinct (the strict rule for
    quantile bins; the default merges repeated edges instead)."""
    clashes = edges.where(F.size(edge_col) < q + 1).limit(1).count()
    if clashes:
        raise ValueError("repeated quantile edges: the values cannot be split into distinct bins")


def values_at_ranks(df: DataFrame, value: str, ranks: Sequence[int], few: int = 10_000) -> dict[int, float]:
    """The values at some places (from 0) of the ascending non-null values of a column.

    Each round brackets every place by an approximate quantile on either side and counts what lies below
    and between; the next round looks between them only. A bracket shrinks some thousandfold a round, and
    the last ``few`` values are sorted here, so no task ever holds the column."""
    found: dict[int, float] = {}
    n = df.where(F.col(value).isNotNull()).count()
    open_ = {r: (None, None, 0, n) for r in set(ranks)}       # bounds, values below them, values within
    within = lambda low, high: F.col(value).isNotNull() if low is None else F.col(value).between(low, high)
    while wide := {r: b for r, b in open_.items() if b[3] > few}:
        accuracy, cuts = 10_000, []
        for r, (low, high, below, size) in wide.items():
            share = (r - below) / size
            around = [F.lit(min(1.0, max(0.0, share + d / accuracy))) for d in (-2, 2)]
            cuts.append(F.percentile_approx(F.when(within(low, high), F.col(value)), F.array(*around), accuracy))
        edges = dict(zip(wide, df.agg(*(c.alias(f"c{i}") for i, c in enumerate(cuts))).first(), strict=True))
        counts = df.agg(*(c for r, (a, b) in edges.items() for c in (
            F.count_if(F.col(value) < a), F.count_if(F.col(value).between(a, b))))).first()
        for i, (r, (a, b)) in enumerate(edges.items()):
            below, size = counts[2 * i], counts[2 * i + 1]
            if a == b and below <= r < below + size:
                found[r] = a
                del open_[r]
            elif below <= r < below + size and size < wide[r][3]:
                open_[r] = (a, b, below, size)
            else:
                raise ArithmeticError("approximate quantiles missed a rank")
    for bounds in set(open_.values()):
        low, high, below, _ = bounds
        rows = sorted(x[0] for x in df.where(within(low, high)).select(value).collect())
        found |= {r: rows[r - below] for r, b in open_.items() if b == bounds}
    return found


def distributed_quantiles(df: DataFrame, value: str, quantiles: Sequence[float]) -> tuple[int, list[float | None]]:
    """Number of non-null values of a column and its exact linear quantiles, at any size."""
    n = df.where(F.col(value).isNotNull()).count()
    if not n:
        return 0, [None] * len(quantiles)
    places = [divmod((n - 1) * q, 1) for q in quantiles]
    at = values_at_ranks(df, value, [min(int(i) + k, n - 1) for i, _ in places for k in (0, 1)])
    return n, [at[int(i)] + f * (at[min(int(i) + 1, n - 1)] - at[int(i)]) for i, f in places]
