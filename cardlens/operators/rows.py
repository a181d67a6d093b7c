"""General row operators: presence filters, slices, fills, finite filters, stacking and
first-row-per-key selection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_any_present(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where at least one of ``cols`` is non-null (tested on the raw values)."""
    return df.dropna(how="all", subset=list(cols))


def slice_rows(df: DataFrame, predicate: Column | None = None, cols: Sequence[str] | None = None,
               rename: Mapping[str, str] | None = None, drop: Sequence[str] = ()) -> DataFrame:
    """Filter, select, rename and drop in one step: one market, one card's timeline, prices above
    a threshold. The predicate reaches the scan like any filter."""
    out = df if predicate is None else df.where(predicate)
    if cols is not None:
        out = out.select(*cols)
    if rename:
        out = out.withColumnsRenamed(dict(rename))
    return out.drop(*drop) if drop else out


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Per-column fill values for nulls; columns not named stay as they are."""
    present = {k: v for k, v in defaults.items() if k in df.columns}
    return df.fillna(present) if present else df


def drop_non_finite(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose ``cols`` are all finite: no null, NaN or infinity."""
    cond = F.lit(True)
    for c in cols:
        v = F.col(c)
        cond = cond & v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    return df.where(cond)


def stack(*dfs: DataFrame) -> DataFrame:
    """Union all by column name; a column missing from an input is null there."""
    if not dfs:
        raise ValueError("nothing to stack")
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The first row per key in ``order`` (ties broken by the remaining columns), as one
    aggregate: ``min`` over a struct led by the order columns, combined map-side, so a key with
    many rows is never gathered in one place."""
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in rest])).alias("_first")
    g = df.groupBy(*keys).agg(packed)
    return g.select(*keys, *[F.col(f"_first.{c}").alias(c) for c in list(order) + rest]).select(*df.columns)


def static_columns(wide: DataFrame, narrow: DataFrame, keys: Sequence[str],
                   exclude: Sequence[str] = ("price", "release", "views", "upvotes", "downvotes")) -> DataFrame:
    """Keys plus the columns only ``wide`` has, leaving out any whose name contains one of
    ``exclude`` (case-insensitive): the columns that do not change between pulls."""
    own = [c for c in wide.columns if c not in narrow.columns and c not in keys]
    kept = [c for c in own if not any(x.lower() in c.lower() for x in exclude)]
    return wide.select(*keys, *kept)


def lookup_first(requests: DataFrame, catalog: DataFrame, name: str, value_cols: Sequence[str],
                 order: Sequence[str]) -> DataFrame:
    """Attach, per requested ``name``, the ``value_cols`` of the first catalog row with that name
    in ``order``; unknown names get nulls."""
    first = F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in value_cols])).alias("_f")
    hits = catalog.where(F.col(name).isNotNull()).groupBy(name).agg(first)
    hits = hits.select(name, *[F.col(f"_f.{c}").alias(c) for c in value_cols])
    return requests.join(hits, on=name, how="left")
