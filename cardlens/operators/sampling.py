"""Exact, seeded, stratified sampling and splits.

Rows are ordered by the MD5 of a seeded key, which any engine reproduces, and numbered within
their stratum by hash-prefix buckets plus bucket offsets, so a large stratum is never one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlens.functions.columns import seeded_order_key
from cardlens.operators import quantiles as Q
from cardlens.operators.ranking import hex_bucket, ordered_row_number


def quantile_strata(df: DataFrame, value: str, q: int, scope: str, duplicates: str = "drop") -> DataFrame:
    """Add ``stratum``: the bin of ``value`` among linear quantile edges over each ``scope`` group
    (repeated edges merged, or an error with ``duplicates="raise"``; minimum in stratum 0). Rows
    with null value are dropped."""
    vals = df.where(F.col(value).isNotNull())
    edges = vals.groupBy(scope).agg(Q.decile_edges(value, q).alias("_edges"))
    if duplicates == "raise":
        Q.check_distinct_edges(edges, q, "_edges")
    return (vals.join(edges, on=scope, how="inner")
            .withColumn("stratum", Q.bin_of(value, "_edges").cast("int")).drop("_edges"))


def seeded_rank(df: DataFrame, key: str, strata: list[str], seed: int = 42, name: str = "_pick") -> DataFrame:
    """1-based rank of each row within its strata, in ascending MD5 order of ``'<seed>:' + key``."""
    keyed = df.withColumn("_order", seeded_order_key(seed, key))
    ranked = ordered_row_number(keyed, [F.col("_order"), F.col(key)], hex_bucket("_order"),
                                partition_cols=strata, name=name)
    return ranked.drop("_order")


def take_per_stratum(df: DataFrame, key: str, strata: list[str], frac: float | None = None,
                     n: int | None = None, seed: int = 42) -> DataFrame:
    """Exactly ``round_half_even(frac * size)`` rows, or ``n`` rows (all of a smaller stratum),
    from each stratum, chosen in seeded MD5 order."""
    ranked = seeded_rank(df, key, strata, seed)
    if frac is not None:
        sizes = df.groupBy(*strata).agg(F.count(F.lit(1)).alias("_size"))
        quota = F.bround(F.col("_size") * F.lit(float(frac)), 0)
        ranked = ranked.join(sizes, on=strata, how="inner").where(F.col("_pick") <= quota).drop("_size")
    else:
        ranked = ranked.where(F.col("_pick") <= n)
    return ranked.drop("_pick")
