"""The card-level price panel and the per-card time-series measures built on it.

A price file holds one row per printing, repeating the card-level price on each. The panel
collapses these to one row per (card, pull) with a partial-then-final aggregate, so a staple card
with thousands of printing rows is pre-aggregated on the map side before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardlens.functions.columns import literal_as


def daily_prices(panel: DataFrame, id_col: str = "id", time_col: str = "time_pulled",
                 price_col: str = "tcgplayer_price") -> DataFrame:
    """One row per (card, pull): the greatest non-null price, the least non-null name, the pull
    date and the number of merged rows."""
    return panel.groupBy(id_col, time_col).agg(
        F.min("date_pulled").alias("date_pulled"),
        F.min("name").alias("name"),
        F.max(price_col).alias("price"),
        F.count(F.lit(1)).alias("rows"),
    )


def latest_times(df: DataFrame, n: int, time_col: str = "time_pulled") -> list:
    """The ``n`` greatest distinct times of a table, as a driver-side list of at most ``n`` values.

    Returning literals lets the following filter reach the Parquet scan as a pushed ``In``
    predicate, so row groups of older pulls are skipped instead of read and joined away.
    """
    rows = (df.select(time_col).where(F.col(time_col).isNotNull()).distinct()
            .orderBy(F.desc(time_col)).limit(n).collect())
    return [r[0] for r in rows]


def typed_literal(df: DataFrame, col: str, value) -> F.Column:
    """A literal of the column's own type, so a comparison needs no cast and can be pushed into
    the scan (a Python datetime would otherwise become a session-zone timestamp)."""
    return literal_as(value, df.schema[col].dataType)


def in_times(df: DataFrame, times: list, time_col: str = "time_pulled") -> DataFrame:
    """Rows whose time is one of ``times``; an empty list keeps nothing."""
    if not times:
        return df.where(F.lit(False))
    return df.where(F.col(time_col).isin([typed_literal(df, time_col, t) for t in times]))


def recent_metrics(daily: DataFrame, floor: float = 0.5, min_points: int = 3,
                   id_col: str = "id", time_col: str = "time_pulled") -> DataFrame:
    """Per card over the given daily prices, keeping prices strictly above ``floor``: returns
    between consecutive kept points, their sample std (volatility), momentum, current price,
    largest absolute return, point count and the name at the first kept point."""
    kept = daily.where(F.col("price").isNotNull() & (F.col("price") > F.lit(floor)))
    w = Window.partitionBy(id_col).orderBy(time_col)
    prev = F.lag("price").over(w)
    with_ret = kept.withColumn("_ret", (F.col("price") - prev) / prev)
    first_price = F.min_by("price", time_col)
    last_price = F.max_by("price", time_col)
    out = with_ret.groupBy(id_col).agg(
        F.min_by("name", time_col).alias("name"),
        last_price.alias("current_price"),
        F.stddev_samp("_ret").alias("volatility"),
        ((last_price - first_price) / first_price).alias("momentum"),
        F.max(F.abs("_ret")).alias("max_move"),
        F.count(F.lit(1)).alias("points"),
    )
    return out.where(F.col("points") >= min_points)


def with_watch_score(metrics: DataFrame) -> DataFrame:
    """watch_score = 2 volatility + 1.5 max_move + min(current_price / 10, 1)."""
    return metrics.withColumn(
        "watch_score",
        F.lit(2.0) * F.col("volatility") + F.lit(1.5) * F.col("max_move")
        + F.least(F.col("current_price") / F.lit(10.0), F.lit(1.0)),
    )


def snapshot_calendar(panel_or_daily: DataFrame, time_col: str = "time_pulled") -> DataFrame:
    """Every distinct pull time numbered in time order (one row per pull)."""
    times = panel_or_daily.select(time_col).where(F.col(time_col).isNotNull()).distinct()
    return times.withColumn("snapshot_index", F.row_number().over(Window.orderBy(time_col)))


def adjacent_changes(daily: DataFrame, id_col: str = "id", time_col: str = "time_pulled") -> DataFrame:
    """Relative change of each card between adjacent pulls of the whole table.

    Pulls are numbered over the whole table (one row per pull, so the calendar stays small and
    AQE broadcasts it); a card contributes a change only when it has non-null prices at two
    consecutive numbers and a positive earlier price, so gaps are never bridged.
    """
    cal = snapshot_calendar(daily, time_col)
    priced = daily.where(F.col("price").isNotNull()).join(cal, on=time_col, how="inner")
    w = Window.partitionBy(id_col).orderBy("snapshot_index")
    stepped = (priced
               .withColumn("prev_index", F.lag("snapshot_index").over(w))
               .withColumn("prev_time", F.lag(time_col).over(w))
               .withColumn("prev_price", F.lag("price").over(w)))
    kept = stepped.where((F.col("prev_index") == F.col("snapshot_index") - 1) & (F.col("prev_price") > 0))
    return kept.select(
        id_col, "prev_time", time_col, "prev_price", "price",
        ((F.col("price") - F.col("prev_price")) / F.col("prev_price")).alias("change"),
    )


def first_last(daily: DataFrame, id_col: str = "id", time_col: str = "time_pulled") -> DataFrame:
    """Per card with at least two non-null prices: first and last price and time, the name at the
    first, the count, and absolute and relative change (null relative change on a zero base)."""
    priced = daily.where(F.col("price").isNotNull())
    out = priced.groupBy(id_col).agg(
        F.min_by("name", time_col).alias("name"),
        F.min(time_col).alias("first_time"),
        F.min_by("price", time_col).alias("first_price"),
        F.max(time_col).alias("last_time"),
        F.max_by("price", time_col).alias("last_price"),
        F.count(F.lit(1)).alias("points"),
    ).where(F.col("points") >= 2)
    change = F.col("last_price") - F.col("first_price")
    return out.select(
        id_col, "name", "first_time", "first_price", "last_time", "last_price", "points",
        change.alias("change"),
        F.try_divide(change, F.col("first_price")).alias("rel_change"),
    )
