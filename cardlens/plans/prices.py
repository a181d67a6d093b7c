"""Price analytics over the daily price panel.

Every measure starts from the card-level panel (one price per card and pull). Per-pull statistics
group by pull time, per-card measures by card id; the few small tables that a job joins back (one
row per pull, or a handful of bands) are broadcast by adaptive execution once their real size is
known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardlens.operators import panel as P
from cardlens.operators import quantiles as Q
from cardlens.operators.ranking import ordered_row_number
from cardlens.session import checkpointed, work_dir
from cardlens.sources import tables

WATCH_WINDOW = 4          # pulls in the recent window
WATCH_FLOOR = 0.5         # prices at or below this are ignored by the watch list
WATCH_MIN_POINTS = 3      # kept prices a card needs in the window
VOLATILE_ABOVE = 0.15     # alert threshold on volatility
MOVING_ABOVE = 0.20       # alert threshold on |momentum|
ALERT_TOP = 10
HISTORY_TOP = 20
PERCENTILE_BANDS = ((0, 50), (50, 80), (80, 95), (95, 99), (99, 100))


# ---------------------------------------------------------------- card-level panel

def card_daily_prices(spark: SparkSession, root: str) -> DataFrame:
    """One card-level price per card and pull, with the pull date, a name and the merged row count."""
    daily = P.daily_prices(tables.price_panel(spark, root))
    return daily.select("id", "time_pulled", "date_pulled", "name", "price", "rows")


def latest_pull_rows(panel: DataFrame) -> DataFrame:
    """All rows of the greatest pull time, repeats kept."""
    return P.in_times(panel, P.latest_times(panel, 1))


def latest_pull(spark: SparkSession, root: str) -> DataFrame:
    """All price rows of the most recent pull."""
    return latest_pull_rows(tables.price_panel(spark, root))


# ---------------------------------------------------------------- watch list

def watch_table(panel: DataFrame, window: int = WATCH_WINDOW, floor: float = WATCH_FLOOR,
                min_points: int = WATCH_MIN_POINTS) -> DataFrame:
    """Watch metrics and score for every card with enough recent prices.

    The window is the ``window`` greatest pull times of the whole table, chosen before any price
    filter; only those pulls are read."""
    recent = P.in_times(panel, P.latest_times(panel, window))
    return P.with_watch_score(P.recent_metrics(P.daily_prices(recent), floor, min_points))


def log_score_bucket(score: str) -> F.Column:
    """A bucket that does not increase as a positive score grows: 1/32 steps of ln(score)."""
    return -F.floor(F.log(F.greatest(F.col(score), F.lit(1e-300))) * F.lit(32.0))


def rank_watch(watch: DataFrame) -> DataFrame:
    """Rank 1.. by watch score descending, ties by id, numbered without a one-task window."""
    order = [F.desc("watch_score"), F.asc("id")]
    return ordered_row_number(watch, order, log_score_bucket("watch_score"), name="rank")


def watch_list(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: every card with three recent prices above 0.5, ranked by watch score."""
    ranked = rank_watch(watch_table(tables.price_panel(spark, root)))
    return ranked.select("rank", "id", "name", "current_price", "volatility", "momentum",
                         "max_move", "points", "watch_score")


def recent_card_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Volatility, momentum, current price and largest move per card over the last four pulls."""
    panel = tables.price_panel(spark, root)
    recent = P.in_times(panel, P.latest_times(panel, WATCH_WINDOW))
    m = P.recent_metrics(P.daily_prices(recent), WATCH_FLOOR, WATCH_MIN_POINTS)
    return m.select("id", "name", "current_price", "volatility", "momentum", "max_move", "points")


def alerts_from_watch(watch: DataFrame, vol: float = VOLATILE_ABOVE, mom: float = MOVING_ABOVE,
                      k: int = ALERT_TOP) -> DataFrame:
    """Two alert lists with each list's full count and its top ``k`` by watch score."""
    volatile = watch.where(F.col("volatility") > vol).select(
        F.lit("volatile").alias("alert"), "*", F.lit(None).cast("string").alias("direction"))
    moving = watch.where(F.abs(F.col("momentum")) > mom).select(
        F.lit("moving").alias("alert"), "*",
        F.when(F.col("momentum") > 0, F.lit("up")).otherwise(F.lit("down")).alias("direction"))
    both = volatile.unionByName(moving)
    counts = both.groupBy("alert").agg(F.count(F.lit(1)).alias("list_count"))
    # row_number() <= k becomes a per-partition top-k before the shuffle (WindowGroupLimit)
    w = Window.partitionBy("alert").orderBy(F.desc("watch_score"), F.asc("id"))
    top = both.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.join(counts, on="alert", how="inner").select(
        "alert", "rank", "id", "name", "watch_score", "volatility", "momentum", "direction",
        "list_count")


def watch_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Daily alerts: volatile cards and strongly moving cards, with counts and top ten of each."""
    return alerts_from_watch(watch_table(tables.price_panel(spark, root)))


def alert_price_history(spark: SparkSession, root: str, k: int = HISTORY_TOP) -> DataFrame:
    """Whole-panel price history of the ``k`` best watch-list cards, with their score."""
    panel = tables.price_panel(spark, root)
    top = (watch_table(panel).orderBy(F.desc("watch_score"), F.asc("id")).limit(k)
           .select("id", "watch_score"))
    # ``top`` holds at most k rows, so the broadcast is bounded; the join filters the panel
    # before the card-level aggregate.
    picked = panel.join(F.broadcast(top), on="id", how="inner")
    daily = picked.groupBy("id", "time_pulled", "watch_score").agg(
        F.min("name").alias("name"), F.max("tcgplayer_price").alias("price"))
    return daily.where(F.col("price").isNotNull() & F.col("name").isNotNull()).select(
        "id", "time_pulled", "name", "price", "watch_score")


# ---------------------------------------------------------------- per-pull distributions

NEAREST_SUMMARY = {"p991": 0.991, "p95": 0.95, "median": 0.5}


def snapshot_summary(daily: DataFrame) -> DataFrame:
    """Per pull: nearest-rank p99.1, p95 and median, mean and count of non-null prices."""
    q = Q.nearest_quantiles(daily, ["time_pulled"], "price", NEAREST_SUMMARY)
    means = daily.groupBy("time_pulled").agg(F.avg("price").alias("mean"))
    return q.join(means, on="time_pulled", how="inner").select(
        "time_pulled", "p991", "p95", "median", "mean", F.col("n").alias("count"))


def snapshot_price_summary(spark: SparkSession, root: str) -> DataFrame:
    """Nearest-rank percentiles, mean and count of card prices per pull."""
    return snapshot_summary(P.daily_prices(tables.price_panel(spark, root)))


def tail_rows(daily: DataFrame, q: float = 0.991) -> DataFrame:
    """Card prices strictly above their pull's nearest-rank ``q`` quantile."""
    thr = Q.nearest_quantiles(daily, ["time_pulled"], "price", {"threshold": q}).select(
        "time_pulled", "threshold")
    return (daily.join(thr, on="time_pulled", how="inner")
            .where(F.col("price") > F.col("threshold"))
            .select("id", "time_pulled", "price", "threshold"))


def tail_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Card prices above their pull's nearest-rank 99.1st percentile."""
    return tail_rows(P.daily_prices(tables.price_panel(spark, root)))


def tail_band_stats(spark: SparkSession, root: str, width: float = 0.5) -> DataFrame:
    """Per pull: count, mean, std, min and max of the top tail, and mean +/- ``width`` std."""
    tail = tail_rows(P.daily_prices(tables.price_panel(spark, root)))
    s = tail.groupBy("time_pulled").agg(
        F.count(F.lit(1)).alias("count"), F.avg("price").alias("mean"),
        F.stddev_samp("price").alias("std"), F.min("price").alias("min"), F.max("price").alias("max"))
    return s.select("*",
                    (F.col("mean") - F.lit(width) * F.col("std")).alias("band_low"),
                    (F.col("mean") + F.lit(width) * F.col("std")).alias("band_high"))


def bulk_tail(daily: DataFrame, q: float = 0.99) -> DataFrame:
    """Per pull with two prices: linear ``q`` quantile, mean at or below it and mean above it."""
    thr = Q.linear_quantiles(daily, ["time_pulled"], "price", {"p99": q}).where(F.col("n") >= 2)
    joined = daily.join(thr.select("time_pulled", "p99"), on="time_pulled", how="inner")
    return joined.groupBy("time_pulled").agg(
        F.first("p99").alias("p99"),
        F.avg(F.when(F.col("price") <= F.col("p99"), F.col("price"))).alias("bulk_mean"),
        F.avg(F.when(F.col("price") > F.col("p99"), F.col("price"))).alias("tail_mean"),
    )


def bulk_tail_means(spark: SparkSession, root: str) -> DataFrame:
    """Per pull, mean of the bulk at or below the linear p99 and of the tail above it."""
    return bulk_tail(P.daily_prices(tables.price_panel(spark, root)))


def linear_association(df: DataFrame, x: str, y: str) -> DataFrame:
    """n, Pearson r and the least-squares line y = intercept + slope x; null where undefined."""
    s = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.covar_samp(x, y).alias("cov"),
        F.var_samp(x).alias("vx"), F.var_samp(y).alias("vy"),
        F.avg(x).alias("mx"), F.avg(y).alias("my"))
    defined_r = (F.col("n") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    defined_line = (F.col("n") >= 2) & (F.col("vx") > 0)
    slope = F.when(defined_line, F.col("cov") / F.col("vx"))
    return s.select(
        "n",
        F.when(defined_r, F.col("cov") / F.sqrt(F.col("vx") * F.col("vy"))).alias("r"),
        slope.alias("slope"),
        F.when(defined_line, F.col("my") - slope * F.col("mx")).alias("intercept"),
    )


def bulk_tail_association(spark: SparkSession, root: str) -> DataFrame:
    """Correlation and least-squares line between per-pull bulk and tail means."""
    return linear_association(bulk_tail_means(spark, root), "bulk_mean", "tail_mean")


def band_variation(daily: DataFrame, bands=PERCENTILE_BANDS) -> DataFrame:
    """Per pull with two prices and per inclusive linear-percentile band: count, mean, std, cv.

    One aggregate computes all bands at once from conditional sums, so prices are not exploded
    per band."""
    cuts = sorted({p for band in bands for p in band})
    qs = Q.linear_quantiles(daily, ["time_pulled"], "price", {f"q{p}": p / 100 for p in cuts})
    qs = qs.where(F.col("n") >= 2)
    joined = daily.where(F.col("price").isNotNull()).join(qs.drop("n"), on="time_pulled", how="inner")
    aggs = []
    for i, (lo, hi) in enumerate(bands):
        inside = F.col("price").between(F.col(f"q{lo}"), F.col(f"q{hi}"))
        v = F.when(inside, F.col("price"))
        aggs += [F.count(v).alias(f"c{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
                 F.first(F.col(f"q{lo}")).alias(f"lo{i}"), F.first(F.col(f"q{hi}")).alias(f"hi{i}")]
    per = joined.groupBy("time_pulled").agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(lo).alias("band_low_pct"), F.lit(hi).alias("band_high_pct"),
                 F.col(f"lo{i}").alias("lo"), F.col(f"hi{i}").alias("hi"),
                 F.col(f"c{i}").alias("count"), F.col(f"m{i}").alias("mean"), F.col(f"s{i}").alias("std"))
        for i, (lo, hi) in enumerate(bands)])
    out = per.select("time_pulled", F.inline(rows))
    cv = F.when((F.col("mean") != 0) & F.col("std").isNotNull(), F.col("std") / F.col("mean"))
    return out.select("time_pulled", "band_low_pct", "band_high_pct", "lo", "hi",
                      F.col("count").cast("long").alias("count"), "mean", "std", cv.alias("cv"))


def percentile_band_variation(spark: SparkSession, root: str) -> DataFrame:
    """Coefficient of variation, mean, std and count of card prices per pull and percentile band."""
    return band_variation(P.daily_prices(tables.price_panel(spark, root)))


def box_stats(df: DataFrame, group: str, value: str) -> DataFrame:
    """Box-plot numbers per group: linear quartiles, IQR, 1.5-IQR whiskers and outlier count.

    The input is a small derived table (one value per pull and group), checkpointed once so the
    quartile pass and the whisker pass do not both recompute it. A value lies outside the whiskers
    exactly when it lies outside the 1.5-IQR fences, so whiskers and outliers take one pass."""
    work_dir(df.sparkSession)
    vals = df.where(F.col(value).isNotNull()).select(group, value).checkpoint()
    q = Q.linear_quantiles(vals, [group], value, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumn("iqr", F.col("q3") - F.col("q1"))
    j = vals.join(q.select(group, "q1", "q3", "iqr"), on=group, how="inner")
    low_fence = F.col("q1") - F.lit(1.5) * F.col("iqr")
    high_fence = F.col("q3") + F.lit(1.5) * F.col("iqr")
    v = F.col(value)
    w = j.groupBy(group).agg(
        F.min(F.when(v >= low_fence, v)).alias("whisker_low"),
        F.max(F.when(v <= high_fence, v)).alias("whisker_high"),
        F.count_if((v < low_fence) | (v > high_fence)).alias("outliers"))
    return q.join(w, on=group, how="inner")


def band_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers of the per-pull coefficient of variation for each percentile band."""
    bands = percentile_band_variation(spark, root).where(F.col("cv").isNotNull())
    keyed = bands.select("band_low_pct", "band_high_pct", "cv")
    b = box_stats(keyed.select("band_low_pct", "cv"), "band_low_pct", "cv")
    highs = keyed.groupBy("band_low_pct").agg(F.first("band_high_pct").alias("band_high_pct"))
    return b.join(highs, on="band_low_pct", how="inner").select(
        "band_low_pct", "band_high_pct", F.col("n").cast("long").alias("n"), "q1", "median", "q3",
        "iqr", "whisker_low", "whisker_high", F.col("outliers").cast("long").alias("outliers"))


# ---------------------------------------------------------------- changes between pulls

def period_price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Relative price change of each card between adjacent pulls of the whole panel."""
    return P.adjacent_changes(P.daily_prices(tables.price_panel(spark, root)))


def decile_volatility_of(changes: DataFrame, q: int = 10) -> DataFrame:
    """Per transition and quantile bin of the previous price: count, mean and std of change,
    rounded half-even to 4 places; empty bins kept."""
    keys = ["prev_time", "time_pulled"]
    edges = changes.groupBy(*keys).agg(Q.decile_edges("prev_price", q).alias("edges"))
    binned = changes.join(edges, on=keys, how="inner").withColumn(
        "decile", Q.bin_of("prev_price", "edges"))
    stats = binned.groupBy(*keys, "decile").agg(
        F.count(F.lit(1)).alias("count"), F.avg("change").alias("mean_change"),
        F.stddev_samp("change").alias("std_change"))
    grid = edges.select(*keys, F.explode(F.sequence(F.lit(0), Q.bin_count("edges") - 1)).alias("decile"))
    out = grid.join(stats, on=[*keys, "decile"], how="left")
    return out.select(
        *keys, F.col("decile").cast("int").alias("decile"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        F.bround("mean_change", 4).alias("mean_change"), F.bround("std_change", 4).alias("std_change"))


def decile_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Spread, mean and count of relative price changes per transition and previous-price decile."""
    return decile_volatility_of(period_price_changes(spark, root))


def first_last_change(spark: SparkSession, root: str) -> DataFrame:
    """Per card: first and last observed prices and their absolute and relative change."""
    return P.first_last(P.daily_prices(tables.price_panel(spark, root)))


def top_movers_of(changes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` greatest and ``k`` least changes, ties by id; a card may be in both lists."""
    up = changes.select(F.lit("up").alias("direction"), "*", F.col("change").alias("_key"))
    down = changes.select(F.lit("down").alias("direction"), "*", (-F.col("change")).alias("_key"))
    both = up.unionByName(down)
    w = Window.partitionBy("direction").orderBy(F.desc("_key"), F.asc("id"))
    top = both.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return top.select("direction", "rank", "id", "name", "change", "first_price", "last_price")


def top_movers(spark: SparkSession, root: str) -> DataFrame:
    """The ten largest and ten smallest absolute price changes over the panel."""
    return top_movers_of(first_last_change(spark, root))


def robust_bounds(changes: DataFrame, lo: float = 0.005, hi: float = 0.995,
                  above: float = 5.0) -> DataFrame:
    """Linear ``lo`` and ``hi`` quantiles of finite percent changes, overall and for changes whose
    later price is above ``above``."""
    pct = (F.lit(100.0) * (F.col("price") - F.col("prev_price")) / F.col("prev_price")).alias("pct")
    p = changes.select(pct, "price")
    p = p.where(F.col("pct").isNotNull() & ~F.isnan("pct") & (F.abs("pct") != F.lit(float("inf"))))
    p = checkpointed(p)
    rows = [(scope, *Q.distributed_quantiles(part, "pct", (lo, hi))) for scope, part in (("all", p), ("above_5", p.where(F.col("price") > above)))]
    return changes.sparkSession.createDataFrame([(scope, n, *bounds) for scope, n, bounds in rows], "scope STRING, n BIGINT, lo DOUBLE, hi DOUBLE")


def robust_change_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Robust 0.5% and 99.5% bounds of per-pull percent changes, overall and above five."""
    return robust_bounds(period_price_changes(spark, root))


# ---------------------------------------------------------------- whole-panel summaries

SUMMARY_COLUMNS = ("set_price", "tcgplayer_price", "tcg_months_since_rel")


def column_summary(df: DataFrame, cols=SUMMARY_COLUMNS) -> DataFrame:
    """Per column, over all rows skipping nulls: n, mean, sample std, linear median, min, max."""
    aggs = []
    for c in cols:
        aggs += [F.count(c).alias(f"{c}__n"), F.avg(c).alias(f"{c}__mean"),
                 F.stddev_samp(c).alias(f"{c}__std"),
                 F.percentile(F.col(c), F.lit(0.5)).alias(f"{c}__median"),
                 F.min(c).cast("double").alias(f"{c}__min"), F.max(c).cast("double").alias(f"{c}__max")]
    one = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n"),
                 F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__std").alias("std"),
                 F.col(f"{c}__median").alias("median"), F.col(f"{c}__min").alias("min"),
                 F.col(f"{c}__max").alias("max"))
        for c in cols])
    return one.select(F.inline(rows))


def price_column_summary(spark: SparkSession, root: str) -> DataFrame:
    """Table-wide mean, std, median, min and max of the panel's price columns."""
    return column_summary(tables.price_panel(spark, root))


def latest_card_prices(panel: DataFrame) -> DataFrame:
    """Non-null card-level prices of the greatest pull."""
    daily = P.daily_prices(latest_pull_rows(panel))
    return daily.where(F.col("price").isNotNull())


def histogram(values: DataFrame, bins: int = 30, group: str = "time_pulled") -> DataFrame:
    """Equal-width histogram on [min, max] per group; the last bin holds the maximum, empty bins
    are kept, and a constant group gives one bin with null density."""
    stats = values.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.min("price").alias("lo"), F.max("price").alias("hi"))
    stats = stats.withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    v = F.col("price")
    b0 = F.floor((v - F.col("lo")) / F.col("w")).cast("int")
    # floor of a quotient can land one bin off at an exact edge; settle it against the edges
    b1 = F.when(v < F.col("lo") + b0 * F.col("w"), b0 - 1).when(
        v >= F.col("lo") + (b0 + 1) * F.col("w"), b0 + 1).otherwise(b0)
    b = F.when(F.col("w") == 0, F.lit(0)).otherwise(F.least(F.greatest(b1, F.lit(0)), F.lit(bins - 1)))
    counted = (values.join(stats, on=group, how="inner").withColumn("bin", b)
               .groupBy(group, "bin").agg(F.count(F.lit(1)).alias("count")))
    grid = stats.select(group, "n", "lo", "w", F.explode(
        F.sequence(F.lit(0), F.when(F.col("w") == 0, F.lit(0)).otherwise(F.lit(bins - 1)))).alias("bin"))
    out = grid.join(counted, on=[group, "bin"], how="left")
    cnt = F.coalesce(F.col("count"), F.lit(0)).cast("long")
    return out.select(
        F.col("bin").cast("int").alias("bin"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
        cnt.alias("count"),
        F.when(F.col("w") > 0, cnt / (F.col("n") * F.col("w"))).alias("density"))


def width_histogram(values: DataFrame, value: str, width: float) -> DataFrame:
    """Fixed-width histogram: bin k holds k w <= v < (k + 1) w; only non-empty bins; density is
    count / (n w)."""
    v = values.where(F.col(value).isNotNull())
    counted = v.groupBy(F.floor(F.col(value) / F.lit(float(width))).cast("long").alias("bin")).agg(
        F.count(F.lit(1)).alias("count"))
    total = F.lit(v.count())
    return counted.select(
        "bin", (F.col("bin") * F.lit(float(width))).alias("lower"), ((F.col("bin") + 1) * F.lit(float(width))).alias("upper"),
        "count", (F.col("count") / (total * F.lit(float(width)))).alias("density"))


def price_histogram(spark: SparkSession, root: str, bins: int = 30) -> DataFrame:
    """Equal-width histogram of the latest pull's card-level prices."""
    return histogram(latest_card_prices(tables.price_panel(spark, root)), bins)


def density_curve(values: DataFrame, points: int = 200, group: str = "time_pulled") -> DataFrame:
    """Gaussian kernel density on an even grid of ``points`` from min to max, Scott's bandwidth.

    Prices repeat, so the grid is evaluated against (price, count) pairs, and each pair expands to
    the fixed ``points`` grid inside one partial aggregate."""
    weighted = values.groupBy(group, "price").agg(F.count(F.lit(1)).alias("c"))
    stats = values.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.min("price").alias("lo"), F.max("price").alias("hi"),
        F.stddev_samp("price").alias("s"))
    stats = stats.where((F.col("n") >= 2) & (F.col("s") > 0)).withColumn(
        "h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    grid_x = F.col("lo") + F.col("point") * (F.col("hi") - F.col("lo")) / F.lit(float(points - 1))
    expanded = (weighted.join(stats, on=group, how="inner")
                .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
                .withColumn("x", grid_x))
    z = (F.col("x") - F.col("price")) / F.col("h")
    kernel = F.exp(-(z * z) / F.lit(2.0)) / (F.col("h") * F.lit((2 * 3.141592653589793) ** 0.5))
    out = expanded.groupBy(group, "point").agg(
        F.first("x").alias("x"), (F.sum(F.col("c") * kernel) / F.first("n")).alias("density"))
    return out.select(F.col("point").cast("int").alias("point"), "x", "density")


def price_density_curve(spark: SparkSession, root: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density of the latest pull's card-level prices on an even grid."""
    return density_curve(latest_card_prices(tables.price_panel(spark, root)), points)


def quantile_bins_of(values: DataFrame, q: int = 10, group: str = "time_pulled",
                     duplicates: str = "drop") -> DataFrame:
    """Bin each row by linear quantile edges of its group; ties share a bin. Repeated edges are
    merged, or raise with ``duplicates="raise"``."""
    edges = values.groupBy(group).agg(Q.decile_edges("price", q).alias("edges"))
    if duplicates == "raise":
        Q.check_distinct_edges(edges, q)
    j = values.join(edges, on=group, how="inner").withColumn("bin", Q.bin_of("price", "edges"))
    lower, upper = Q.bin_bounds("edges", "bin")
    return j.select("id", "price", F.col("bin").cast("int").alias("bin"),
                    lower.alias("lower"), upper.alias("upper"))


def quantile_bins(spark: SparkSession, root: str, q: int = 10) -> DataFrame:
    """Price decile bin of every card of the latest pull."""
    return quantile_bins_of(latest_card_prices(tables.price_panel(spark, root)), q)


APPROX_QUANTILES = {"p50": 0.5, "p95": 0.95, "p991": 0.991}


def approx_quantiles(daily: DataFrame, accuracy: int = 10000, grid: int = 1000) -> DataFrame:
    """Per pull: exact count and approximate nearest-rank quantiles within a rank error of 1% of n.

    The mergeable ``percentile_approx`` sketch is read at ``grid`` even steps, and each quantile takes
    the step next to the middle of its exact rank, so pulls of any size go the same way."""
    steps = F.percentile_approx("price", [i / grid for i in range(grid + 1)], accuracy)
    pulls = (daily.where(F.col("price").isNotNull()).groupBy("time_pulled")
             .agg(F.count(F.lit(1)).alias("count"), steps.alias("_q")))
    rank = lambda q: F.floor((F.col("count") - 1) * F.lit(q) + F.lit(0.5))
    return pulls.select("time_pulled", "count", *(
        F.get("_q", F.round(grid * (rank(q) + 0.5) / F.col("count")).cast("int")).alias(name)
        for name, q in APPROX_QUANTILES.items()))


def approx_snapshot_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate per-pull percentiles with a stated rank error, for very large pulls."""
    return approx_quantiles(P.daily_prices(tables.price_panel(spark, root)))


# ---------------------------------------------------------------- names

def canonical_names(panel: DataFrame) -> DataFrame:
    """Per id: the most recent non-null name (greatest on a tie) and the rows it changes."""
    canon = (panel.where(F.col("name").isNotNull()).groupBy("id")
             .agg(F.max(F.struct("time_pulled", "name")).alias("_latest"))
             .select("id", F.col("_latest.name").alias("canonical")))
    per_name = panel.groupBy("id", "name").agg(F.count(F.lit(1)).alias("c"))
    j = per_name.join(canon, on="id", how="left")
    differs = F.col("name").isNull() | F.col("canonical").isNull() | (F.col("name") != F.col("canonical"))
    return j.groupBy("id").agg(
        F.first("canonical", ignorenulls=True).alias("name"),
        F.sum(F.when(differs, F.col("c")).otherwise(F.lit(0))).cast("long").alias("rows_changed"))


def standardize_card_names(spark: SparkSession, root: str) -> DataFrame:
    """Most recent non-null name of every card, and how many of its rows the mapping changes."""
    return canonical_names(tables.price_panel(spark, root))


def apply_canonical_names(panel: DataFrame) -> DataFrame:
    """Give every panel row its card's most recent non-null name."""
    names = canonical_names(panel).select("id", F.col("name").alias("_canonical"))
    return (panel.join(names, on="id", how="left")
            .withColumn("name", F.col("_canonical")).drop("_canonical").select(*panel.columns))


def decile_volatility_box_stats(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot numbers, per previous-price decile, of the per-transition spread of relative
    price changes: how volatility differs between cheap and expensive cards."""
    d = decile_volatility(spark, root).where(F.col("std_change").isNotNull())
    b = box_stats(d.select("decile", "std_change"), "decile", "std_change")
    return b.select("decile", F.col("n").cast("long").alias("n"), "q1", "median", "q3", "iqr", "whisker_low",
                    "whisker_high", F.col("outliers").cast("long").alias("outliers"))


def name_repair_audit(spark: SparkSession, root: str) -> DataFrame:
    """Before and after giving every row its card's latest name: rows, rows with a null name, and
    cards carrying more than one distinct name."""
    panel = tables.price_panel(spark, root).select("id", "name", "time_pulled")
    repaired = apply_canonical_names(panel)

    def measure(df: DataFrame, state: str) -> DataFrame:
        per_card = df.groupBy("id").agg(F.count(F.lit(1)).alias("rows"),
                                        F.count_if(F.col("name").isNull()).alias("null_names"),
                                        F.count_distinct("name").alias("names"))
        return per_card.agg(F.sum("rows").alias("rows"), F.sum("null_names").alias("null_names"),
                            F.count_if(F.col("names") > 1).alias("renamed_cards")).select(
            F.lit(state).alias("state"), F.col("rows").cast("long").alias("rows"),
            F.col("null_names").cast("long").alias("null_names"), F.col("renamed_cards").cast("long").alias("renamed_cards"))

    return measure(panel, "before").unionByName(measure(repaired, "after"))
