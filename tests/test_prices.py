"""Price analytics on small tables with known answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from cardlens.operators import panel as P
from cardlens.operators import quantiles as Q
from cardlens.plans import prices
from tests.builders import panel


def test_daily_price_takes_greatest_non_null_and_least_name(spark):
    df = panel(spark, [dict(id=1, day=0, name="B", tcgplayer_price=None),
                       dict(id=1, day=0, name="A", tcgplayer_price=0.0),
                       dict(id=1, day=0, name=None, tcgplayer_price=2.5)])
    r = P.daily_prices(df).collect()
    assert len(r) == 1 and r[0]["price"] == 2.5 and r[0]["name"] == "A" and r[0]["rows"] == 3


def test_nearest_quantiles_match_the_index_rule(spark):
    df = spark.createDataFrame([(1, 1.0), (1, 2.0), (1, 3.0), (1, 4.0), (1, None)], "g INT, price DOUBLE")
    r = Q.nearest_quantiles(df, ["g"], "price", {"median": 0.5, "p95": 0.95}).first()
    assert (r["n"], r["median"], r["p95"]) == (4, 3.0, 4.0)


def test_nearest_quantiles_with_ties_agree_with_sorting(spark):
    import random
    rnd = random.Random(7)
    vals = [rnd.choice([0.5, 1.0, 1.0, 2.0, 3.5, 9.0]) for _ in range(57)]
    df = spark.createDataFrame([(0, v) for v in vals], "g INT, price DOUBLE")
    qs = {"a": 0.991, "b": 0.95, "c": 0.5, "d": 0.0, "e": 1.0, "f": 0.33}
    r = Q.nearest_quantiles(df, ["g"], "price", qs).first()
    s = sorted(vals)
    for k, q in qs.items():
        assert r[k] == s[math.floor((len(s) - 1) * q + 0.5)]


def test_snapshot_summary_example(spark):
    df = panel(spark, [dict(id=i, day=0, tcgplayer_price=p) for i, p in enumerate([1.0, 2.0, 3.0, 4.0, None])])
    r = prices.snapshot_summary(P.daily_prices(df)).first()
    assert (r["median"], r["p95"], r["mean"], r["count"]) == (3.0, 4.0, 2.5, 4)


def test_bulk_tail_example(spark):
    df = panel(spark, [dict(id=1, day=0, tcgplayer_price=5.0), dict(id=2, day=0, tcgplayer_price=5.0)])
    r = prices.bulk_tail(P.daily_prices(df)).first()
    assert r["bulk_mean"] == 5.0 and r["tail_mean"] is None


def test_band_variation_constant_prices(spark):
    df = panel(spark, [dict(id=i, day=0, tcgplayer_price=2.0) for i in range(3)])
    rows = prices.band_variation(P.daily_prices(df)).collect()
    assert len(rows) == 5 and all(r["count"] == 3 and r["cv"] == 0.0 for r in rows)


def test_quantile_bins_example(spark):
    df = spark.createDataFrame([(i, 0, v) for i, v in enumerate([1.0, 1.0, 1.0, 2.0, 3.0])],
                               "id INT, time_pulled INT, price DOUBLE")
    rows = {r["id"]: r for r in prices.quantile_bins_of(df, q=4).collect()}
    assert [rows[i]["bin"] for i in range(5)] == [0, 0, 0, 0, 1]
    assert (rows[4]["lower"], rows[4]["upper"]) == (2.0, 3.0)


def test_quantile_bins_constant_column_is_one_bin(spark):
    df = spark.createDataFrame([(i, 0, 4.0) for i in range(3)], "id INT, time_pulled INT, price DOUBLE")
    rows = prices.quantile_bins_of(df).collect()
    assert {(r["bin"], r["lower"], r["upper"]) for r in rows} == {(0, 4.0, 4.0)}


def test_changes_do_not_bridge_gaps(spark):
    df = panel(spark, [dict(id=1, day=0, tcgplayer_price=10.0), dict(id=2, day=1, tcgplayer_price=1.0),
                       dict(id=1, day=2, tcgplayer_price=20.0), dict(id=1, day=3, tcgplayer_price=10.0)])
    rows = P.adjacent_changes(P.daily_prices(df)).where(F.col("id") == 1).collect()
    assert [r["change"] for r in rows] == [-0.5]


def test_first_last_zero_base_has_null_relative_change(spark):
    df = panel(spark, [dict(id=1, day=0, tcgplayer_price=0.0), dict(id=1, day=1, tcgplayer_price=2.0)])
    r = P.first_last(P.daily_prices(df)).first()
    assert r["change"] == 2.0 and r["rel_change"] is None


def test_recent_metrics_drop_cards_with_two_kept_points(spark):
    df = panel(spark, [dict(id=1, day=d, tcgplayer_price=p) for d, p in enumerate([0.5, 0.5, 1.0, 2.0])])
    assert P.recent_metrics(P.daily_prices(df)).count() == 0


def test_watch_score_known_values(spark):
    rows = [dict(id=7, day=0, tcgplayer_price=10.0), dict(id=8, day=1, tcgplayer_price=1.0),
            dict(id=7, day=2, tcgplayer_price=20.0), dict(id=7, day=3, tcgplayer_price=10.0)]
    r = P.with_watch_score(P.recent_metrics(P.daily_prices(panel(spark, rows)))).first()
    assert r["volatility"] == pytest.approx(1.060660, abs=1e-6)
    assert r["momentum"] == 0.0
    assert r["watch_score"] == pytest.approx(4.621320, abs=1e-6)


def test_watch_window_is_chosen_before_the_price_filter(spark):
    rows = [dict(id=1, day=d, tcgplayer_price=2.0 + d) for d in range(6)]
    rows += [dict(id=2, day=d, tcgplayer_price=3.0 + d) for d in range(4)]
    rows.append(dict(id=3, day=5, tcgplayer_price=0.1))
    w = prices.watch_table(panel(spark, rows)).collect()
    got = {r["id"]: r["points"] for r in w}
    assert got == {1: 4}


def test_watch_rank_is_dense_and_ordered(spark):
    rows = [dict(id=i, day=d, tcgplayer_price=1.0 + (i % 7) * 0.1 * d) for i in range(60) for d in range(4)]
    w = prices.rank_watch(prices.watch_table(panel(spark, rows))).collect()
    ordered = sorted(w, key=lambda r: (-r["watch_score"], r["id"]))
    assert [r["rank"] for r in ordered] == list(range(1, len(w) + 1))


def test_histogram_keeps_empty_bins_and_the_maximum(spark):
    df = spark.createDataFrame([(i, 0, v) for i, v in enumerate([0.0, 0.0, 3.0])], "id INT, time_pulled INT, price DOUBLE")
    rows = sorted(prices.histogram(df, bins=3).collect(), key=lambda r: r["bin"])
    assert [r["count"] for r in rows] == [2, 0, 1]
    assert rows[0]["density"] == pytest.approx(2 / (3 * 1.0))


def test_histogram_of_constant_values(spark):
    df = spark.createDataFrame([(i, 0, 2.0) for i in range(4)], "id INT, time_pulled INT, price DOUBLE")
    rows = prices.histogram(df).collect()
    assert len(rows) == 1 and rows[0]["count"] == 4 and rows[0]["density"] is None


def test_density_curve_matches_direct_sum(spark):
    vals = [0.2, 0.5, 0.5, 1.5, 4.0]
    df = spark.createDataFrame([(i, 0, v) for i, v in enumerate(vals)], "id INT, time_pulled INT, price DOUBLE")
    rows = {r["point"]: r for r in prices.density_curve(df, points=11).collect()}
    n = len(vals)
    mean = sum(vals) / n
    s = math.sqrt(sum((v - mean) ** 2 for v in vals) / (n - 1))
    h = s * n ** -0.2
    for j in (0, 5, 10):
        x = 0.2 + j * (4.0 - 0.2) / 10
        want = sum(math.exp(-((x - v) / h) ** 2 / 2) / (h * math.sqrt(2 * math.pi)) for v in vals) / n
        assert rows[j]["x"] == pytest.approx(x) and rows[j]["density"] == pytest.approx(want)


def test_linear_association_null_for_constant_series(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "x DOUBLE, y DOUBLE")
    r = prices.linear_association(df, "x", "y").first()
    assert r["r"] is None and r["slope"] == pytest.approx(0.0) and r["intercept"] == pytest.approx(2.0)


def test_canonical_names_example(spark):
    df = panel(spark, [dict(id=1, day=0, name="Old"), dict(id=1, day=1, name="New"), dict(id=1, day=2, name=None)])
    r = prices.canonical_names(df).first()
    assert (r["name"], r["rows_changed"]) == ("New", 2)
    renamed = prices.apply_canonical_names(df).select("name").distinct().collect()
    assert [x["name"] for x in renamed] == ["New"]


def test_approx_quantiles_rank_error(spark):
    import random
    rnd = random.Random(3)
    vals = [round(rnd.lognormvariate(0, 1), 2) for _ in range(3000)]
    df = spark.createDataFrame([(i, 0, v) for i, v in enumerate(vals)], "id INT, time_pulled INT, price DOUBLE")
    r = prices.approx_quantiles(df).first()
    s = sorted(vals)
    n = len(s)
    for name, q in prices.APPROX_QUANTILES.items():
        target = math.floor((n - 1) * q + 0.5)
        ranks = [i for i, v in enumerate(s) if v == r[name]]
        assert ranks and min(abs(i - target) for i in ranks) <= 0.01 * n


def test_recent_pull_filter_ignores_session_time_zone(spark):
    df = panel(spark, [dict(id=1, day=d, tcgplayer_price=1.0 + d) for d in range(6)])
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("Asia/Tokyo", "America/Los_Angeles", "UTC"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert P.in_times(df, P.latest_times(df, 4)).count() == 4
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_quantile_bins_can_refuse_repeated_edges(spark):
    df = spark.createDataFrame([(i, 0, v) for i, v in enumerate([1.0, 1.0, 1.0, 2.0, 3.0])],
                               "id INT, time_pulled INT, price DOUBLE")
    with pytest.raises(ValueError):
        prices.quantile_bins_of(df, q=4, duplicates="raise")
    assert prices.quantile_bins_of(df.where(F.col("id") >= 2), q=2, duplicates="raise").count() == 3


def test_approx_quantiles_on_large_pulls_stay_within_rank_error(spark, data_dir):
    import bisect
    import collections
    import os

    root = os.path.join(data_dir, "sf0.1")
    daily = P.daily_prices(spark.read.parquet(f"{root}/price_panel.parquet"))
    values = collections.defaultdict(list)
    for r in daily.where(F.col("price").isNotNull()).select("time_pulled", "price").collect():
        values[r[0]].append(r[1])
    got = prices.approx_quantiles(daily).collect()
    assert len(got) == len(values)
    for r in got:
        s = sorted(values[r["time_pulled"]])
        n = len(s)
        assert r["count"] == n
        for name, q in prices.APPROX_QUANTILES.items():
            target = math.floor((n - 1) * q + 0.5)
            lo, hi = bisect.bisect_left(s, r[name]), bisect.bisect_right(s, r[name]) - 1
            assert lo <= hi, "returned value is not one of the pull's prices"
            assert min(abs(i - target) for i in (lo, hi, min(max(target, lo), hi))) <= 0.01 * n
