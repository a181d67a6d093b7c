"""Queries whose output has no fixed specification, checked by brute force."""

from __future__ import annotations

import numpy as np
import pytest

from cardlens.plans import catalog, pairwise, prices
from tests.builders import panel


def _box(values):
    v = np.sort(np.array(values, dtype=float))
    q1, med, q3 = np.quantile(v, [0.25, 0.5, 0.75])
    iqr = q3 - q1
    inside = v[(v >= q1 - 1.5 * iqr) & (v <= q3 + 1.5 * iqr)]
    return len(v), q1, med, q3, inside.min(), inside.max(), len(v) - len(inside)


def test_box_stats_match_numpy(spark):
    import random
    rnd = random.Random(4)
    rows = [(g, rnd.gauss(0, 1) if rnd.random() > 0.1 else rnd.gauss(0, 8)) for g in range(3) for _ in range(60)]
    df = spark.createDataFrame(rows, "g INT, v DOUBLE")
    got = {r["g"]: r for r in prices.box_stats(df, "g", "v").collect()}
    for g in range(3):
        n, q1, med, q3, wl, wh, out = _box([v for k, v in rows if k == g])
        r = got[g]
        assert (r["n"], r["outliers"]) == (n, out)
        assert r["q1"] == pytest.approx(q1) and r["median"] == pytest.approx(med) and r["q3"] == pytest.approx(q3)
        assert r["whisker_low"] == pytest.approx(wl) and r["whisker_high"] == pytest.approx(wh)


def test_decile_box_stats_run_on_tables(spark, sf0001):
    rows = prices.decile_volatility_box_stats(spark, sf0001).collect()
    assert rows and all(r["whisker_low"] <= r["whisker_high"] for r in rows)


def test_name_repair_audit_known_answer(spark, tmp_path):
    df = panel(spark, [dict(id=1, day=0, name="Old"), dict(id=1, day=1, name="New"), dict(id=1, day=2, name=None),
                       dict(id=2, day=0, name=None)])
    root = str(tmp_path / "t")
    df.write.parquet(f"{root}/price_panel.parquet")
    got = {r["state"]: (r["rows"], r["null_names"], r["renamed_cards"]) for r in prices.name_repair_audit(spark, root).collect()}
    assert got == {"before": (4, 2, 1), "after": (4, 1, 0)}


def test_family_histogram_counts_printings(spark, sf001):
    hist = catalog.family_staleness_histogram(spark, sf001).collect()
    rec = {r["archetype"]: r["days_since"] for r in catalog.family_release_recency(spark, sf001).collect()}
    rows = catalog.latest_release_rows(catalog._feed(spark, sf001)).collect()
    want = {}
    for r in rows:
        d = rec.get(r["archetype"]) if r["archetype"] is not None else None
        if d is not None and d > 90:
            want[d // 30] = want.get(d // 30, 0) + 1
    assert {r["bin"]: r["count"] for r in hist} == want


def test_pair_judge_requests_one_per_pair(spark, sf0001):
    req = pairwise.pair_judge_requests(spark, sf0001)
    pairs = pairwise.generate_pairs(spark, sf0001)
    assert req.count() == pairs.count() == req.select("request_id").distinct().count()
