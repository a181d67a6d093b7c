"""Decisions, Bradley-Terry strengths, transitivity and pair generation."""

from __future__ import annotations

import collections
import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardlens.plans import pairwise as PW

PAIRS = "item1 BIGINT, item2 BIGINT, breakdown1 STRING, breakdown2 STRING, decision STRING"


def judged(spark, rows):
    # made-up judgments for the tests
    return spark.createDataFrame([(a, b, None, None, d) for a, b, d in rows], PAIRS)


def test_decision_normalisation(spark):
    df = judged(spark, [(1, 2, " text1 "), (1, 2, "TEXT2"), (1, 2, "Tie"), (1, 2, None), (1, 2, "Text 1")])
    got = [(r["winner"], r["loser"]) for r in PW.normalise_decisions(df).collect()]
    assert got == [(1, 2), (2, 1), (None, None), (None, None), (None, None)]


def test_two_item_strength_ratio(spark):
    df = judged(spark, [(1, 2, "Text1")] * 3 + [(1, 2, "Text2")])
    got = {r["item_id"]: r for r in PW.bradley_terry(PW.normalise_decisions(df), prior=0.0).collect()}
    assert got[1]["score"] == pytest.approx(0.549306, abs=1e-5)
    assert got[2]["score"] == pytest.approx(-0.549306, abs=1e-5)
    assert (got[1]["wins"], got[1]["losses"], got[1]["comparisons"]) == (3, 1, 4)


def _mm_reference(decisions, prior=1.0):
    wins, n, items = collections.Counter(), collections.Counter(), set()
    for w, l in decisions:
        wins[w] += 1
        items.update((w, l))
        n[(min(w, l), max(w, l))] += 1
    ids = sorted(items)
    idx = {v: i for i, v in enumerate(ids)}
    W = np.array([wins[v] for v in ids], float) + prior
    I = np.array([idx[a] for a, _ in n])
    J = np.array([idx[b] for _, b in n])
    N = np.array(list(n.values()), float)
    p = np.ones(len(ids))
    for _ in range(100000):
        s = np.zeros(len(ids))
        t = N / (p[I] + p[J])
        np.add.at(s, I, t)
        np.add.at(s, J, t)
        q = W / (s + 2 * prior / (p + 1))
        done = np.max(np.abs(np.log(q) - np.log(p))) < 1e-13
        p = q
        if done:
            break
    lp = np.log(p)
    return {v: lp[idx[v]] - lp.mean() for v in ids}


def test_bradley_terry_matches_minorise_maximise(spark):
    import random
    rnd = random.Random(5)
    true = {i: rnd.gauss(0, 1) for i in range(25)}
    rows = []
    for _ in range(300):
        a, b = rnd.sample(range(25), 2)
        pa = 1 / (1 + math.exp(true[b] - true[a]))
        rows.append((a, b, "Text1" if rnd.random() < pa else "Text2"))
    df = PW.normalise_decisions(judged(spark, rows))
    got = {r["item_id"]: r["score"] for r in PW.bradley_terry(df).collect()}
    ref = _mm_reference([(r["winner"], r["loser"]) for r in df.collect()])
    assert max(abs(got[k] - ref[k]) for k in ref) < 1e-5


def test_cycle_has_zero_transitivity(spark):
    df = judged(spark, [(1, 2, "Text1"), (2, 3, "Text1"), (3, 1, "Text1")])
    r = PW.transitivity_of(PW.majority_edges(PW.normalise_decisions(df))).first()
    assert (r["triples"], r["transitive"], r["transitivity"]) == (1, 0, 0.0)


def test_transitivity_matches_brute_force(spark):
    import itertools
    import random
    rnd = random.Random(9)
    rows = [(a, b, rnd.choice(["Text1", "Text2", "Tie"])) for a, b in
            (rnd.sample(range(15), 2) for _ in range(160))]
    df = PW.normalise_decisions(judged(spark, rows))
    edges = {(r["a"], r["b"]): r["a_wins"] for r in PW.majority_edges(df).collect()}
    tri = trans = 0
    for a, b, c in itertools.combinations(range(15), 3):
        if (a, b) in edges and (b, c) in edges and (a, c) in edges:
            tri += 1
            beats = {a: 0, b: 0, c: 0}
            for (x, y), xw in ((k, edges[k]) for k in ((a, b), (b, c), (a, c))):
                beats[x if xw else y] += 1
            trans += sorted(beats.values()) != [1, 1, 1]
    r = PW.transitivity_of(PW.majority_edges(df)).first()
    assert (r["triples"], r["transitive"]) == (tri, trans)


@pytest.mark.parametrize("n", [2, 5, 21, 22, 37, 100])
def test_ring_pairs_are_connected_and_regular(spark, n):
    items = spark.createDataFrame([(i * 7 + 3,) for i in range(n)], "id BIGINT")
    pairs = [(r["item1"], r["item2"]) for r in PW.ring_pairs(items).collect()]
    assert all(a < b for a, b in pairs) and len(set(pairs)) == len(pairs)
    deg = collections.Counter(x for p in pairs for x in p)
    k = min(20, n - 1)
    assert set(deg) == {i * 7 + 3 for i in range(n)}
    assert all(d == k for d in deg.values()) or sorted(deg.values()).count(k - 1) <= 1
    seen, todo = set(), [pairs[0][0]]
    adj = collections.defaultdict(set)
    for a, b in pairs:
        adj[a].add(b)
        adj[b].add(a)
    while todo:
        v = todo.pop()
        if v not in seen:
            seen.add(v)
            todo.extend(adj[v] - seen)
    assert len(seen) == n


def test_split_sizes_round_half_even(spark):
    df = spark.createDataFrame([(i, i + 1, "a", "b", 0.1 * i) for i in range(25)],
                               "item1 BIGINT, item2 BIGINT, breakdown1 STRING, breakdown2 STRING, margin DOUBLE")
    got = {r["split"]: r["count"] for r in PW.preference_rows(df).groupBy("split").count().collect()}
    assert got == {"test": 2, "eval": 2, "train": 21}


def test_scores_on_judged_tables(spark, sf001):
    pairs = PW.normalise_decisions(spark.read.parquet(os.path.join(sf001, "pair_judgments.parquet")))
    got = {r["item_id"]: r["score"] for r in PW.bradley_terry(pairs).collect()}
    ref = _mm_reference([(r["winner"], r["loser"]) for r in pairs.where(F.col("winner").isNotNull()).collect()])
    assert set(got) == set(ref) and max(abs(got[k] - ref[k]) for k in ref) < 1e-9


def test_large_item_path_agrees(spark, sf001, monkeypatch):
    monkeypatch.setattr(PW, "NEWTON_MAX_ITEMS", 0)
    pairs = PW.normalise_decisions(spark.read.parquet(os.path.join(sf001, "pair_judgments.parquet")))
    got = {r["item_id"]: r["score"] for r in PW.bradley_terry(pairs).collect()}
    ref = _mm_reference([(r["winner"], r["loser"]) for r in pairs.where(F.col("winner").isNotNull()).collect()])
    assert max(abs(got[k] - ref[k]) for k in ref) < 1e-5


def test_self_comparison_is_counted_but_not_modelled(spark):
    rows = [(1, 2, "Text1")] * 3 + [(1, 2, "Text2"), (1, 1, "Text1")]
    got = {r["item_id"]: r for r in PW.bradley_terry(PW.normalise_decisions(judged(spark, rows)), prior=0.0).collect()}
    assert (got[1]["wins"], got[1]["losses"]) == (4, 2)
    assert got[1]["score"] == pytest.approx(0.549306, abs=1e-5)
