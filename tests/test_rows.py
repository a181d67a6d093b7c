"""General row operators, column helpers, and the extra readers."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from cardlens.functions.columns import day_ordinal, epoch_nanos, lenient_timestamp
from cardlens.operators import rows as R
from cardlens.plans import pairwise, prices


def test_keep_any_present_and_drop_non_finite(spark):
    df = spark.createDataFrame([(1, None, None), (2, "x", None), (3, None, "y")], "k INT, a STRING, b STRING")
    assert [r["k"] for r in R.keep_any_present(df, ["a", "b"]).collect()] == [2, 3]
    nums = spark.createDataFrame([(1, 1.0), (2, float("nan")), (3, float("inf")), (4, None), (5, -2.0)], "k INT, v DOUBLE")
    assert [r["k"] for r in R.drop_non_finite(nums, ["v"]).collect()] == [1, 5]


def test_slice_fill_stack(spark):
    df = spark.createDataFrame([(1, "TCG", None), (2, "OCG", 3.0)], "k INT, market STRING, v DOUBLE")
    s = R.slice_rows(df, F.col("market") == "TCG", ["k", "v"], rename={"v": "value"}).collect()
    assert [tuple(r) for r in s] == [(1, None)]
    assert [r["v"] for r in R.fill_defaults(df, {"v": 0.0, "missing": 1}).collect()] == [0.0, 3.0]
    other = spark.createDataFrame([(3, "x")], "k INT, extra STRING")
    st = R.stack(df, other).orderBy("k").collect()
    assert [r["extra"] for r in st] == [None, None, "x"] and st[2]["market"] is None


def test_first_per_key_follows_order(spark):
    df = spark.createDataFrame([(1, 2, "b"), (1, 1, "a"), (2, 5, "c"), (1, 1, "z")], "k INT, o INT, v STRING")
    got = {r["k"]: (r["o"], r["v"]) for r in R.first_per_key(df, ["k"], ["o"]).collect()}
    assert got == {1: (1, "a"), 2: (5, "c")}


def test_static_columns_and_lookup_first(spark):
    wide = spark.createDataFrame([(1, "n", "Spell", 2.0, 10)], "id INT, name STRING, type STRING, avg_price DOUBLE, views INT")
    narrow = spark.createDataFrame([(1, "n")], "id INT, name STRING")
    assert R.static_columns(wide, narrow, ["id"]).columns == ["id", "type"]
    cat = spark.createDataFrame([("A", 2, 20, "late"), ("A", 1, 10, "early"), ("B", 1, 11, "b")],
                                "name STRING, pos INT, id INT, text STRING")
    req = spark.createDataFrame([("A",), ("C",)], "name STRING")
    got = {r["name"]: (r["id"], r["text"]) for r in R.lookup_first(req, cat, "name", ["id", "text"], ["pos"]).collect()}
    assert got == {"A": (10, "early"), "C": (None, None)}


def test_time_helpers(spark):
    df = spark.createDataFrame([(dt.date(1970, 1, 1), dt.datetime(1970, 1, 1, 0, 0, 1), "2025-07-01 20:00:00", "bad")],
                               "d DATE, t TIMESTAMP_NTZ, s STRING, b STRING")
    r = df.select(day_ordinal("d").alias("o"), epoch_nanos("t").alias("ns"), lenient_timestamp("s").alias("p"),
                  lenient_timestamp("b").alias("q")).first()
    assert r["o"] == dt.date(1970, 1, 1).toordinal() and r["ns"] == 1_000_000_000
    assert r["p"] == dt.datetime(2025, 7, 1, 20) and r["q"] is None


def test_width_histogram(spark):
    df = spark.createDataFrame([(v,) for v in [0.0, 29.9, 30.0, 95.0]], "days DOUBLE")
    got = {r["bin"]: (r["count"], r["density"]) for r in prices.width_histogram(df, "days", 30).collect()}
    assert got[0][0] == 2 and got[1][0] == 1 and got[3][0] == 1
    assert math.isclose(got[0][1], 2 / (4 * 30))


def test_judge_requests_and_decisions(spark):
    pairs = spark.createDataFrame([(1, 2, "a", "b"), (3, 4, None, "d"), (5, 6, "e", "f")],
                                  "item1 BIGINT, item2 BIGINT, breakdown1 STRING, breakdown2 STRING")
    req = pairwise.judge_requests(pairs)
    ids = {(r["item1"], r["item2"]): r["request_id"] for r in req.collect()}
    # made-up judge answers for the test
    answers = spark.createDataFrame([(ids[(1, 2)], "I prefer text 2."), (ids[(3, 4)], "TEXT1 is better")],
                                    "request_id STRING, response STRING")
    got = {(r["item1"], r["item2"]): r["decision"] for r in pairwise.decisions_from_responses(req, answers).collect()}
    assert got == {(1, 2): "Text2", (3, 4): "Text1", (5, 6): None}


def test_parsing_of_dates_prices_and_times(spark):
    """File names and price texts are made up for the test."""
    from cardlens.functions import columns
    row = spark.sql("select 'x_2025-13-40_2025_07_01.csv' f, '1.5\n' p, timestamp_ntz'1970-01-02 00:00:01.000002' t")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = row.select(columns.file_date("f").cast("string"), columns.clean_price("p"), columns.epoch_nanos("t")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert tuple(got) == ("2025-07-01", None, 86_401_000_002_000)


def test_odd_pair_counts_reach_every_item(spark):
    from collections import Counter

    from cardlens.plans.pairwise import judge_requests, ring_pairs
    pairs = ring_pairs(spark.range(12), per_item=3).collect()
    assert set(Counter(i for p in pairs for i in p).values()) == {3}
    asked = spark.createDataFrame([(1, 2, "has {text2}", "b")], "item1 int, item2 int, breakdown1 string, breakdown2 string")
    assert "Text1: has {text2}\n\nText2: b" in judge_requests(asked).first()["prompt"]
