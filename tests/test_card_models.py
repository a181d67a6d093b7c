"""Mentions, price forecasts and topics on small made-up cards."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from cardlens.operators.panel import daily_prices
from cardlens.plans import forecasts, mentions
from tests.builders import panel


def test_mentions_by_current_and_old_names(spark):
    at = dt.datetime(2025, 7, 1)
    rows = [(1, "Old Moth", "plain", at, "a", 0), (1, "New Moth", 'Add 1 "Gate" or "Gate"', at, "b", 0), (2, "Gate", None, at, "a", 1),
            (3, 'The "Red" Gate', 'see "Old Moth" and "New Moth"', at, "a", 2), (4, "Lone", 'names "gate" and "Gate ', at, "a", 3),
            (5, "Far", 'like "The "Red" Gate" here', at, "a", 4), (6, "Gate", 'itself a "Gate"', at, "a", 5), (None, "Null", '"Gate"', at, "a", 6)]
    elements = spark.createDataFrame(rows, "id long, name string, desc string, landed_at timestamp_ntz, payload_file string, position int")
    pairs = mentions.mentions_of(elements)
    assert {tuple(r) for r in pairs.collect()} == {(1, 2), (1, 6), (3, 1), (5, 3), (6, 2)}
    got = {r["id"]: (r["name"], r["mentions"], r["mentioned_by"], r["cluster_id"]) for r in mentions.mention_network(elements, pairs).collect()}
    assert got == {1: ("New Moth", 2, 1, 1), 2: ("Gate", 0, 2, 1), 3: ('The "Red" Gate', 1, 1, 1), 4: ("Lone", 0, 0, 4),
                   5: ("Far", 1, 0, 1), 6: ("Gate", 1, 1, 1)}


def test_forecast_learns_from_the_past_only(spark):
    # prices of made-up cards go up or down by a twentieth a pull, each at its own steady pace
    rows = [dict(id=i, day=d, tcgplayer_price=10.0 * (1.05 if i % 2 else 0.95) ** d) for i in range(12) for d in range(60) if (i, d) != (3, 50)]
    daily = daily_prices(panel(spark, rows))
    found = forecasts.examples(daily)
    training, test = forecasts.split_pulls(found, 60)
    last = training.agg(F.max("snapshot_index")).first()[0] + forecasts.HORIZON
    assert last <= test.agg(F.min("snapshot_index")).first()[0]
    assert test.select("snapshot_index").distinct().count() == forecasts.TEST_PULLS
    assert found.where("id = 3 and snapshot_index in (44, 51)").count() == 0          # the pull that the card misses
    got = forecasts.forecasts_of(forecasts.learn(training), test).toPandas()
    error = lambda p: np.abs(np.log(p / got["actual"])).mean()
    assert error(got["prediction"]) < 0.1 * error(got["price"])
    # later prices change no feature of an earlier pull
    early = forecasts.examples(daily.where("time_pulled < '2025-08-10'"))
    assert early.count() > 0 and early.exceptAll(found).count() == 0
    plain = forecasts.forecasts_of(forecasts.learn(training.limit(0)), test)
    assert plain.where("prediction != price").count() == 0
