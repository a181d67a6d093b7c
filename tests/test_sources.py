"""Landed-file sources and sinks: CSV round trip, newest file, history append, catalog payloads."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from cardlens.plans import snapshots as snapshot_jobs
from cardlens.sources import snapshots
from tests.builders import panel


def test_partition_rewrite_replaces_only_its_pull(spark, tmp_path):
    path = str(tmp_path / "snap")
    a = spark.createDataFrame([(1, dt.datetime(2025, 1, 1, 8)), (2, dt.datetime(2025, 1, 2, 8))],
                              "card_id BIGINT, time_pulled TIMESTAMP_NTZ")
    snapshots.write_snapshot(a, path)
    b = spark.createDataFrame([(3, dt.datetime(2025, 1, 2, 8))], "card_id BIGINT, time_pulled TIMESTAMP_NTZ")
    snapshots.write_snapshot(b, path)
    got = sorted(r["card_id"] for r in snapshots.read_snapshot(spark, path, ["card_id"]).collect())
    assert got == [1, 3]


def test_recent_pull_dates(spark):
    df = panel(spark, [dict(id=i, day=d) for d in range(12) for i in range(2)])
    got = snapshot_jobs.recent_pull_dates(df, 3).collect()
    assert [r["rows"] for r in got] == [2, 2, 2] and got[0]["date_pulled"] > got[2]["date_pulled"]
