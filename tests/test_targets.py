"""Jobs that continue the table kept in a target folder: a second run changes nothing."""

from __future__ import annotations

import glob
import os

import pytest

from cardlens.__main__ import main
from cardlens.plans import annotation, catalog, snapshots


def _rows(df) -> list[str]:
    return sorted(map(str, df.collect()))


def test_price_history_goes_on_after_its_latest_date(spark, sf0001, tmp_path):
    target = str(tmp_path / "prices")
    first = snapshots.snapshot_history_append(spark, sf0001, target=target).count()
    undated = spark.read.parquet(f"{target}/undated_files").count()
    assert first > 0 and snapshots.snapshot_history_append(spark, sf0001, target=target).count() == 0
    assert spark.read.parquet(f"{target}/history").count() == first
    assert spark.read.parquet(f"{target}/undated_files").count() == undated
    assert glob.glob(f"{target}/history/date_pulled=*")


def test_label_log_has_no_duplicates_and_keeps_its_files(spark, sf0001, tmp_path):
    target = str(tmp_path / "labels")
    first = _rows(annotation.label_responses_to_log(spark, sf0001, target))
    files = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{target}/log/version=1/*.parquet")}
    assert first and _rows(annotation.label_responses_to_log(spark, sf0001, target)) == first
    one = annotation.read_log(spark, f"{target}/log").limit(1)
    annotation.upsert_log(spark, f"{target}/log", spark.createDataFrame(one.collect(), one.schema))
    assert _rows(annotation.read_log(spark, f"{target}/log")) == first
    assert files == {f: os.stat(f).st_mtime_ns for f in files}


@pytest.mark.parametrize("job", [catalog.set_level_snapshot, catalog.daily_catalog_snapshot])
def test_snapshot_rerun_replaces_its_pulls(spark, sf0001, tmp_path, job):
    target = str(tmp_path / "snapshots")
    first = _rows(job(spark, sf0001, target))
    assert first and _rows(job(spark, sf0001, target)) == first


def test_command_line_refuses_a_target_for_other_jobs(spark, sf0001, tmp_path):
    assert main(["run", "set_level_snapshot", sf0001, "--target", str(tmp_path / "t"), "--show", "1"]) == 0
    with pytest.raises(SystemExit):
        main(["run", "watch_list", sf0001, "--target", str(tmp_path / "t")])
