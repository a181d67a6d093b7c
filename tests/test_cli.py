"""The command-line runner and the job registry."""

from __future__ import annotations

from cardlens.__main__ import main


def test_list_and_run(spark, sf0001, tmp_path, capsys):
    assert main(["list"]) == 0
    assert "watch_list" in capsys.readouterr().out
    out = str(tmp_path / "audit")
    assert main(["run", "snapshot_audit", sf0001, "--out", out, "--format", "csv"]) == 0
    assert spark.read.option("header", True).csv(out).count() > 0
