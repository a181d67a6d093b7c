"""Streaming ingest of landed CSV price files, across a restart."""

from __future__ import annotations

from cardlens.sources import schemas
from cardlens.streaming import ingest
from tests.builders import panel


def _csv(rows):
    header = ",".join(schemas.PRICE_PANEL_COLUMNS)
    return header + "\n" + "\n".join(rows) + "\n"


def test_csv_files_stream_once_across_a_restart(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    # made-up daily price files for the test; the source_file column is left empty on purpose
    (landing / "daily_prices_2025-07-01.csv").write_text(_csv([
        '1,A,"two\nlines",S,S-1,Common,NA,0.5,NA,2025-07-01T20:00:00.000000,2025-07-01,,2025-07-01T20:05:00.000000']))
    (landing / "daily_prices_backup.csv").write_text(_csv([
        '2,B,x,S,S-2,Rare,1.0,2.0,3.0,2025-07-01T20:00:00.000000,2025-07-01,,2025-07-02T09:00:00.000000']))
    base = str(tmp_path)
    sink, report, ckpt = f"{base}/sink", f"{base}/undated", f"{base}/ckpt"
    ingest.start_ingest(spark, str(landing), sink, report, ckpt, file_format="csv").awaitTermination()
    (landing / "daily_prices_2025_06_30.csv").write_text(_csv([
        '3,C,y,S,S-3,Rare,NA,NA,1.0,2025-06-30T20:00:00.000000,2025-06-30,,2025-07-03T08:00:00.000000']))
    ingest.start_ingest(spark, str(landing), sink, report, ckpt, file_format="csv").awaitTermination()
    rows = {r["id"]: r for r in ingest.read_ingested(spark, sink).collect()}
    assert sorted(rows) == [1, 3]
    assert rows[1]["desc"] == "two\nlines" and rows[1]["set_price"] is None
    assert rows[3]["source_file"] == "daily_prices_2025_06_30.csv" and str(rows[3]["file_date"]) == "2025-06-30"
    assert [r[0] for r in ingest.read_undated(spark, report).collect()] == ["daily_prices_backup.csv"]


def test_alerts_follow_the_newest_batch_even_when_it_is_empty(spark, tmp_path):
    import datetime as dt

    from cardlens.streaming import alerts

    def day_file(d, prices):
        t = dt.datetime(2025, 7, 1, 20) + dt.timedelta(days=d)
        rows = [f"{i},C{i},x,S,S-{i},Rare,1.0,{p},10.0,{t.isoformat()}.000000,{t.date().isoformat()},"
                f"daily_prices_{t.date().isoformat()}.csv,{t.isoformat()}.000000" for i, p in prices]
        return _csv(rows)

    landing = tmp_path / "landing"
    landing.mkdir()
    # made-up price files: card 1 triples over four pulls with steady returns, a "moving" alert only
    for d, p in enumerate([1.0, 1.5, 2.5, 4.0]):
        (landing / f"f{d}.csv").write_text(day_file(d, [(1, p)]))
    base = str(tmp_path)
    args = (spark, str(landing), f"{base}/store", f"{base}/alerts", f"{base}/ckpt")
    alerts.start_watch_alerts(*args, max_files_per_trigger=4, file_format="csv").awaitTermination()
    assert [(r["alert"], r["id"]) for r in alerts.latest_alerts(spark, f"{base}/alerts").collect()] == [("moving", 1)]
    # three flat pulls follow: the window no longer shows a move, so the lists become empty
    for d in range(4, 7):
        (landing / f"f{d}.csv").write_text(day_file(d, [(1, 4.0)]))
    alerts.start_watch_alerts(*args, max_files_per_trigger=4, file_format="csv").awaitTermination()
    assert alerts.latest_alerts(spark, f"{base}/alerts").count() == 0


def test_file_dates_are_read_once_per_file(spark, monkeypatch):
    written = []
    monkeypatch.setattr(ingest, "write_partitioned", lambda df, path, cols: written.append(df))
    ingest.ingest_batch("sink", "report")(panel(spark, [dict(id=i, day=i % 2) for i in range(6)]), 0)
    rows, undated = written
    assert "regexp_extract_all" not in rows._jdf.queryExecution().optimizedPlan().toString()
    assert {(r["source_file"][13:23], str(r["file_date"])) for r in rows.collect()} == {(d, d) for d in ("2025-07-01", "2025-07-02")}
    assert rows.count() == 6 and undated.count() == 0


def test_alert_store_is_written_without_sorting(spark, tmp_path):
    from cardlens.streaming import alerts

    stream = spark.newSession()
    alerts.alerts_batch(*(str(tmp_path / x) for x in ("rows", "calendar", "alerts")))(
        panel(stream, [dict(id=i, day=i % 3) for i in range(6)]), 0)
    assert int(stream.conf.get("spark.sql.maxConcurrentOutputFileWriters")) == alerts.OPEN_FILES
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) == 0
    assert alerts.read_store(spark, str(tmp_path / "rows")).count() == 6
