"""Daily figures of the impression stream: each day once, the same in one batch or in many, also after a stop."""

from __future__ import annotations

import datetime as dt

from offerflow.plans import stream_jobs
from offerflow.plans.pipeline import Pipeline
from offerflow.plans.reference_sql import STREAM_DAILY_CLOSE_SQL
from offerflow.sources.tables import read_table
from offerflow.streaming import daily
from offerflow.streaming.ingest import start_ingest
from offerflow.streaming.runner import write_heartbeat

from compare import assert_same_rows, duckdb_frame
from test_streaming import drop_last_commit, land, land_in_parts


def test_whole_log_at_once(spark, odd):
    assert_same_rows(stream_jobs.stream_daily_close(spark, odd), duckdb_frame(odd, STREAM_DAILY_CLOSE_SQL))


def test_deliveries_with_a_stop_between(spark, sf0001, tmp_path):
    offers = Pipeline(spark, sf0001).offers
    landing, ingested, beats, out, marks = (str(tmp_path / n) for n in ("landing", "ingested", "beats", "out", "marks"))
    parts = land_in_parts(read_table(spark, sf0001, "impressions"), "received_at", 4, str(tmp_path / "staging"), landing)

    def run():
        start_ingest(spark, landing, offers, ingested, f"{marks}/ingest")
        daily.start_daily_close(spark, ingested, beats, offers, out, f"{marks}/daily")

    published = []
    for k, files in enumerate(parts):
        land(files, landing, f"part{k}")
        run()
        if k == 2:  # as if stopped after writing the batch, before noting it as done
            drop_last_commit(f"{marks}/daily/closed")
            run()
        published.append({(r.day, r.offer_id): r for r in spark.read.schema(daily.CLOSED).parquet(f"{out}/closed").collect()})
    assert 0 < len(published[1]) < len(published[2]) < len(published[3])
    assert all(later[key] == row for first, later in zip(published, published[1:]) for key, row in first.items())
    write_heartbeat(spark, beats, dt.datetime(2025, 1, 1))
    run()
    assert_same_rows(daily.daily_report(spark, out, offers), duckdb_frame(sf0001, STREAM_DAILY_CLOSE_SQL))
