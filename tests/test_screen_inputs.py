"""Inputs that a screen must judge right: odd payload bodies, late files, any target, report rows."""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from barwise.operators import universe
from barwise.plans import common, ensemble_jobs, ingest_jobs, screen_jobs
from barwise.session import fresh_dir
from barwise.sources import tables
from barwise.streaming import upsert


def test_only_whole_json_bodies_are_parsed(spark):
    # Made-up bodies: one good, one with text after it, one in single quotes, one cut off.
    good = '{"data": [{"symbol": "AA", "meta": {"companyName": "A"}}]}'
    bodies = [good, good + "<html>", good.replace('"', "'"), good[:-3], None]
    rows = spark.createDataFrame(list(enumerate(bodies)), "payload_id long, body string")
    parsed = universe.parsed_payloads(rows).filter("data is not null").collect()
    assert [r.payload_id for r in parsed] == [0]


def test_files_with_old_times_still_count(spark, small_dir, tmp_path):
    feed = tables.read_price_feed(spark, small_dir)
    landing = tmp_path / "landing"
    root = fresh_dir(spark, "test_old_files")
    newer = F.col("landed_at") >= F.lit("2024-01-01").cast("timestamp")
    for name, part in (("new", feed.filter(newer)), ("old", feed.filter(~newer))):
        part.coalesce(1).write.parquet(str(landing / name))
        if name == "old":
            for file in (landing / name).glob("*.parquet"):
                os.utime(file, (time.time() - 40 * 86400,) * 2)
        merged = upsert.run_upsert(spark, str(landing), f"{root}/table", f"{root}/checkpoint", 1)
    rebuilt = ingest_jobs.build_bars_table(spark, small_dir)
    assert merged.exceptAll(rebuilt).count() == 0 and rebuilt.exceptAll(merged).count() == 0


def test_ensemble_votes_for_a_later_symbol(spark, small_dir):
    listed = common.listed_bars(spark, small_dir)
    ranked = universe.target_order(common.universe_rows(spark, small_dir), listed.select("symbol").distinct())
    last = ranked.select("symbol").collect()[-1].symbol
    size = ensemble_jobs.training_sets(spark, small_dir, target=last).count()
    votes = ensemble_jobs.ensemble_vote_for(spark, small_dir, last).collect()
    assert len(votes) == -(-size // 4) and {r.target for r in votes} <= {last}


def test_report_rows_of_accepted_symbols(spark):
    # Made-up scores: one accepted symbol, one that fails the screen, one predicted to fall.
    day = dt.date(2025, 12, 30)
    rows = [
        ("AA", 0.625, 1, 0.75, True, 101.0, 100.0, 1.0, day),
        ("BB", 0.9, 1, 0.9, False, 101.0, 100.0, 1.0, day),
        ("CC", 0.9, 0, 0.1, True, 101.0, 100.0, 1.0, day),
    ]
    fields = (
        "symbol string, accuracy double, prediction int, confidence double, passes_screen boolean, "
        "close double, sma20 double, distance double, closing_date date"
    )
    report = screen_jobs.signal_report(spark.createDataFrame(rows, fields)).collect()
    assert [tuple(r) for r in report] == [("AA", 0.62, "Buy", 0.75, 101.0, 100.0, True, 1.0, "2025-12-30")]
