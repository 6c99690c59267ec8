"""Sinks and sources: the bars table, merges, streaming upserts and CSV layouts."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from barwise.operators import ingest, merge
from barwise.schemas import PRICE_FEED
from barwise.session import fresh_dir
from barwise.sources import bars_table
from barwise.streaming import upsert

UTC = dt.timezone.utc


def feed_rows(spark, rows):
    """Made-up feed rows: (fetch_id, fetched day, landed day, symbol, date day, close)."""
    out = []
    for fetch_id, fetched, landed, symbol, day, close in rows:
        out.append(
            (
                fetch_id,
                dt.datetime(2024, 1, fetched, 12, tzinfo=UTC),
                dt.datetime(2024, 1, landed, 13, tzinfo=UTC),
                f"stocks_dfs/202401{fetched:02d}/{symbol}.csv",
                symbol,
                dt.date(2023, 12, day),
                close,
                close,
                close,
                close,
                close,
                100,
            )
        )
    return spark.createDataFrame(out, PRICE_FEED)


FEED = [
    (1, 2, 2, "AAA.QS", 1, 10.0),
    (1, 2, 2, "AAA.QS", 2, 11.0),
    (2, 5, 25, "AAA.QS", 2, 11.5),  # later fetch, lands late
    (3, 3, 3, "AAA.QS", 2, 99.0),  # earlier fetch, lands before the later one
    (4, 4, 4, "B&B-X.QS", 1, float("nan")),
    (4, 4, 4, "B&B-X.QS", 1, float("nan")),  # landed twice
]


def values(df):
    return sorted((r.symbol, r.date, r.close, r.fetch_id) for r in df.collect())


def test_latest_delivery_wins_and_nan_is_null(spark):
    bars = ingest.latest_bars(feed_rows(spark, FEED))
    assert values(bars) == [
        ("AAA.QS", dt.date(2023, 12, 1), 10.0, 1),
        ("AAA.QS", dt.date(2023, 12, 2), 11.5, 2),
        ("B&B-X.QS", dt.date(2023, 12, 1), None, 4),
    ]


def test_merge_equals_rebuild_in_any_landing_order(spark):
    feed = feed_rows(spark, FEED)
    expected = values(ingest.latest_bars(feed))
    for cut in (3, 4, 10, 26):
        root = fresh_dir(spark, "test_merge")
        early = feed.filter(F.dayofmonth("landed_at") < cut)
        late = feed.filter(F.dayofmonth("landed_at") >= cut)
        bars_table.write_bars(spark, root, ingest.latest_bars(early))
        merge.merge_feed_rows(spark, root, late)
        assert values(bars_table.read_bars(spark, root)) == expected
        version = bars_table.current_version(spark, root)
        assert merge.merge_feed_rows(spark, root, late) is False
        assert bars_table.current_version(spark, root) == version


def test_merge_into_empty_table(spark):
    root = fresh_dir(spark, "test_merge_empty")
    feed = feed_rows(spark, FEED)
    assert merge.merge_feed_rows(spark, root, feed)
    assert values(bars_table.read_bars(spark, root)) == values(ingest.latest_bars(feed))


def test_stream_upsert_survives_restart(spark):
    root = fresh_dir(spark, "test_stream")
    landing = f"{root}/landing"
    feed = feed_rows(spark, FEED)
    # Land one file per landing day, in landing order.
    days = sorted({r.d for r in feed.select(F.dayofmonth("landed_at").alias("d")).collect()})
    for d in days[:2]:
        feed.filter(F.dayofmonth("landed_at") == d).coalesce(1).write.parquet(f"{landing}/{d:02d}")
    upsert.run_upsert(spark, landing, f"{root}/table", f"{root}/checkpoint", files_per_trigger=1)
    for d in days[2:]:
        feed.filter(F.dayofmonth("landed_at") == d).coalesce(1).write.parquet(f"{landing}/{d:02d}")
    out = upsert.run_upsert(spark, landing, f"{root}/table", f"{root}/checkpoint", files_per_trigger=1)
    assert values(out) == values(ingest.latest_bars(feed))


def test_failed_rewrite_leaves_previous_version(spark):
    root = fresh_dir(spark, "test_atomic")
    feed = feed_rows(spark, FEED)
    bars_table.write_bars(spark, root, ingest.latest_bars(feed))
    before = values(bars_table.read_bars(spark, root))
    version = bars_table.current_version(spark, root)
    # A rewrite that fails while its tasks run, as a lost job would.
    broken = ingest.latest_bars(feed).withColumn("close", F.raise_error(F.lit("made-up failure")).cast("double"))
    with pytest.raises(Exception):
        bars_table.replace_symbols(spark, root, broken, version)
    assert bars_table.current_version(spark, root) == version
    assert values(bars_table.read_bars(spark, root)) == before


def test_merge_writes_only_changed_symbols(spark):
    root = fresh_dir(spark, "test_merge_files")
    feed = feed_rows(spark, FEED)
    bars_table.write_bars(spark, root, ingest.latest_bars(feed))
    first = bars_table.current_version(spark, root)
    files = set(bars_table.read_bars(spark, root).inputFiles())
    newer = feed_rows(spark, [(9, 20, 20, "AAA.QS", 2, 12.5)])
    assert merge.merge_feed_rows(spark, root, newer)
    second = bars_table.current_version(spark, root)
    other, changed = bars_table.bucket_of("B&B-X.QS"), bars_table.bucket_of("AAA.QS")
    assert second.commits[other] == first.commits[other]
    assert second.commits[changed] != first.commits[changed]
    written = set(spark.read.parquet(f"{root}/bars/commit={second.commits[changed]}").inputFiles())
    assert len(written) == 1 and not written & files
    assert values(bars_table.read_bars(spark, root)) == values(ingest.latest_bars(feed.unionByName(newer)))
    # The version before the merge can still be read.
    assert values(bars_table.read_bars(spark, root, first)) == values(ingest.latest_bars(feed))


def test_reading_some_symbols_filters_partitions(spark, capsys):
    root = fresh_dir(spark, "test_pruning")
    version = bars_table.write_bars(spark, root, ingest.latest_bars(feed_rows(spark, FEED)))
    some = bars_table.read_bars(spark, root, symbols=["B&B-X.QS", "NONE.QS"])
    assert {r.symbol for r in some.collect()} == {"B&B-X.QS"}
    some.explain("formatted")
    filters = [line for line in capsys.readouterr().out.splitlines() if "PartitionFilters" in line]
    held = bars_table.bucket_of("B&B-X.QS")
    folder = f"{version.commits[held]}/{held}"
    assert filters and all(folder in line for line in filters)


def test_second_commit_of_a_version_is_refused(spark):
    root = fresh_dir(spark, "test_two_writers")
    bars = ingest.latest_bars(feed_rows(spark, FEED))
    base = bars_table.write_bars(spark, root, bars)
    one = bars.filter("symbol = 'AAA.QS'")
    winner = bars_table.replace_symbols(spark, root, one, base)
    with pytest.raises(bars_table.ConcurrentCommit):
        bars_table.replace_symbols(spark, root, one.withColumn("close", F.lit(0.0)), base)
    assert bars_table.current_version(spark, root) == winner
    assert values(bars_table.read_bars(spark, root)) == values(bars)


def test_many_symbols_share_few_folders(spark):
    root = fresh_dir(spark, "test_many_symbols")
    feed = feed_rows(spark, [(i, 2, 2, f"S{i}.QS", 1, float(i)) for i in range(300)])
    version = bars_table.write_bars(spark, root, ingest.latest_bars(feed))
    assert len(bars_table.read_bars(spark, root).inputFiles()) == len(version.commits) <= bars_table.BUCKETS
    # Symbols of a bucket that is written again keep their rows.
    changed = bars_table.read_bars(spark, root, symbols=["S7.QS"]).withColumn("close", F.lit(0.5))
    bars_table.replace_symbols(spark, root, changed, version)
    closes = {r.symbol: r.close for r in bars_table.read_bars(spark, root).collect()}
    assert closes == {f"S{i}.QS": float(i) for i in range(300)} | {"S7.QS": 0.5}


def test_merge_of_one_symbol_writes_one_folder(spark):
    root = fresh_dir(spark, "test_merge_folder")
    feed = feed_rows(spark, [(i, 2, 2, f"S{i}.QS", 1, float(i)) for i in range(100)])
    first = bars_table.write_bars(spark, root, ingest.latest_bars(feed))
    newer = feed_rows(spark, [(900, 3, 3, "S7.QS", 1, 0.5)])
    assert merge.merge_feed_rows(spark, root, newer)
    second = bars_table.current_version(spark, root)
    assert {b for b in first.commits if first.commits[b] != second.commits[b]} == {bars_table.bucket_of("S7.QS")}
    assert values(bars_table.read_bars(spark, root)) == values(ingest.latest_bars(feed.unionByName(newer)))


def test_quality_report_shuffles_feed_rows_once(spark, capsys):
    report = ingest.feed_quality(feed_rows(spark, FEED))
    report.explain()
    exchanges = [line for line in capsys.readouterr().out.splitlines() if "Exchange hashpartitioning" in line]
    assert sum("date" in line for line in exchanges) == 1
    found = {r.symbol: (r.raw_rows, r.duplicate_rows, r.deliveries, r.revised_dates) for r in report.collect()}
    assert found == {"AAA.QS": (4, 0, 3, 1), "B&B-X.QS": (2, 1, 1, 0)}
