"""Bar versions kept by a stream: landing order, late deliveries and restarts change nothing."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from barwise.operators.ingest import normalize_feed
from barwise.schemas import PRICE_FEED
from barwise.sources import tables
from barwise.streaming import alerts, batches, history, replay

UTC = dt.timezone.utc


def day(n):
    return dt.datetime(2024, 1, 1, 8, tzinfo=UTC) + dt.timedelta(days=n)


def made_feed(seed=1):
    """Made-up deliveries of two symbols over a quarter's end, with corrections that come and go."""
    rng = random.Random(seed)
    rows = []
    for fetch in range(40):
        symbol, fetched = rng.choice("AB"), day(100 + rng.randint(0, 30))
        for offset in rng.sample(range(85, 95), 4):
            close = rng.choice([1.0, 1.0, 2.0, None, float("nan")])
            row = (fetch, fetched, fetched + dt.timedelta(days=rng.choice([0, 0, 40])), f"x/20240101/{symbol}.csv",
                   None, day(offset).date(), 1.0, 1.0, 1.0, close, 1.0, rng.choice([5, 5, None]))
            rows += [row] * rng.choice([1, 1, 2])
    return rows


def expected_versions(rows):
    """Versions of each bar by going through its deliveries one by one."""
    shown = {}
    for row in sorted(set(rows), key=lambda r: (r[1], r[0])):
        values = tuple(None if v is None or v != v else v for v in row[6:])
        shown.setdefault((row[3][-5], row[5]), {})[row[1]] = values
    found = set()
    for (symbol, date), by_time in shown.items():
        versions = []
        for fetched, values in sorted(by_time.items()):
            if not versions or versions[-1][1] != values:
                versions.append((fetched, values))
        ends = [fetched for fetched, _ in versions[1:]] + [None]
        for i, ((start, values), end) in enumerate(zip(versions, ends), 1):
            found.add((symbol, date, i, start.replace(tzinfo=None), end and end.replace(tzinfo=None), *values))
    return found


def test_versions_do_not_depend_on_landings_or_restarts(spark, tmp_path):
    rows = made_feed()
    expected = expected_versions(rows)
    assert max(version for _, _, version, *_ in expected) > 3
    random.Random(2).shuffle(rows)
    for name, parts in (("once", [rows]), ("late first", [rows[70:], rows[:70]])):
        for i, part in enumerate(parts):
            feed = spark.createDataFrame(part, PRICE_FEED)
            replay.land_feed(feed, f"{tmp_path}/{name}/landing/{i}")
            found = history.run_history(spark, f"{tmp_path}/{name}/landing", f"{tmp_path}/{name}/table", 2)
        assert {tuple(r) for r in found.collect()} == expected
    # A batch that is repeated after a crash writes the same rows again.
    history.merge_deliveries(feed, 900, f"{tmp_path}/{name}/table")
    history.merge_deliveries(feed, 900, f"{tmp_path}/{name}/table")
    again = history.read_history(spark, f"{tmp_path}/{name}/table").collect()
    assert len(again) == len(expected) and {tuple(r) for r in again} == expected


def test_versions_are_made_in_one_shuffle(spark, capsys):
    rows = normalize_feed(spark.createDataFrame(made_feed(), PRICE_FEED))
    versions = history.bar_versions(batches.placed(rows, F.year("date").cast("string")), ["part", "share"])
    versions.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1
    assert len(versions.collect()) == len(expected_versions(made_feed()))


def test_deliveries_are_screened_in_one_shuffle(spark, capsys):
    alerts.screen_deliveries(normalize_feed(spark.createDataFrame(made_feed(), PRICE_FEED))).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 1


def test_landed_files_are_dated_by_month(spark, tmp_path):
    replay.land_feed(spark.createDataFrame(made_feed(), PRICE_FEED), f"{tmp_path}/landing", 2)
    files = list(tmp_path.glob("landing/month=*/*.parquet"))
    months = [file.parent.name for file in sorted(files, key=lambda f: f.stat().st_mtime)]
    assert months == sorted(months) and len(set(months)) > 1


def test_alerts_do_not_depend_on_landings(spark, small_dir, tmp_path):
    """One symbol's real deliveries, landed at once or with the newest half first."""
    feed = tables.read_price_feed(spark, small_dir)
    symbol = feed.groupBy("source_file").count().orderBy(F.desc("count"), "source_file").first()["source_file"][-10:]
    feed = feed.filter(F.col("source_file").endswith(symbol)).checkpoint()
    middle = feed.agg(F.percentile_approx("fetched_at", 0.5)).first()[0]
    found = []
    for name, parts in (("once", [feed]), ("newest first", [feed.filter(F.col("fetched_at") > middle), feed.filter(F.col("fetched_at") <= middle)])):
        for i, part in enumerate(parts):
            replay.land_feed(part, f"{tmp_path}/{name}/landing/{i}")
            rows = alerts.run_alerts(spark, f"{tmp_path}/{name}/landing", f"{tmp_path}/{name}/table")
        found.append(sorted(tuple(r) for r in rows.collect()))
    assert found[0] == found[1] and len(found[0]) > 3
    kept = spark.read.parquet(f"{tmp_path}/once/table/alerts").count()
    assert kept == sum(row[-1] for row in found[0])
