"""Jobs that land the feed: the bars table, its merges, checks and CSV copies.

Each job takes the folder holding the landed tables and writes its outputs
below the shared folder the session names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import adjustment, ingest, merge, sessions
from barwise.plans import common
from barwise.session import fresh_dir
from barwise.sources import bars_table, csv_layouts, tables
from barwise.streaming import alerts, history, replay, upsert

MERGE_CUTOFF = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def build_bars_table(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the bars table from the whole feed and return the stored rows."""
    root = root or fresh_dir(spark, "bars")
    bars_table.write_bars(spark, root, common.bars(spark, data_dir))
    return bars_table.read_bars(spark, root)


def merge_landed_batch(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = MERGE_CUTOFF, root: str | None = None
) -> DataFrame:
    """Build the table from rows landed before ``cutoff``, then upsert the rest.

    The result equals a full rebuild: the batch replaces a stored bar only
    when it comes from a later delivery, whatever order rows landed in.
    """
    root = root or fresh_dir(spark, "bars_merge")
    feed = tables.read_price_feed(spark, data_dir)
    instant = F.lit(cutoff)
    bars_table.write_bars(spark, root, ingest.latest_bars(feed.filter(F.col("landed_at") < instant)))
    merge.merge_feed_rows(spark, root, feed.filter(F.col("landed_at") >= instant))
    return bars_table.read_bars(spark, root)


def stream_upsert_bars(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Keep the bars table current from the feed, replayed as a stream in landing order."""
    root = root or fresh_dir(spark, "bars_stream")
    replay.land_feed(tables.read_price_feed(spark, data_dir), f"{root}/landing")
    return upsert.run_upsert(spark, f"{root}/landing", f"{root}/table", f"{root}/checkpoint", files_per_trigger=24)


def bars_history(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every version of every bar, kept from the feed, replayed as a stream in landing order."""
    root = root or fresh_dir(spark, "bars_history")
    replay.land_feed(tables.read_price_feed(spark, data_dir), f"{root}/landing")
    return history.run_history(spark, f"{root}/landing", f"{root}/table")


def screen_alerts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every delivery screened as it lands, from the feed replayed as a stream in landing order."""
    root = root or fresh_dir(spark, "screen_alerts")
    replay.land_feed(tables.read_price_feed(spark, data_dir), f"{root}/landing")
    return alerts.run_alerts(spark, f"{root}/landing", f"{root}/table")


def delivery_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per delivery: file, symbol, fetch day and ticker status."""
    return ingest.deliveries(tables.read_price_feed(spark, data_dir))


def feed_quality_report(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Per-symbol validation report of the feed, written next to the bars table."""
    root = out or fresh_dir(spark, "bars")
    feed = tables.read_price_feed(spark, data_dir)
    bars_table.write_bars(spark, root, ingest.latest_bars(feed))
    report = ingest.feed_quality(feed)
    path = f"{root}/_feed_quality"
    report.write.mode("overwrite").parquet(path)
    return spark.read.schema(report.schema).parquet(path)


def csv_layout_round_trip(spark: SparkSession, data_dir: str, layout: str, root: str | None = None) -> DataFrame:
    """Store bars as per-symbol CSV in ``layout`` and read them back."""
    root = root or fresh_dir(spark, f"bars_csv_{layout.lower()}")
    csv_layouts.write_layout(common.bar_values(spark, data_dir), root, layout)
    reader = csv_layouts.read_layout_a if layout == "A" else csv_layouts.read_layout_b
    return reader(spark, root)


def csv_layout_a(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars through layout A (newest first, ``date`` header) and back."""
    return csv_layout_round_trip(spark, data_dir, "A")


def csv_layout_b(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars through layout B (oldest first, blank date header) and back."""
    return csv_layout_round_trip(spark, data_dir, "B")


def session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: exchange sessions without a bar, the longest such run, off-session bars."""
    return sessions.session_coverage(common.bar_values(spark, data_dir), tables.read_exchanges(spark, data_dir))


def adjusted_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjusted closes of all bars on the basis of each symbol's newest delivery."""
    return adjustment.adjusted_history(tables.read_price_feed(spark, data_dir))


BARS_AS_OF = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def bars_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = BARS_AS_OF) -> DataFrame:
    """The bars table as the provider showed it at ``as_of``.

    Only deliveries fetched at or before ``as_of`` compete, so a backtest
    sees the prices (and adjustments) that were known then. The bound is a
    plain comparison on ``fetched_at`` and reaches the feed scan as a pushed
    filter.
    """
    feed = tables.read_price_feed(spark, data_dir).filter(F.col("fetched_at") <= F.lit(as_of))
    return ingest.latest_bars(feed)
