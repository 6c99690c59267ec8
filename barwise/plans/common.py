"""Inputs shared by the jobs: the bars table, the universe and the panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.operators import ingest, universe
from barwise.sources import tables


def bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bars table rebuilt from the landed feed (latest delivery per bar)."""
    return ingest.latest_bars(tables.read_price_feed(spark, data_dir))


def bar_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars with symbol, date and the six value columns."""
    return bars(spark, data_dir).select(
        "symbol", "date", "open", "high", "low", "close", "adjclose", "volume"
    )


def universe_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every index's current list: (index_name, position, symbol)."""
    return universe.universe(
        tables.read_index_payloads(spark, data_dir), tables.read_exchanges(spark, data_dir)
    )


def listed_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars of symbols listed by some index."""
    return universe.listed_bars(bar_values(spark, data_dir), universe_rows(spark, data_dir))


def listed_bars_checkpointed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed bars written once to the checkpoint folder.

    Panel jobs read these rows several times (panel bounds, grid, returns);
    a reliable checkpoint computes them once, cuts the lineage back to the
    feed, and survives the loss of the executors that computed them.
    """
    return listed_bars(spark, data_dir).checkpoint()
