"""Studies over the whole price history: risk, settings of the screen, industries, and similar charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import adjustment, patterns, risk, sectors, tuning
from barwise.plans import common
from barwise.sources import tables


def _adjusted(spark: SparkSession, data_dir: str) -> DataFrame:
    return adjustment.adjusted_history(tables.read_price_feed(spark, data_dir))


def risk_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volatility, beta and deepest fall of every symbol, from adjusted closes with four decimals."""
    price = F.round("adjusted_close", 4).alias("price")
    return risk.risk_report(_adjusted(spark, data_dir).select("symbol", "date", price))


def screen_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """What many settings of the price screen would have returned in each year."""
    return tuning.screen_tuning(common.bar_values(spark, data_dir))


def similar_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Past charts of the whole market that resemble each symbol's newest 20 bars."""
    return patterns.similar_patterns(common.bar_values(spark, data_dir).select("symbol", "date", "close"))


def sector_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly returns of each index's industries, companies dropped later included."""
    payloads, exchanges = tables.read_index_payloads(spark, data_dir), tables.read_exchanges(spark, data_dir)
    members = sectors.monthly_members(payloads, exchanges, sectors.FIRST_MONTH, sectors.LAST_MONTH)
    prices = _adjusted(spark, data_dir).select("symbol", "date", F.col("adjusted_close").alias("price"))
    return sectors.sector_performance(members, sectors.monthly_returns(prices))
