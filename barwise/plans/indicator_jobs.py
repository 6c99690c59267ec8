"""Jobs over the whole bars table: indicators, labels and resampled bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import indicators as ind
from barwise.operators import labels, resample, screen
from barwise.plans import common


def _close(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.bar_values(spark, data_dir).select("symbol", "date", "close")


def moving_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """20- and 50-bar simple moving averages of the close."""
    w = ind.bar_window()
    c = F.col("close")
    return _close(spark, data_dir).select(
        "symbol", "date", "close", ind.sma(c, 20, w).alias("sma20"), ind.sma(c, 50, w).alias("sma50")
    )


def close_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close minus the previous bar's close."""
    w = ind.bar_window()
    return _close(spark, data_dir).select("symbol", "date", ind.price_delta(F.col("close"), w).alias("delta"))


def gain_loss_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-bar simple means of gains and losses of the close."""
    gain, loss = ind.gains_losses(F.col("close"), ind.bar_window())
    return _close(spark, data_dir).select("symbol", "date", gain.alias("avg_gain"), loss.alias("avg_loss"))


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """14-bar RSI from simple means."""
    return _close(spark, data_dir).select("symbol", "date", ind.rsi(F.col("close"), ind.bar_window()).alias("rsi"))


def average_uptrend(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 when the 20-bar average rose strictly from the previous bar."""
    flag = ind.sma_uptrend(F.col("close"), ind.bar_window(), 20)
    return _close(spark, data_dir).select("symbol", "date", flag.alias("sma20_uptrend"))


def close_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-bar simple return of the close."""
    r = ind.simple_return(F.col("close"), ind.bar_window())
    return _close(spark, data_dir).select("symbol", "date", r.alias("returns"))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bar with its averages, uptrend flag, return and RSI."""
    return ind.with_features(_close(spark, data_dir)).select(*screen.TABLE_COLUMNS)


def reverse_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Features and labels with each symbol's rows ordered newest first."""
    return ind.with_features_and_labels(_close(spark, data_dir), order="desc").select(
        *screen.LABELLED_COLUMNS
    )


def five_bar_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return of the close over the next five bars."""
    fwd = ind.forward_return(F.col("close"), ind.bar_window(), 5)
    return _close(spark, data_dir).select("symbol", "date", fwd.alias("future_returns"))


def up_move_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 when the close rises more than 2% over the next five bars."""
    return ind.with_labels(_close(spark, data_dir)).select(
        "symbol", "date", "future_returns", "label", "trainable"
    )


def _horizons(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = common.bar_values(spark, data_dir).select("symbol", "date", "adjclose")
    return labels.horizon_returns(bars)


def multi_horizon_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns of the adjusted close over the next one to seven bars."""
    return _horizons(spark, data_dir).select("symbol", "date", *labels.HORIZON_COLUMNS)


def three_class_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """buy / sell / hold by the first of seven horizons to move beyond 2%."""
    return labels.buy_sell_hold(_horizons(spark, data_dir)).select("symbol", "date", "label", "trainable")


def next_bar_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """buy / sell / hold from the next-bar return only."""
    return _horizons(spark, data_dir).select(
        "symbol", "date", labels.first_horizon_label().alias("label")
    )


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars per symbol and three-class label, trainable or not."""
    labelled = labels.buy_sell_hold(_horizons(spark, data_dir))
    return labelled.groupBy("symbol", "label").agg(F.count(F.lit(1)).cast("bigint").alias("n"))


def ten_day_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """10-day OHLC of the adjusted close with summed volume, gaps included."""
    return resample.resample_ohlc(common.bar_values(spark, data_dir))


def first_ten_day_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five 10-day buckets of each symbol."""
    return resample.first_buckets(ten_day_bars(spark, data_dir))


def candlestick_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data of each symbol's 10-day candlestick and volume chart."""
    return resample.candlesticks(ten_day_bars(spark, data_dir))


def recent_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars inside the screen's trailing 180-day window ending 2025-12-31."""
    return screen.date_range(common.bar_values(spark, data_dir))
