"""The model-free part of the buy screen: window, trainable rows, scoring row.

The screen looks at a trailing calendar window of each symbol's bars that
ends at an explicit ``as_of`` date. Indicators are recomputed from window
rows only, so their warm-up starts at the first bar inside the window.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.operators.indicators import with_features_and_labels
from barwise.schemas import VALUE_COLUMNS

AS_OF = dt.date(2025, 12, 31)
LOOKBACK_DAYS = 180
SMA_PROXIMITY = 0.01

FEATURE_COLUMNS = ["sma20", "sma50", "returns", "rsi"]
TABLE_COLUMNS = [
    "symbol", "date", "close", "sma20", "sma50", "sma20_uptrend", "returns", "rsi",
]
LABELLED_COLUMNS = [*TABLE_COLUMNS, "future_returns", "label"]


def date_range(bars: DataFrame, as_of: dt.date = AS_OF, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Bars with ``as_of - lookback_days < date <= as_of``.

    The bound is a plain date comparison, so it reaches the Parquet scan
    as a pushed filter when ``bars`` is read from storage.
    """
    start = as_of - dt.timedelta(days=lookback_days)
    return bars.filter((F.col("date") > F.lit(start)) & (F.col("date") <= F.lit(as_of)))


def _all_present(cols: list[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def window_features(
    bars: DataFrame,
    as_of: dt.date = AS_OF,
    lookback_days: int = LOOKBACK_DAYS,
    order: str = "asc",
) -> DataFrame:
    """Window rows with indicators, forward return and label computed in-window."""
    return with_features_and_labels(date_range(bars, as_of, lookback_days), order)


def complete_features() -> Column:
    """All bar values and model-relevant indicators are known."""
    return _all_present([*VALUE_COLUMNS, *FEATURE_COLUMNS])


def drop_incomplete(features: DataFrame) -> DataFrame:
    """Trainable rows: every value, indicator and the forward return known."""
    return features.filter(complete_features() & F.col("future_returns").isNotNull())


def _newest_per_symbol(df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """The row with the latest date of each symbol (planned as a group limit)."""
    w = Window.partitionBy(*within, "symbol").orderBy(F.col("date").desc())
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def scoring_rows(features: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Per symbol, the newest row with complete features; its label is unknown.

    With ``within``, one row for each combination of the symbol and these columns.
    """
    return _newest_per_symbol(features.filter(complete_features()), within)


def last_labelled_rows(trainable: DataFrame) -> DataFrame:
    """Per symbol, the newest trainable row (the original screen's choice)."""
    return _newest_per_symbol(trainable)


def oldest_rows(features: DataFrame) -> DataFrame:
    """Per symbol, the row with the earliest date."""
    w = Window.partitionBy("symbol").orderBy("date")
    return features.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def sma_screen(scoring: DataFrame, proximity: float = SMA_PROXIMITY, keep: Sequence[str] = ()) -> DataFrame:
    """Flag a close just above a rising 20-row average.

    Passes when the average is rising, the close is above it, and the gap is
    at most ``proximity`` of the average. ``keep`` names further columns to return.
    """
    distance = F.abs(F.col("close") - F.col("sma20"))
    passes = (
        (F.col("sma20_uptrend") == 1)
        & (F.col("close") > F.col("sma20"))
        & (F.try_divide(distance, F.col("sma20")) <= proximity)
    )
    return scoring.select(
        *keep,
        "symbol",
        F.col("date").alias("closing_date"),
        "close",
        "sma20",
        "sma20_uptrend",
        distance.alias("distance"),
        F.coalesce(passes, F.lit(False)).alias("passes_screen"),
    )


def symbol_status(
    listed: DataFrame, window_rows: DataFrame, trainable: DataFrame, scoring: DataFrame
) -> DataFrame:
    """One status per listed symbol, first match wins.

    ``no_data``: no bar in the window; ``too_short``: fewer than two
    trainable rows or no scoring row; ``single_class``: all trainable
    labels equal; otherwise ``ok``.
    """
    n_bars = window_rows.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_bars"))
    n_train = trainable.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_trainable"),
        F.count_distinct("label").alias("n_classes"),
    )
    scored = scoring.select("symbol", F.lit(True).alias("has_scoring_row"))
    joined = (
        listed.select("symbol").distinct()
        .join(n_bars, "symbol", "left")
        .join(n_train, "symbol", "left")
        .join(scored, "symbol", "left")
        .fillna({"n_bars": 0, "n_trainable": 0, "n_classes": 0, "has_scoring_row": False})
    )
    status = (
        F.when(F.col("n_bars") == 0, "no_data")
        .when((F.col("n_trainable") < 2) | ~F.col("has_scoring_row"), "too_short")
        .when(F.col("n_classes") < 2, "single_class")
        .otherwise("ok")
    )
    return joined.select(
        "symbol",
        F.col("n_bars").cast("bigint").alias("n_bars"),
        F.col("n_trainable").cast("bigint").alias("n_trainable"),
        status.alias("status"),
    )
