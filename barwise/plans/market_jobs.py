"""One classifier for the whole market, trained on all symbols' history."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.models.forest import binned_tree
from barwise.operators import indicators, screen
from barwise.operators.grouping import spread_by
from barwise.operators.per_symbol import N_TREES
from barwise.operators.splits import SEED
from barwise.plans import common

SPLIT_DATE = dt.date(2025, 6, 30)
TREE_DEPTH = 8

#: Features that a node chooses its split from.
NODE_FEATURES = 2

#: Trees that are grown in one task.
TASK_TREES = 5

#: Levels that returns and rsi are told apart in.
LEVELS = 256

#: Half of the levels of returns lie between minus and plus this return; they get wider outside.
USUAL_RETURN = 0.02

_CELL = ["trend", "return_level", "rsi_level"]


def market_rows(bars: DataFrame, split_date: dt.date = SPLIT_DATE) -> DataFrame:
    """Complete rows of every symbol's full history with ``is_test``.

    Rows after ``split_date`` are for testing. Rows whose label is decided by
    then are for training; the few between would let test prices into the
    training labels and are left out.
    """
    decided = F.lead("date", indicators.HORIZON).over(indicators.bar_window())
    rows = screen.drop_incomplete(indicators.with_features_and_labels(bars).withColumn("decided", decided))
    return rows.withColumn("is_test", F.col("date") > F.lit(split_date)).filter(
        F.col("is_test") | (F.col("decided") <= F.lit(split_date))
    )


def _level(share: Column) -> Column:
    """The level of a value from 0 to 1; values that are not numbers have level 0."""
    return F.least(F.floor(F.nanvl(share, F.lit(0.0)) * LEVELS), F.lit(LEVELS - 1)).cast("int")


def _with_cells(rows: DataFrame) -> DataFrame:
    """Add the cell of the feature grid that each row lies in."""
    size = 1 - USUAL_RETURN / (F.abs("returns") + USUAL_RETURN)
    return rows.withColumns({
        "trend": F.col("sma20_uptrend").cast("int"),
        "return_level": _level((1 + F.signum("returns") * size) / 2),
        "rsi_level": _level(F.col("rsi") / 100),
    })


def _grow(seed: int):
    """A task that grows some of the trees and adds up what they give to each cell."""

    def run(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(_CELL, ignore_index=True)
        bins, counts = cells[_CELL].to_numpy(), cells[["down", "up"]].to_numpy()
        first = int(cells["part"].iloc[0]) * TASK_TREES
        trees = range(first, min(first + TASK_TREES, N_TREES))
        shares = [binned_tree(bins, counts, TREE_DEPTH, NODE_FEATURES, np.random.default_rng([seed, t])) for t in trees]
        return cells[[*_CELL, "part"]].assign(prob=sum(s[:, 1] for s in shares))

    return run


def forest_scores(rows: DataFrame, seed: int = SEED) -> DataFrame:
    """(symbol, date, label, prob_up, prediction) of the test rows, by one forest for all symbols.

    All training rows are counted by the cell of a fine grid of the features
    that they lie in, and by label. Trees are grown side by side on these counts,
    whose number does not grow with the rows. Training rows of one label give
    its probability (0 or 1) to all test rows; without training rows the
    predictions are NULL.
    """
    rows = _with_cells(rows).select("symbol", "date", F.col("label").cast("int").alias("label"), "is_test", *_CELL).checkpoint()
    cells = rows.groupBy(*_CELL).agg(
        F.count_if(~F.col("is_test") & (F.col("label") == 0)).alias("down"),
        F.count_if(~F.col("is_test") & (F.col("label") == 1)).alias("up"),
    )
    parts = cells.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit((N_TREES - 1) // TASK_TREES))))
    schema = ", ".join(f"{name} int" for name in [*_CELL, "part"]) + ", prob double"
    grown = spread_by(parts, "part").groupBy("part").applyInPandas(_grow(seed), schema)
    # Added up in order, so that reruns agree in every digit.
    sums = F.array_sort(F.collect_list(F.struct("part", F.col("prob"))))
    total = F.reduce(sums, F.lit(0.0), lambda a, x: a + x.getField("prob"))
    scores = grown.groupBy(*_CELL).agg((total / N_TREES).alias("prob_up"))
    prediction = (F.col("prob_up") > 0.5).cast("int")
    return rows.filter("is_test").join(F.broadcast(scores), _CELL, "left").select(
        "symbol", "date", "label", "prob_up", prediction.alias("prediction")
    )


def market_predictions(spark: SparkSession, data_dir: str, split_date: dt.date = SPLIT_DATE) -> DataFrame:
    """Test the market-wide classifier on the bars after ``split_date``."""
    return forest_scores(market_rows(common.bar_values(spark, data_dir), split_date))
