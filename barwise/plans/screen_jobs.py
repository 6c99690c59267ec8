"""The buy-signal screen: window rows, per-symbol forests, scores and report.

The screen looks at each listed symbol's bars in a trailing window, trains
one forest per symbol on its trainable rows, predicts the newest complete
row, and reports symbols whose close sits just above a rising 20-bar
average and whose forest predicts a rise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators import backtest, per_symbol, screen, splits, universe
from barwise.plans import common
from barwise.schemas import SIGNAL_REPORT
from barwise.session import fresh_dir
from barwise.sources import bars_table, tables

AS_OF = screen.AS_OF
LOOKBACK_DAYS = screen.LOOKBACK_DAYS
TEST_FRACTION = 0.2


def window_rows(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Window bars with in-window features, forward return and label."""
    return screen.window_features(common.bar_values(spark, data_dir), as_of, lookback_days)


def trainable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Window rows with every value, indicator and label known."""
    return screen.drop_incomplete(window_rows(spark, data_dir)).select(*screen.LABELLED_COLUMNS)


def scoring_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the newest window row with complete features."""
    return screen.scoring_rows(window_rows(spark, data_dir)).select(*screen.TABLE_COLUMNS)


def last_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the newest trainable row."""
    return screen.last_labelled_rows(trainable_rows(spark, data_dir))


def screen_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, whether its scoring row passes the SMA proximity screen."""
    return screen.sma_screen(scoring_rows(spark, data_dir))


def shuffled_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded exact-size test flag per trainable row."""
    return splits.shuffled_split(trainable_rows(spark, data_dir), TEST_FRACTION).select("symbol", "date", "is_test")


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest-share test flag per trainable row."""
    return splits.time_split(trainable_rows(spark, data_dir), TEST_FRACTION).select("symbol", "date", "is_test")


def _predictions(trainable: DataFrame, scoring: DataFrame | None) -> DataFrame:
    split = splits.shuffled_split(trainable, TEST_FRACTION)
    return per_symbol.forest_predictions(split, scoring)


def forest_test_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-symbol forest predictions for each test row."""
    preds = _predictions(trainable_rows(spark, data_dir), None)
    return preds.filter(F.col("role") == "test").select("symbol", "date", "label", "prob_up", "prediction")


def forest_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol, the share of test rows its forest predicts correctly."""
    return per_symbol.test_accuracy(_predictions(trainable_rows(spark, data_dir), None))


def _status(spark: SparkSession, data_dir: str, window: DataFrame, num_stocks: int) -> DataFrame:
    head = universe.universe_head(common.universe_rows(spark, data_dir), num_stocks)
    trainable = screen.drop_incomplete(window)
    return screen.symbol_status(universe.listed_symbols(head), window, trainable, screen.scoring_rows(window))


def status_table(
    spark: SparkSession, data_dir: str, out: str | None = None, num_stocks: int = universe.HEAD_SIZE
) -> DataFrame:
    """Status of each index's first ``num_stocks`` symbols, written alongside the report."""
    root = out or fresh_dir(spark, "screen")
    status = _status(spark, data_dir, window_rows(spark, data_dir), num_stocks)
    path = f"{root}/symbol_status"
    status.write.mode("overwrite").parquet(path)
    return spark.read.schema(status.schema).parquet(path)


def _scores(status: DataFrame, window: DataFrame, only: DataFrame | None = None) -> DataFrame:
    """One row per ok symbol: accuracy, scoring-row prediction, screen flag."""
    ok = status.filter(F.col("status") == "ok")
    if only is not None:
        ok = ok.join(only, "symbol", "left_semi")
    trainable = screen.drop_incomplete(window).join(ok, "symbol", "left_semi")
    scoring = screen.scoring_rows(window).join(ok, "symbol", "left_semi")
    preds = _predictions(trainable.select(*screen.LABELLED_COLUMNS), scoring.select(*screen.TABLE_COLUMNS))
    preds = preds.checkpoint()
    acc = per_symbol.test_accuracy(preds)
    scored = preds.filter(F.col("role") == "score").select(
        "symbol", "prediction", F.col("prob_up").alias("confidence")
    )
    flags = screen.sma_screen(scoring)
    return (
        ok.select("symbol", "status")
        .join(acc.select("symbol", "accuracy"), "symbol", "left")
        .join(scored, "symbol", "left")
        .join(flags, "symbol", "left")
    )


def symbol_scores(spark: SparkSession, data_dir: str, num_stocks: int = universe.HEAD_SIZE) -> DataFrame:
    """Train, evaluate and score every ok symbol, with its screen flag."""
    window = window_rows(spark, data_dir).checkpoint()
    scores = _scores(_status(spark, data_dir, window, num_stocks), window)
    return scores.select("symbol", "accuracy", "prediction", "confidence", "passes_screen", "status")


def reverse_time_screen(
    spark: SparkSession, data_dir: str, out: str | None = None, num_stocks: int | None = None
) -> DataFrame:
    """The screen on rows ordered newest first, which scores each symbol's oldest complete row.

    In that order every indicator looks ahead in time, so this shows what a
    screen returns when its input is sorted the wrong way; it is not a forecast.
    All listed symbols take part unless ``num_stocks`` keeps the first of each
    index. The accepted ones are written to ``out``/report, also when none is.
    """
    rows = common.universe_rows(spark, data_dir)
    listed = universe.listed_symbols(rows if num_stocks is None else universe.universe_head(rows, num_stocks))
    bars = common.bar_values(spark, data_dir).join(listed, "symbol", "left_semi")
    # Training, scoring and flags all start from these rows.
    kept = screen.drop_incomplete(screen.window_features(bars, AS_OF, LOOKBACK_DAYS, order="desc")).checkpoint()
    scoring = screen.oldest_rows(kept)
    preds = _predictions(kept.select(*screen.LABELLED_COLUMNS), scoring.select(*screen.TABLE_COLUMNS)).checkpoint()
    confidence = preds.filter(F.col("role") == "score").select("symbol", F.col("prob_up").alias("confidence"))
    scores = (
        screen.sma_screen(scoring)
        .join(per_symbol.test_accuracy(preds), "symbol", "left")
        .join(confidence, "symbol", "left")
        .select(
            "symbol", "closing_date", "close", "sma20", "sma20_uptrend", "passes_screen", "accuracy", "confidence",
            (F.col("passes_screen") & F.coalesce(F.col("confidence") > 0.5, F.lit(False))).alias("signal"),
        )
        .checkpoint()
    )
    scores.filter("signal").write.mode("overwrite").parquet(f"{out or fresh_dir(spark, 'reverse_screen')}/report")
    return scores


def walk_forward_backtest(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The screen at every past month end and what its picks returned; a summary is written to ``out``/summary."""
    root = out or fresh_dir(spark, "backtest")
    backtest.walk_forward(common.bar_values(spark, data_dir)).write.mode("overwrite").parquet(f"{root}/results")
    results = spark.read.parquet(f"{root}/results")
    backtest.summary(results).write.mode("overwrite").parquet(f"{root}/summary")
    return results


def signal_report(scores: DataFrame) -> DataFrame:
    """Report rows of accepted symbols, in the report's fixed schema."""
    accepted = scores.filter(F.col("passes_screen") & (F.col("prediction") == 1))
    return accepted.select(
        "symbol",
        F.bround("accuracy", 2).alias("Accuracy"),
        F.lit("Buy").alias("Prediction"),
        F.col("confidence").alias("Confidence"),
        F.col("close").alias("Current_Price"),
        F.col("sma20").alias("SMA20"),
        (F.col("close") > F.col("sma20")).alias("Is_Above_SMA20"),
        F.col("distance").alias("Distance_to_SMA20"),
        F.date_format("closing_date", "yyyy-MM-dd").alias("Closing_Date"),
    )


def store_inputs(spark: SparkSession, data_dir: str, root: str) -> tuple[str, str]:
    """Write the bars table and the universe table the screen reads."""
    bars_root = f"{root}/bars"
    bars_table.write_bars(spark, bars_root, common.bars(spark, data_dir))
    universe_path = f"{root}/universe"
    common.universe_rows(spark, data_dir).write.mode("overwrite").option("header", True).csv(universe_path)
    return bars_root, universe_path


def predict_stocks(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    bars_root: str | None = None,
    universe_path: str | None = None,
    as_of: dt.date = AS_OF,
    lookback_days: int = LOOKBACK_DAYS,
    skip_if_empty: bool = False,
    num_stocks: int = universe.HEAD_SIZE,
) -> DataFrame:
    """The whole screen over the first ``num_stocks`` symbols of each index.

    Reads the stored bars table and universe table (building both from the
    landed tables when no location is given), writes the status table and
    overwrites the report, also when no symbol is accepted; with
    ``skip_if_empty`` an empty result leaves a previous report in place.
    Only symbols that pass the model-free screen are trained: a symbol's
    forest depends on its own rows alone, so skipping the others changes no
    report row.
    """
    root = out or fresh_dir(spark, "screen")
    if bars_root is None or universe_path is None:
        bars_root, universe_path = store_inputs(spark, data_dir, root)
    stored = bars_table.read_bars(spark, bars_root).select(
        "symbol", "date", "open", "high", "low", "close", "adjclose", "volume"
    )
    listed = universe.listed_symbols(universe.universe_head(tables.read_universe(spark, universe_path), num_stocks))
    window = screen.window_features(stored, as_of, lookback_days).persist()
    try:
        trainable = screen.drop_incomplete(window)
        status = screen.symbol_status(listed, window, trainable, screen.scoring_rows(window))
        status.write.mode("overwrite").parquet(f"{root}/symbol_status")
        status = spark.read.schema(status.schema).parquet(f"{root}/symbol_status")
        passing = screen.sma_screen(screen.scoring_rows(window)).filter("passes_screen").select("symbol")
        report = signal_report(_scores(status, window, only=passing)).checkpoint()
        if not (skip_if_empty and report.isEmpty()):
            report.write.mode("overwrite").parquet(f"{root}/report")
    finally:
        window.unpersist()
    return tables.read_parquet_or_empty(spark, f"{root}/report", SIGNAL_REPORT)
