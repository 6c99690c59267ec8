"""The screen replayed at past dates. All prices here are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from barwise.operators import backtest, screen
from barwise.schemas import BAR_VALUES

LAST = dt.date(2023, 12, 31)


@pytest.fixture(scope="module")
def bars(spark):
    """Rising prices that wander: some closes lie just above their average, some far from it."""
    rows, rng = [], random.Random(3)
    for symbol in "ABCDEF":
        close = 100.0
        for n in range(560):
            date = dt.date(2022, 6, 1) + dt.timedelta(days=n)
            close *= 1 + rng.gauss(0.001, 0.012)
            rows.append((symbol, date, close, close, close, close, close, 10))
    types = "symbol string, date date, open double, high double, low double, close double, adjclose double, volume long"
    return spark.createDataFrame(rows, types).select(*BAR_VALUES)


@pytest.fixture(scope="module")
def results(bars):
    return {(r.as_of, r.symbol): r for r in backtest.walk_forward(bars, dt.date(2023, 1, 31), LAST).collect()}


def test_each_month_is_the_screen_of_its_day(bars, results):
    months = sorted({as_of for as_of, _ in results})
    assert len(months) == 12 and len(results) == 72
    for as_of in (months[0], months[-1]):
        flags = screen.sma_screen(screen.scoring_rows(screen.window_features(bars, as_of)))
        for row in flags.collect():
            found = results[as_of, row.symbol]
            assert (found.closing_date, found.close, found.passes_screen) == (
                row.closing_date, row.close, row.passes_screen,
            )


def test_later_bars_change_only_the_realized_return(bars, results):
    as_of = dt.date(2023, 6, 30)
    changed = bars.withColumn("close", F.when(F.col("date") > F.lit(as_of), 7 * F.col("close")).otherwise(F.col("close")))
    for row in backtest.walk_forward(changed, dt.date(2023, 5, 31), as_of).collect():
        before = results[row.as_of, row.symbol].asDict()
        after = row.asDict()
        assert (before.pop("realized_return") == after.pop("realized_return")) == (row.as_of < as_of)
        assert before == after


def test_signals_and_returns(bars, results):
    closes = {(r.symbol, r.date): r.close for r in bars.collect()}
    for row in results.values():
        later = closes.get((row.symbol, row.closing_date + dt.timedelta(days=5)))
        assert row.realized_return == (None if later is None else pytest.approx(later / row.close - 1))
        assert row.signal == (row.confidence is not None and row.confidence > 0.5)
        assert row.passes_screen or row.confidence is None
    assert any(r.confidence is not None for r in results.values())
    summary = backtest.summary(bars.sparkSession.createDataFrame(list(results.values()))).collect()
    assert sum(r.signals for r in summary) == sum(r.signal for r in results.values())


def test_indicators_are_worked_out_once_for_each_bar(bars, monkeypatch):
    counts, known = [], backtest.with_features_and_labels

    def counted(rows, **options):
        counts.append(rows.count())
        return known(rows, **options)

    monkeypatch.setattr(backtest, "with_features_and_labels", counted)
    backtest.walk_forward(bars, dt.date(2023, 10, 31), LAST)
    assert counts == [bars.count()]
