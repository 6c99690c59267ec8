"""The market-wide classifier and the screen on rows ordered newest first."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from barwise.models.forest import binned_tree
from barwise.plans import market_jobs, screen_jobs
from barwise.plans.reference_sql import load
from tests.conftest import duck, sorted_rows


def _feature_rows(spark, flip_test_labels=False):
    """Rows made up for the test: the label is 1 exactly when rsi is above 50."""
    rows = []
    for i in range(400):
        rsi, is_test = float(i * 37 % 100), i >= 300
        label = int(rsi > 50) ^ int(flip_test_labels and is_test)
        rows.append((f"S{i % 7}", dt.date(2024, 1, 1) + dt.timedelta(i), label, is_test, i % 2, 0.01, rsi))
    return spark.createDataFrame(
        rows, "symbol string, date date, label int, is_test boolean, sma20_uptrend int, returns double, rsi double"
    )


def test_market_forest_learns_the_rule_and_ignores_test_labels(spark):
    first = {(r.symbol, r.date): r for r in market_jobs.forest_scores(_feature_rows(spark)).collect()}
    assert len(first) == 100
    assert sum(r.prediction == r.label for r in first.values()) >= 95
    assert all(0 <= r.prob_up <= 1 for r in first.values())
    again = market_jobs.forest_scores(_feature_rows(spark, flip_test_labels=True).repartition(5)).collect()
    assert {(r.symbol, r.date): r.prob_up for r in again} == {k: r.prob_up for k, r in first.items()}


def test_market_forest_with_one_label_or_no_training_rows(spark):
    rows = _feature_rows(spark)
    same = market_jobs.forest_scores(rows.withColumn("label", F.lit(1)))
    assert {(r.prob_up, r.prediction) for r in same.collect()} == {(1.0, 1)}
    untrained = market_jobs.forest_scores(rows.filter("is_test"))
    assert {(r.prob_up, r.prediction) for r in untrained.collect()} == {(None, None)}


def test_market_training_rows_end_before_the_split(spark, small_dir):
    split = market_jobs.SPLIT_DATE
    rows = market_jobs.market_rows(market_jobs.common.bar_values(spark, small_dir)).select("date", "decided", "is_test")
    found = rows.collect()
    assert {r.is_test for r in found} == {True, False}
    assert all(r.date > split if r.is_test else r.decided <= split for r in found)


def test_reverse_time_screen_scores_the_oldest_complete_row(spark, small_dir, tmp_path):
    got = screen_jobs.reverse_time_screen(spark, small_dir, out=str(tmp_path)).collect()
    listed = {r[0] for r in duck(small_dir).execute(f"SELECT symbol FROM ({load('universe')})").fetchall()}
    bars = duck(small_dir).execute(f"SELECT symbol, date, close FROM ({load('date_range')}) ORDER BY date").fetchall()
    assert got and {r.symbol for r in got} <= listed
    closes = {(s, d): c for s, d, c in bars}
    for r in got:
        later = [c for s, d, c in bars if s == r.symbol and d >= r.closing_date][:20]
        assert r.close == closes[r.symbol, r.closing_date]
        assert abs(r.sma20 - sum(later) / 20) < 1e-6
        assert r.signal == bool(r.passes_screen and r.confidence is not None and r.confidence > 0.5)
    report = spark.read.parquet(f"{tmp_path}/report").collect()
    assert sorted_rows(report) == sorted_rows([r for r in got if r.signal])


def test_a_tree_on_counts_takes_any_number_of_rows():
    bins = np.array([[i % 2, i] for i in range(10)])
    counts = np.array([[0, 10**8] if i > 5 else [10**8, 0] for i in range(10)])
    counts[7] = 0  # no training row is there
    shares = binned_tree(bins, counts, 8, 2, np.random.default_rng(1))
    assert shares[:, 1].tolist() == [0] * 6 + [1] * 4
