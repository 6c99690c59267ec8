"""Correlations of whole blocks of symbols."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from barwise.operators import correlation, correlation_tree, panel


@pytest.fixture(scope="module")
def closes(spark):
    """Made-up closes of nine symbols; each starts a day after the one before."""
    rng = np.random.default_rng(5)
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(80)]
    values = {f"S{s}": 100 + rng.normal(size=70).cumsum() for s in range(9)}
    rows = [(name, days[s + i], float(v)) for s, (name, vs) in enumerate(values.items()) for i, v in enumerate(vs)]
    return values, spark.createDataFrame(rows, "symbol string, date date, adjclose double")


def test_blocks_agree_with_single_pairs():
    # Made-up prices with gaps, a constant series, one that is constant where it meets others, and an infinite value.
    rng = np.random.default_rng(3)
    values = 1000 + rng.normal(size=(300, 40)).cumsum(axis=0)
    mask = rng.random(values.shape) < 0.6
    values[:, 3], values[:150, 4], mask[:, 5] = 7.5, 12.25, False
    mask[150:, 6], values[20, 7], mask[20, 7] = False, np.inf, True
    values = np.where(mask, values, 0.0)
    n, corr = correlation.block_statistics(values[:, :15], mask[:, :15], values, mask)
    for i in range(15):
        with np.errstate(invalid="ignore"):
            one_n, one = correlation.pair_statistics(values[:, i], mask[:, i], values, mask)
        assert (n[i] == one_n).all()
        np.testing.assert_allclose(corr[i], one, rtol=0, atol=1e-11)
    assert np.isnan(corr[4, 6]) and np.isfinite(corr[0, 1])


def test_series_are_copied_a_few_times_only():
    assert correlation.block_count(20_000, tasks=48) == 10
    assert correlation.block_count(12, tasks=2, block_size=3) == 4
    assert correlation.block_count(0, tasks=48) == 1


def test_positions_are_paired_across_blocks(closes):
    values, bars = closes
    pairs = correlation.correlation_pairs(panel.bar_numbers(bars), time="t", block_size=3).collect()
    assert len(pairs) == 36
    for row in pairs:
        assert row.n_obs == 70
        assert abs(row.corr - np.corrcoef(values[row.symbol_a], values[row.symbol_b])[0, 1]) < 1e-11


def test_tree_does_not_depend_on_blocks(closes):
    _, bars = closes
    trees = [correlation_tree.correlation_tree(correlation.correlation_pairs(bars, block_size=n)) for n in (2, 100)]
    one, two = (sorted((r.symbol_a, r.symbol_b, r.n_obs) for r in tree.collect()) for tree in trees)
    assert one == two and len(one) == 8


def test_links_that_close_a_cycle_are_not_kept():
    names = ["symbol_a", "symbol_b", "strength"]
    forest = pd.DataFrame([("A", "B", 0.9), ("B", "C", 0.8), ("D", "E", 0.2)], columns=names)
    more = pd.DataFrame([("A", "C", 0.7), ("A", "C", 0.8), ("A", "D", 0.1), ("D", "E", 0.1), ("E", "F", 0.1)], columns=names)
    left = correlation_tree._Groups(forest).open_links(more)
    assert left.index.to_list() == [1, 2, 4]
