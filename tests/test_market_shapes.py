"""Links between symbols that move together, and past charts like the newest ones. All prices are made up."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import numpy as np
import pandas as pd
import pytest

from barwise.operators import correlation_tree, patterns

PAIRS = "symbol_a string, symbol_b string, n_obs long, corr double"


def groups(links, symbols):
    """The sets of symbols that links connect."""
    found = {s: {s} for s in symbols}
    for a, b in links:
        if found[a] is not found[b]:
            found[a] |= found[b]
            for s in found[b]:
                found[s] = found[a]
    return {frozenset(g) for g in found.values()}


def made_pairs(rng, symbols):
    """Pairs with many ties, some without a correlation and some with few observations."""
    return [
        (a, b, rng.choice([49, 50, 200]), rng.choice([None, *(i / 10 for i in range(-9, 10))]))
        for a in symbols for b in symbols if a < b and (a < "S20") == (b < "S20")
    ]


def test_tree_keeps_the_groups_of_every_threshold(spark, monkeypatch):
    monkeypatch.setattr(correlation_tree, "GATHERED", 20)
    symbols = [f"S{i:02}" for i in range(35)]
    pairs = made_pairs(random.Random(1), symbols)
    usable = [p for p in pairs if p[3] is not None and p[2] >= 50]
    found = [tuple(r) for r in correlation_tree.correlation_tree(spark.createDataFrame(pairs, PAIRS)).collect()]
    assert set(found) <= set(usable)
    assert len(found) == len(symbols) - len(groups([p[:2] for p in usable], symbols))
    for least in {p[3] for p in usable}:
        kept, all_ = ([p[:2] for p in x if p[3] >= least] for x in (found, usable))
        assert groups(kept, symbols) == groups(all_, symbols)


def test_tree_is_the_same_for_any_order_of_pairs():
    pairs = [(a, b, n, c, c) for a, b, n, c in made_pairs(random.Random(2), [f"S{i:02}" for i in range(20)]) if c]
    frame = pd.DataFrame(pairs, columns=["symbol_a", "symbol_b", "n_obs", "corr", "strength"])
    results = [correlation_tree.spanning_forest(frame.sample(frac=1, random_state=i)) for i in range(5)]
    assert len({tuple(zip(r["symbol_a"], r["symbol_b"])) for r in results}) == 1
    example = pd.DataFrame([("A", "B", 0.9), ("A", "C", 0.7), ("B", "C", 0.8)], columns=["symbol_a", "symbol_b", "strength"])
    assert correlation_tree.spanning_forest(example)["strength"].to_list() == [0.9, 0.8]


@pytest.fixture(scope="module")
def bars():
    """Wandering closes; some are null, one symbol stands still, one is short, and one doubles another's closes."""
    rng, table = random.Random(3), {}
    for symbol in "ABCDEFGH":
        close, table[symbol] = 50.0, []
        for n in range(18 if symbol == "G" else rng.randint(70, 110)):
            close = 50.0 if symbol == "H" else close + rng.choice([-1.0, -0.5, 0.5, 1.0])
            hole = symbol in "BC" and n in (20, 21, 50)
            table[symbol].append((dt.date(2024, 1, 1) + dt.timedelta(days=n), None if hole else close))
    table["Z"] = [(d, c and 2 * c) for d, c in table["A"]]
    return table


def shape(rows):
    closes = [c for _, c in rows]
    if len(closes) < 20 or None in closes or len(set(closes)) == 1:
        return None
    mean, spread = statistics.fmean(closes), statistics.pstdev(closes)
    return [(c - mean) / spread for c in closes]


def test_matches_equal_all_comparisons(spark, monkeypatch, bars):
    monkeypatch.setattr(patterns, "BLOCK_SYMBOLS", 4)
    monkeypatch.setattr(patterns, "BUCKET_SYMBOLS", 3)
    expected = {}
    for symbol, own in bars.items():
        newest = shape(own[-20:])
        offers = []
        for other, rows in bars.items():
            near = []
            for end in range(19, len(rows) - 5):
                past = shape(rows[end - 19 : end + 1])
                if newest and past and rows[end + 5][1] is not None and rows[end + 5][0] < own[-20][0]:
                    near.append((round(math.dist(newest, past), 6), rows[end][0], rows[end + 5][1] / rows[end][1] - 1))
            if near:
                distance, date, future = min(near)
                offers.append((distance, other, date, future))
        for rank, (distance, other, date, future) in enumerate(sorted(offers)[:5], 1):
            expected[symbol, rank] = (other, date, pytest.approx(distance, abs=2e-6), pytest.approx(future))
    frame = spark.createDataFrame([(s, d, c) for s, rows in bars.items() for d, c in rows], "symbol string, date date, close double")
    found = {(r.symbol, r["rank"]): tuple(r)[2:] for r in patterns.similar_patterns(frame).collect()}
    assert len(expected) > 20
    assert found == expected
    empty = patterns.similar_patterns(frame.limit(0))
    assert empty.count() == 0


def test_far_patterns_are_left_out_and_no_match_is_lost(monkeypatch):
    rng, compared = np.random.default_rng(5), []
    closes = [100 + np.cumsum(rng.normal(0, 1, 500)) for _ in range(40)]
    days = np.arange(500.0)
    histories = pd.DataFrame({
        "symbol": [f"S{n:02d}" for n in range(40)],
        "days": [days.astype(int)] * 40,
        "closes": closes,
        "later": [np.append(days[5:], [np.nan] * 5)] * 40,
        "future": [np.append(own[5:] / own[:-5] - 1, [np.nan] * 5) for own in closes],
    })
    asked = pd.DataFrame({
        "symbol": histories["symbol"], "newest": [own[-20:] for own in closes], "start": 480, "limit": np.inf,
    })
    count = patterns._Search.compare
    monkeypatch.setattr(patterns._Search, "compare", lambda self, p, q: (compared.append(len(p) * len(q)), count(self, p, q))[1])
    found = patterns._compare(asked, histories).sort_values(["symbol", "distance", "match_symbol"])
    expected = []
    for own in closes:
        newest = patterns.scaled(own[None, -20:])
        past = [patterns.scaled(np.lib.stride_tricks.sliding_window_view(other[:475], 20)) for other in closes]
        near = [np.round(np.sqrt(((p[: 475 - 19] - newest) ** 2).sum(1)), 6).min() for p in past]
        expected += sorted(zip(near, histories["symbol"]))[:5]
    assert list(zip(found["distance"], found["match_symbol"])) == expected
    assert sum(compared) < 0.6 * 40 * 40 * 456
