"""Model kernels and the grouped-map model jobs: accuracy, bounds, determinism."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from barwise.models import linear
from barwise.models.forest import fit_forest
from barwise.models.linear import linear_svc_predict
from barwise.models.neighbors import knn_predict
from barwise.operators import ensemble
from barwise.plans import ensemble_jobs

RNG = np.random.default_rng(7)


def test_forest_learns_a_rule():
    x = RNG.normal(size=(200, 3))
    y = (x[:, 1] > 0.1).astype(int)
    forest = fit_forest(x[:150], y[:150], n_trees=30, seed=1)
    assert (forest.predict(x[150:]) == y[150:]).mean() > 0.9


def test_forest_is_near_chance_on_shuffled_labels():
    x = RNG.normal(size=(400, 3))
    y = RNG.integers(0, 2, 400)
    forest = fit_forest(x[:300], y[:300], n_trees=30, seed=2)
    assert 0.3 < (forest.predict(x[300:]) == y[300:]).mean() < 0.7


def test_forest_probabilities_and_reruns():
    x = RNG.normal(size=(80, 4))
    y = np.where(x[:, 0] > 0, "buy", np.where(x[:, 2] > 0.5, "sell", "hold"))
    a = fit_forest(x, y, n_trees=20, seed=5).predict_proba(x)
    b = fit_forest(x, y, n_trees=20, seed=5).predict_proba(x)
    assert np.array_equal(a, b)
    assert np.all((a >= 0) & (a <= 1)) and np.allclose(a.sum(axis=1), 1.0)


def test_linear_svc_separates_three_classes():
    centres = np.array([[3.0, 0.0], [0.0, 3.0], [-3.0, -3.0]])
    labels = np.repeat(np.array(["buy", "hold", "sell"]), 50)
    x = centres[np.repeat(np.arange(3), 50)] + RNG.normal(scale=0.5, size=(150, 2))
    assert (linear_svc_predict(x @ x.T, labels, x @ x.T) == labels).mean() > 0.97


def test_linear_svc_two_classes():
    x = np.array([[0.0], [1.0], [3.0], [4.0]])
    new = np.array([[0.5], [3.5]])
    found = linear_svc_predict(x @ x.T, np.array(["hold", "hold", "buy", "buy"]), new @ x.T)
    assert list(found) == ["hold", "buy"]


def test_linear_svc_reaches_the_minimum():
    """No small step in any direction lowers the loss that the weights are chosen for."""
    x, y = RNG.normal(size=(60, 4)), RNG.choice([-1.0, 1.0], 60)
    x1 = np.hstack([x, np.ones((60, 1))])
    w = x1.T @ linear._fit_binary(x1 @ x1.T, y, 1.0)

    def loss(v):
        return 0.5 * v @ v + np.sum(np.maximum(0, 1 - y * (x1 @ v)) ** 2)

    assert all(loss(w) <= loss(w + 1e-4 * RNG.normal(size=5)) for _ in range(200))


def test_knn_matches_brute_force():
    train = RNG.normal(size=(40, 3))
    test = RNG.normal(size=(9, 3))
    labels = RNG.choice(np.array(["buy", "hold", "sell"]), 40)
    order = np.arange(40)
    got = knn_predict(np.linalg.norm(test[:, None] - train, axis=2), labels, order)
    for row, pred in zip(test, got):
        d = np.sqrt(((train - row) ** 2).sum(axis=1))
        nearest = sorted(range(40), key=lambda i: (d[i], order[i]))[:5]
        votes = pd.Series(labels[nearest]).value_counts()
        best = sorted(votes[votes == votes.max()].index)[0]
        assert pred == best


def test_knn_distance_ties_go_to_earlier_row():
    got = knn_predict(np.array([[1.0, 1.0, 1.0]]), np.array(["sell", "buy", "hold"]), np.array([2, 0, 1]), k=1)
    assert list(got) == ["buy"]


def _split_rows(spark, n_symbols=4, n=60):
    rows = []
    for s in range(n_symbols):
        for i in range(n):
            r = float(((i * 7 + s) % 11) - 5) / 100
            rsi = float((i * 13 + s * 5) % 100)
            rows.append((f"S{s}", dt.date(2025, 1, 1) + dt.timedelta(days=i), i % 2, r, rsi, int(rsi > 50), i % 5 == 0))
    schema = "symbol string, date date, sma20_uptrend int, returns double, rsi double, label int, is_test boolean"
    return spark.createDataFrame(rows, schema)


def test_ensemble_skips_untrainable_target(spark):
    rows = [("T1", dt.date(2025, 1, d), [float(d), float(d % 3)], "buy" if d % 2 else "sell") for d in range(1, 21)]
    rows += [("T2", dt.date(2025, 1, d), [float(d), 1.0], "hold") for d in range(1, 21)]
    df = spark.createDataFrame(rows, "target string, date date, features array<double>, label string")
    votes = ensemble.with_vote(ensemble.ensemble_predictions(ensemble.with_split(df)))
    out = votes.collect()
    assert {r.target for r in out} == {"T1"}
    assert len(out) == 5
    assert all(r.vote in ("buy", "sell") for r in out)


def test_report_rows_pass_the_screen(spark, small_dir):
    from barwise.plans import screen_jobs
    from barwise.schemas import SIGNAL_REPORT

    report = screen_jobs.predict_stocks(spark, small_dir)
    assert report.schema == SIGNAL_REPORT
    flags = {r.symbol: r for r in screen_jobs.screen_flags(spark, small_dir).collect()}
    for row in report.collect():
        assert flags[row.symbol].passes_screen
        assert row.Is_Above_SMA20 and row.Confidence > 0.5 and row.Prediction == "Buy"
        assert abs(row.Distance_to_SMA20 - abs(row.Current_Price - row.SMA20)) < 1e-9
    scores = screen_jobs.symbol_scores(spark, small_dir).collect()
    assert all(r.status == "ok" for r in scores)
    assert all(r.confidence is None or (r.prediction == 1) == (r.confidence > 0.5) for r in scores)


def test_empty_report_is_written_or_kept(spark, small_dir):
    import datetime as dt

    from barwise.plans import screen_jobs
    from barwise.schemas import SIGNAL_REPORT
    from barwise.session import fresh_dir

    out = fresh_dir(spark, "test_report")
    # A made-up earlier report row; a window before any bar accepts no symbol.
    old = spark.createDataFrame([("OLD.QS", 0.5, "Buy", 0.6, 10.0, 9.95, True, 0.05, "2020-01-02")], SIGNAL_REPORT)
    old.write.parquet(f"{out}/report")
    early = dt.date(2000, 1, 1)
    kept = screen_jobs.predict_stocks(spark, small_dir, out=out, as_of=early, skip_if_empty=True)
    assert [r.symbol for r in kept.collect()] == ["OLD.QS"]
    replaced = screen_jobs.predict_stocks(spark, small_dir, out=out, as_of=early)
    assert replaced.count() == 0 and replaced.schema == SIGNAL_REPORT


def test_missing_universe_reads_empty(spark):
    from barwise.session import fresh_dir
    from barwise.sources import tables

    assert tables.read_universe(spark, fresh_dir(spark, "no_universe")).count() == 0


def test_signal_report_of_a_rising_symbol(spark):
    """Made-up waves around a rising and a falling trend, both about to swing up."""
    from barwise.plans import screen_jobs
    from barwise.schemas import BARS, UNIVERSE
    from barwise.session import fresh_dir
    from barwise.sources import bars_table

    start, rows = dt.date(2025, 7, 5), []
    for symbol, growth in (("UP.QS", 1.0005), ("DOWN.QS", 0.9995)):
        for i in range(180):
            close = 100 * growth**i * (1 + 0.04 * np.sin((i - 179) * np.pi / 10))
            day = {"symbol": symbol, "date": start + dt.timedelta(days=i), "volume": 100, "fetch_id": 1}
            rows.append(day | dict.fromkeys(["open", "high", "low", "close", "adjclose"], float(close)))
    root = fresh_dir(spark, "test_signals")
    bars_table.write_bars(spark, f"{root}/bars", spark.createDataFrame(rows, BARS))
    listed = [("MADE UP", 1, "UP.QS"), ("MADE UP", 2, "DOWN.QS"), ("MADE UP", 3, "NONE.QS")]
    universe = spark.createDataFrame(listed, "index_name string, position int, symbol string")
    universe.select(*UNIVERSE.fieldNames()).write.option("header", True).csv(f"{root}/universe")
    inputs = {"bars_root": f"{root}/bars", "universe_path": f"{root}/universe"}
    (row,) = screen_jobs.predict_stocks(spark, "", out=f"{root}/out", **inputs).collect()
    closes = [r["close"] for r in rows if r["symbol"] == "UP.QS"]
    mean = sum(closes[-20:]) / 20
    assert (row.symbol, row.Prediction, row.Is_Above_SMA20, row.Closing_Date) == ("UP.QS", "Buy", True, "2025-12-31")
    assert row.Current_Price == closes[-1] and abs(row.SMA20 - mean) < 1e-9
    assert abs(row.Distance_to_SMA20 - (closes[-1] - mean)) < 1e-9
    assert row.Accuracy == round(row.Accuracy, 2) > 0.8 and 0.5 < row.Confidence <= 1
    assert screen_jobs.predict_stocks(spark, "", out=f"{root}/none", num_stocks=0, **inputs).count() == 0


def test_report_rounds_ties_to_even(spark):
    from barwise.plans import screen_jobs

    # Made-up scores; 0.125 and 0.375 are exact in binary.
    rows = [("A", 0.125, 1, 0.9, True), ("B", 0.375, 1, 0.9, True), ("C", 0.5, 0, 0.4, True), ("D", 0.5, 1, 0.9, False)]
    scores = spark.createDataFrame(
        rows, "symbol string, accuracy double, prediction int, confidence double, passes_screen boolean"
    ).selectExpr("*", "10.0D close", "9.95D sma20", "0.05D distance", "date'2025-01-02' closing_date")
    report = screen_jobs.signal_report(scores).collect()
    assert sorted((r.symbol, r.Accuracy, r.Closing_Date) for r in report) == [
        ("A", 0.12, "2025-01-02"), ("B", 0.38, "2025-01-02")
    ]


def test_products_and_distances_are_summed_over_blocks(spark):
    x = RNG.normal(size=(12, 7))
    rows = [("T", dt.date(2025, 1, 1 + i), list(map(float, v)), "buy", i % 4 == 0) for i, v in enumerate(x)]
    sets = spark.createDataFrame(rows, "target string, date date, features array<double>, label string, is_test boolean")
    train = x[[i for i in range(12) if i % 4]]
    for r in ensemble.row_products(sets, block_size=3).collect():
        own = x[r.date.day - 1]
        assert np.allclose(r.products, train @ own)
        assert np.allclose(r.squares, ((train - own) ** 2).sum(1) if r.is_test else [])


def test_a_failing_target_leaves_the_others_as_they_are(spark):
    """T2 has rows of different lengths, on which every model fails."""
    def row(t, d, extra=()):
        return (t, dt.date(2025, 1, 1) + dt.timedelta(days=d), [float(d % 5), float(d % 3), *extra], "buy" if d % 5 > 2 else "sell")

    good = [row("T1", d) for d in range(60)]
    bad = [row("T2", d, [1.0] * (d % 2)) for d in range(60)]
    schema = "target string, date date, features array<double>, label string"
    alone = ensemble.ensemble_predictions(ensemble.with_split(spark.createDataFrame(good, schema)))
    both = ensemble.model_predictions(ensemble.with_split(spark.createDataFrame(good + bad, schema))).collect()
    assert [(r.target, r.date) for r in both if r.error] == [("T2", None)]
    assert sorted(tuple(r)[:-1] for r in both if not r.error) == sorted(tuple(r) for r in alone.collect())


def test_figures_over_targets(monkeypatch):
    """Counts of votes, the mean accuracy and the limit of one half, from given votes."""
    spark = SparkSession.getActiveSession()
    votes = [("A", "buy", "buy")] * 2 + [("A", "sell", "buy")] * 2 + [("B", "hold", "hold")] * 3 + [("B", "buy", "hold")]
    given = spark.createDataFrame(votes, "target string, label string, vote string")
    monkeypatch.setattr(ensemble_jobs, "ensemble_votes", lambda *_: given)
    counts = {(r.target, r.vote): r.n for r in ensemble_jobs.vote_counts(spark, "").collect()}
    assert counts == {("A", "buy"): 4, ("B", "hold"): 4}
    assert ensemble_jobs.mean_ensemble_accuracy(spark, "").first().mean_accuracy == 0.625
    assert [tuple(r) for r in ensemble_jobs.accurate_targets(spark, "").collect()] == [("B", 0.75)]


def test_no_tree_reaches_the_depth_limit(spark, small_dir):
    sets = ensemble.with_split(ensemble.mean_impute(ensemble_jobs.training_sets(spark, small_dir, 1)))
    number = F.when(F.col("label") == "buy", 0.0).when(F.col("label") == "hold", 1.0).otherwise(2.0)
    train = sets.filter("not is_test").select("date", number.alias("class"), array_to_vector("features").alias("features"))
    forest = ensemble.fit_forest(train)
    assert len(forest.trees) == 100 and max(tree.depth for tree in forest.trees) < ensemble.TREE_DEPTH


def test_ensemble_figures_agree(spark):
    """Votes, accuracies and reruns of the ensemble on made-up rows of two targets."""
    rows = [
        (t, dt.date(2025, 1, 1) + dt.timedelta(days=d), [float(d % 5), float(d % 3)], "buy" if d % 5 > 2 else "sell")
        for t in ("T1", "T2") for d in range(60)
    ]
    sets = spark.createDataFrame(rows, "target string, date date, features array<double>, label string")
    voted = ensemble.with_vote(ensemble.ensemble_predictions(ensemble.with_split(sets)))
    first = sorted(tuple(r) for r in voted.collect())
    assert first == sorted(tuple(r) for r in voted.collect())
    assert len(first) == 2 * 15
    for r in ensemble.target_accuracy(voted).collect():
        hits = [row[2] == row[-1] for row in first if row[0] == r.symbol]
        assert r.accuracy == sum(hits) / len(hits) >= 0.9
