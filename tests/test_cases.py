"""Hand-worked cases: warm-up, gaps, zero division, thresholds, both time orders."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.operators import correlation, ensemble, indicators, labels, panel, resample, screen, splits, universe
from barwise.schemas import EXCHANGES, INDEX_PAYLOADS

D0 = dt.date(2024, 1, 1)


def series(spark, values, symbol="A.QS", col="close", start=D0):
    rows = [(symbol, start + dt.timedelta(days=i), None if v is None else float(v)) for i, v in enumerate(values)]
    schema = T.StructType(
        [T.StructField("symbol", T.StringType()), T.StructField("date", T.DateType()), T.StructField(col, T.DoubleType())]
    )
    return spark.createDataFrame(rows, schema)


def column(df, name):
    return [r[name] for r in df.orderBy("date").collect()]


def approx(values, digits=6):
    return [None if v is None else round(v, digits) for v in values]


def test_sma_warm_up(spark):
    df = series(spark, [1.0, 2, 3, 4, 5])
    out = df.withColumn("s", indicators.sma(F.col("close"), 3, indicators.bar_window()))
    assert column(out, "s") == [None, None, 2.0, 3.0, 4.0]


def test_sma_gap_blanks_following_values(spark):
    df = series(spark, [1.0, 2, None, 4, 5, 6])
    out = df.withColumn("s", indicators.sma(F.col("close"), 3, indicators.bar_window()))
    assert column(out, "s") == [None, None, None, None, None, 5.0]


def test_sma_newest_first(spark):
    df = series(spark, [1.0, 2, 3, 4, 5])
    out = df.withColumn("s", indicators.sma(F.col("close"), 3, indicators.bar_window("desc")))
    assert column(out, "s") == [2.0, 3.0, 4.0, None, None]


def test_rsi_simple_means(spark):
    df = series(spark, [10.0, 11, 13, 12, 12, 12, 12])
    out = df.withColumn("r", indicators.rsi(F.col("close"), indicators.bar_window(), 3))
    assert approx(column(out, "r")) == [None, None, 100.0, 75.0, 66.666667, 0.0, None]


def test_uptrend_compares_close_leaving_frame(spark):
    df = series(spark, [1.0, 2, 3, 4, 2, 1])
    out = df.withColumn("u", indicators.sma_uptrend(F.col("close"), indicators.bar_window(), 3))
    assert column(out, "u") == [0, 0, 0, 1, 0, 0]


def test_binary_label_one_row_ahead(spark):
    df = series(spark, [100.0, 103, 103, 100])
    out = indicators.with_labels(df, horizon=1)
    assert column(out, "label") == [1, 0, 0, 0]
    assert column(out, "trainable") == [True, True, True, False]


def test_threshold_forms_differ(spark):
    df = series(spark, [100.0, 102])
    assert column(indicators.with_labels(df, horizon=1), "label")[0] == 1
    ret = labels.horizon_returns(df.withColumnRenamed("close", "adjclose"))
    assert column(labels.buy_sell_hold(ret), "label")[0] == "hold"


def _returns_frame(spark, r):
    cols = {f"r{h}": (r[h - 1] if h <= len(r) else 0.0) for h in labels.HORIZONS}
    return spark.createDataFrame([cols])


def test_first_decisive_horizon(spark):
    late = _returns_frame(spark, [0.01, 0.03])
    assert late.select(labels.first_decisive_label().alias("l")).first()["l"] == "buy"
    assert late.select(labels.first_horizon_label().alias("l")).first()["l"] == "hold"
    opposite = _returns_frame(spark, [-0.03, 0.05])
    assert opposite.select(labels.first_decisive_label().alias("l")).first()["l"] == "sell"
    assert opposite.select(labels.first_horizon_label().alias("l")).first()["l"] == "sell"


def test_zero_filled_returns_keep_infinities(spark):
    df = series(spark, [10.0, 0.0, 12, 12], col="adjclose")
    out = labels.horizon_returns_ieee(df)
    assert column(out, "r1") == [-1.0, float("inf"), 0.0, 0.0]


def test_resample_anchor_and_empty_bucket(spark):
    rows = [(3, 10.0, 1), (5, 14.0, 2), (12, 9.0, 3), (25, 11.0, 4)]
    schema = "symbol string, date date, adjclose double, volume bigint"
    df = spark.createDataFrame([("A.QS", dt.date(2024, 1, d), p, v) for d, p, v in rows], schema)
    out = {r["bucket_start"]: r for r in resample.resample_ohlc(df).collect()}
    first = out[dt.date(2024, 1, 3)]
    assert (first.open, first.high, first.low, first.close, first.volume) == (10, 14, 9, 9, 6)
    empty = out[dt.date(2024, 1, 13)]
    assert (empty.open, empty.close, empty.volume) == (None, None, 0)
    last = out[dt.date(2024, 1, 23)]
    assert (last.open, last.high, last.low, last.close, last.volume) == (11, 11, 11, 11, 4)


def test_resample_skips_missing_price_for_open(spark):
    schema = "symbol string, date date, adjclose double, volume bigint"
    rows = [("A.QS", dt.date(2024, 1, 1), None, 5), ("A.QS", dt.date(2024, 1, 2), 7.0, None)]
    out = resample.resample_ohlc(spark.createDataFrame(rows, schema)).first()
    assert (out.open, out.close, out.volume) == (7.0, 7.0, 5)


def _two_series(spark):
    a = series(spark, [1.0, 2, 3], symbol="A", col="adjclose")
    b = series(spark, [8.0, 9], symbol="B", col="adjclose", start=D0 + dt.timedelta(days=1))
    return a.unionByName(b)


def test_panels_by_date_and_position(spark):
    bars = _two_series(spark)
    by_date = panel.date_panel(bars).filter("symbol = 'B'").orderBy("date")
    assert [r.adjclose for r in by_date.collect()] == [None, 8.0, 9.0]
    by_pos = panel.positional_panel(bars).filter("symbol = 'B'").orderBy("t")
    assert [r.adjclose for r in by_pos.collect()] == [8.0, 9.0, None]


def test_correlation_pairwise_complete_and_constant(spark):
    a = series(spark, [1.0, 2, 4, 9], symbol="A", col="adjclose")
    b = series(spark, [1.0, 5, 3, None], symbol="B", col="adjclose")
    c = series(spark, [7.0, 7, 7, 7], symbol="C", col="adjclose")
    out = {(r.symbol_a, r.symbol_b): r for r in correlation.correlation_pairs(a.unionByName(b).unionByName(c)).collect()}
    assert out[("A", "B")].n_obs == 3
    assert round(out[("A", "B")].corr, 6) == 0.327327
    assert out[("A", "C")].corr is None and out[("B", "C")].corr is None


def test_correlation_blocks_agree_with_single_block(spark):
    rows = []
    for s in range(12):
        vals = [float((i * (s + 3)) % 17 + s) for i in range(30)]
        rows.append(series(spark, vals, symbol=f"S{s:02d}", col="adjclose"))
    bars = rows[0]
    for r in rows[1:]:
        bars = bars.unionByName(r)
    one = sorted(tuple(r) for r in correlation.correlation_pairs(bars, block_size=100).collect())
    many = sorted(tuple(r) for r in correlation.correlation_pairs(bars, block_size=3).collect())
    assert len(one) == 66
    assert [(a, b, n) for a, b, n, _ in one] == [(a, b, n) for a, b, n, _ in many]
    for (_, _, _, x), (_, _, _, y) in zip(one, many):
        assert (x is None and y is None) or abs(x - y) < 1e-12


def test_sma_proximity_screen(spark):
    rows = [("A", D0, c, 100.0, 1) for c in (100.0,)] + [("B", D0, 101.0, 100.0, 1), ("C", D0, 101.01, 100.0, 1)]
    df = spark.createDataFrame(rows, "symbol string, date date, close double, sma20 double, sma20_uptrend int")
    out = {r.symbol: r.passes_screen for r in screen.sma_screen(df).collect()}
    assert out == {"A": False, "B": True, "C": False}


def test_mean_impute_drops_empty_feature(spark):
    rows = [("T", D0, [1.0, None], "buy"), ("T", D0 + dt.timedelta(1), [None, None], "hold"),
            ("T", D0 + dt.timedelta(2), [3.0, None], "sell")]
    df = spark.createDataFrame(rows, "target string, date date, features array<double>, label string")
    out = ensemble.mean_impute(df).orderBy("date").collect()
    assert [r.features for r in out] == [[1.0], [2.0], [3.0]]


def test_exact_test_size(spark):
    df = series(spark, [float(i) for i in range(66)])
    out = splits.shuffled_split(df, 0.2)
    assert out.filter("is_test").count() == 14
    again = splits.shuffled_split(df.repartition(7).orderBy(F.rand(3)), 0.2)
    assert sorted(column(out.filter("is_test"), "date")) == sorted(column(again.filter("is_test"), "date"))


def test_three_way_vote_goes_to_buy(spark):
    df = spark.createDataFrame([("sell", "hold", "buy"), ("sell", "hold", "sell")], "a string, b string, c string")
    out = [r.v for r in df.select(ensemble.vote(F.col("a"), F.col("b"), F.col("c")).alias("v")).collect()]
    assert out == ["buy", "sell"]


def _payload_frames(spark, records, status=200, body=None):
    # Made-up constituent payload for the test.
    body = body if body is not None else json.dumps({"name": "IDX 3", "data": records})
    payloads = spark.createDataFrame(
        [(1, "IDX 3", "QSE", dt.datetime(2025, 1, 1), status, body)], INDEX_PAYLOADS
    )
    exchanges = spark.createDataFrame([("QSE", ".QS", "Made-up Exchange", "UTC", [])], EXCHANGES)
    return payloads, exchanges


def test_universe_drops_index_record_and_repeats(spark):
    recs = [{"symbol": "IDX 3"}, {"symbol": "AAA"}, {"symbol": "B&B"}, {"symbol": "AAA"}, {"symbol": None}, {"symbol": ""}]
    payloads, exchanges = _payload_frames(spark, recs)
    out = universe.universe(payloads, exchanges).orderBy("position").collect()
    assert [(r.position, r.symbol) for r in out] == [(1, "AAA.QS"), (2, "B&B.QS")]


@pytest.mark.parametrize(
    "body",
    [
        '{"name": "IDX 3", "data": [{"symbol": "AA', "<html>busy</html>", None,
        '{"data": [{"symbol": "AA"}]} trailing', '{"data": [{"symbol": "AA"}]}, "x": 1',
        '{"data": [{"symbol": "AA"}]}, "body": {"data": []}',
    ],
)
def test_bad_payloads_are_skipped(spark, body):
    payloads, exchanges = _payload_frames(spark, [], body=body)
    assert universe.universe(payloads, exchanges).count() == 0
    assert universe.constituents(payloads).count() == 0


def test_symbol_status_reasons(spark):
    listed = spark.createDataFrame([("NONE",), ("SHORT",), ("ONE",), ("OK",)], "symbol string")
    window = spark.createDataFrame(
        [("SHORT", D0), ("ONE", D0), ("OK", D0)], "symbol string, date date"
    )
    trainable = spark.createDataFrame(
        [("SHORT", D0, 1), ("ONE", D0, 0), ("ONE", D0 + dt.timedelta(1), 0), ("OK", D0, 0), ("OK", D0 + dt.timedelta(1), 1)],
        "symbol string, date date, label int",
    )
    scoring = spark.createDataFrame([("SHORT",), ("ONE",), ("OK",)], "symbol string")
    out = {r.symbol: r.status for r in screen.symbol_status(listed, window, trainable, scoring).collect()}
    assert out == {"NONE": "no_data", "SHORT": "too_short", "ONE": "single_class", "OK": "ok"}


def test_screen_window_warm_up_and_scoring_row(spark):
    closes = [100.0 + (i % 7) - (i % 3) for i in range(60)]
    df = series(spark, closes)
    for c in ("open", "high", "low", "adjclose"):
        df = df.withColumn(c, F.col("close"))
    df = df.withColumn("volume", F.lit(10).cast("bigint"))
    feats = indicators.with_features_and_labels(df)
    trainable = screen.drop_incomplete(feats)
    dates = column(trainable, "date")
    # Bars 50..55 (1-based) have all indicators and a known 5-bar future.
    assert dates == [D0 + dt.timedelta(days=i) for i in range(49, 55)]
    assert screen.scoring_rows(feats).first()["date"] == D0 + dt.timedelta(days=59)
    assert screen.last_labelled_rows(trainable).first()["date"] == D0 + dt.timedelta(days=54)


def test_infinities_and_date_numbers(spark):
    from barwise.functions.columns import date_number, replace_infinite

    df = spark.createDataFrame([(float("inf"), dt.date(1970, 1, 3)), (-float("inf"), D0), (1.5, D0)], "x double, d date")
    out = df.select(
        replace_infinite(F.col("x")).alias("a"), replace_infinite(F.col("x"), F.lit(0.0)).alias("b"), date_number(F.col("d")).alias("n")
    ).collect()
    assert [(r.a, r.b) for r in out] == [(None, 0.0), (None, 0.0), (1.5, 1.5)]
    assert out[0].n == 2.0


def test_mean_impute_fitted_on_training_rows(spark):
    rows = [("T", D0, [1.0], "buy", True), ("T", D0 + dt.timedelta(1), [None], "hold", True),
            ("T", D0 + dt.timedelta(2), [9.0], "sell", False)]
    df = spark.createDataFrame(rows, "target string, date date, features array<double>, label string, fit boolean")
    out = ensemble.mean_impute(df, fit_on="fit").orderBy("date").collect()
    assert [r.features for r in out] == [[1.0], [1.0], [9.0]]
