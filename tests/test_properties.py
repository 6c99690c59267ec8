"""Properties of the operators on random series."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barwise.operators import correlation, indicators, resample

D0 = dt.date(2024, 1, 1)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

prices = st.lists(
    st.one_of(st.none(), st.floats(min_value=1.0, max_value=500.0, allow_nan=False)), min_size=1, max_size=60
)


def bars(spark, series: dict[str, list], col="close"):
    rows = [(s, D0 + dt.timedelta(days=i), v) for s, vals in series.items() for i, v in enumerate(vals)]
    return spark.createDataFrame(rows, f"symbol string, date date, {col} double")


def features(df):
    return {
        (r.symbol, r.date): tuple(r)[2:]
        for r in indicators.with_features(df).select("symbol", "date", "sma20", "sma50", "sma20_uptrend", "returns", "rsi").collect()
    }


@SETTINGS
@given(prices)
def test_rsi_stays_in_range(spark, values):
    out = features(bars(spark, {"A": values}))
    assert all(rsi is None or -1e-9 <= rsi <= 100 + 1e-9 for *_, rsi in out.values())


@SETTINGS
@given(prices, prices)
def test_later_bars_never_change_earlier_features(spark, values, more):
    short = features(bars(spark, {"A": values}))
    longer = features(bars(spark, {"A": values + more}))
    assert all(longer[k] == v for k, v in short.items())


@SETTINGS
@given(prices, prices)
def test_symbols_do_not_affect_each_other(spark, a, b):
    alone = features(bars(spark, {"A": a}))
    together = features(bars(spark, {"A": a, "B": b}))
    assert all(together[k] == v for k, v in alone.items())


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 90), st.integers(0, 1000)), min_size=1, max_size=40, unique_by=lambda t: t[0]))
def test_resampling_conserves_volume(spark, days):
    rows = [("A", D0 + dt.timedelta(days=d), float(d), v) for d, v in days]
    df = spark.createDataFrame(rows, "symbol string, date date, adjclose double, volume bigint")
    total = resample.resample_ohlc(df).agg(F.sum("volume")).first()[0]
    assert total == sum(v for _, v in days)


@SETTINGS
@given(prices, prices)
def test_correlation_ignores_symbol_names(spark, a, b):
    n = min(len(a), len(b))
    one = correlation.correlation_pairs(bars(spark, {"A": a[:n], "B": b[:n]}, "adjclose")).first()
    two = correlation.correlation_pairs(bars(spark, {"Z": a[:n], "B": b[:n]}, "adjclose")).first()
    assert one.n_obs == two.n_obs
    assert (one.corr is None and two.corr is None) or abs(one.corr - two.corr) < 1e-12
    assert one.corr is None or -1.0 <= one.corr <= 1.0
