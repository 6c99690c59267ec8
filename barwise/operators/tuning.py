"""How settings of the price screen would have done, year by year.

A bar is a signal when its close lies above its average, above the close of as
many bars before, and not too far from the average. A larger allowed distance
only adds signals, so each signal is counted once, at the smallest distance
that lets it pass, and the few counts are summed up afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.operators.indicators import bar_window, forward_return, sma

SMA_DAYS = (10, 20, 50, 100, 200)
MAX_DISTANCES = (0.005, 0.01, 0.02, 0.05)
HOLD_DAYS = (1, 5, 20)
HIT = 0.02


def screen_tuning(bars: DataFrame) -> DataFrame:
    """One row for each calendar year and setting: signals, their mean return and share of hits, and all bars' return.

    A return runs from the bar to ``hold_days`` bars later. Signals without a
    return do not count.
    """
    w, close = bar_window(), F.col("close")
    signals = []
    for days in SMA_DAYS:
        average = F.round(sma(close, days, w), 6)
        gap = F.round(F.try_divide(close - average, average), 6)
        above = (close > average) & (close > F.lag(close, days).over(w))
        signals.append(F.struct(F.lit(days).alias("sma_days"), F.when(above, gap).alias("gap")))
    returns = [f"return_{days}" for days in HOLD_DAYS]
    rows = bars.select(
        F.year("date").alias("year"), F.array(*signals).alias("signals"),
        *(forward_return(close, w, days).alias(name) for days, name in zip(HOLD_DAYS, returns)),
    )
    passes = F.coalesce(*(F.when(F.col("signal.gap") <= limit, F.lit(limit)) for limit in MAX_DISTANCES))
    found = rows.select("year", *returns, F.explode("signals").alias("signal"))
    found = found.select("year", "signal.sma_days", passes.alias("least"), *returns).filter("least is not null")
    figures = F.array(*(
        F.struct(
            F.lit(days).alias("hold_days"),
            F.count(name).alias("n"),
            F.sum(name).alias("total"),
            F.count(F.when(F.col(name) > HIT, 1)).alias("hits"),
        )
        for days, name in zip(HOLD_DAYS, returns)
    ))
    counts = found.groupBy("year", "sma_days", "least").agg(figures.alias("figures"))
    counts = counts.select("year", "sma_days", "least", F.inline("figures"))
    means = F.array(*(
        F.struct(F.lit(days).alias("hold_days"), F.avg(name).alias("all_bars_return"))
        for days, name in zip(HOLD_DAYS, returns)
    ))
    settings = rows.groupBy("year").agg(means.alias("means")).select("year", F.inline("means"))
    for name, values in (("sma_days", SMA_DAYS), ("max_distance", MAX_DISTANCES)):
        settings = settings.withColumn(name, F.explode(F.array(*map(F.lit, values))))
    keys = ["year", "sma_days", "hold_days"]
    joined = settings.join(counts, keys, "left")
    counted = F.col("least") <= F.col("max_distance")
    n = F.coalesce(F.sum(F.when(counted, F.col("n"))), F.lit(0))
    return joined.groupBy("year", "sma_days", "max_distance", "hold_days").agg(
        n.alias("n_signals"),
        F.try_divide(F.sum(F.when(counted, F.col("total"))), n).alias("mean_return"),
        F.try_divide(F.sum(F.when(counted, F.col("hits"))), n).alias("hit_rate"),
        F.first("all_bars_return").alias("all_bars_return"),
    )
