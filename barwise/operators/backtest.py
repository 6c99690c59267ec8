"""Replaying the buy screen at past dates, with only what was known then.

Indicators are worked out once, over each symbol's whole history. A row is
complete in a trailing window exactly when all bars that its longest average
looks back on lie in that window, and then its indicators are the same there.
Complete rows are dealt to the screening dates in whose windows they are, so one
job computes all of them. Prices after a screening date enter only the return
that is measured for it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.operators import per_symbol, screen, splits
from barwise.operators.indicators import HORIZON, SMA_LONG, bar_window, with_features_and_labels

FIRST_AS_OF = dt.date(2021, 6, 30)

#: What tells one screen's rows from another's.
_SCREEN = ["as_of"]


def deal_to_windows(
    bars: DataFrame, first: dt.date, last: dt.date, lookback_days: int = screen.LOOKBACK_DAYS
) -> DataFrame:
    """One row for each bar and month end ``as_of`` with ``as_of - lookback_days < date <= as_of``."""
    newest = F.date_add("date", lookback_days - 1)
    months = F.sequence(F.trunc("date", "month"), F.trunc(newest, "month"), F.expr("interval 1 month"))
    dealt = bars.withColumn("as_of", F.explode(F.transform(months, F.last_day)))
    return dealt.filter(F.col("as_of").between(F.lit(first), F.lit(last)) & (F.col("as_of") <= newest))


def walk_forward(
    bars: DataFrame, first: dt.date = FIRST_AS_OF, last: dt.date = screen.AS_OF, test_fraction: float = 0.2
) -> DataFrame:
    """The screen at every month end from ``first`` to ``last``: one row for each symbol that it could score.

    ``confidence`` comes from a forest trained on the window's rows; it is null
    for symbols that do not pass the price screen, and for those whose training
    rows all have one label. ``realized_return`` is what the close gained over
    the bars after the scored one, null while they are not known.
    """
    order = bar_window()
    rows = with_features_and_labels(bars).withColumns({
        "since": F.lag("date", SMA_LONG - 1).over(order), "decided": F.lead("date", HORIZON).over(order),
    })
    rows = rows.filter(screen.complete_features()).withColumn("realized_return", F.col("future_returns")).checkpoint()
    window = deal_to_windows(rows, first, last).filter(F.col("since") > F.date_sub("as_of", screen.LOOKBACK_DAYS))
    kept = [*_SCREEN, "returns", "rsi", "realized_return"]
    scored = screen.sma_screen(screen.scoring_rows(window, _SCREEN), keep=kept).checkpoint()
    passing = scored.filter("passes_screen").withColumnRenamed("closing_date", "date")
    # Only what passes is trained: a forest depends on the rows of its own window alone.
    known = window.filter(F.col("decided") <= F.col("as_of")).join(passing, [*_SCREEN, "symbol"], "left_semi")
    trainable = splits.shuffled_split(screen.drop_incomplete(known), test_fraction, within=_SCREEN)
    forests = per_symbol.forest_predictions(trainable.filter("not is_test"), passing, within=_SCREEN)
    confidence = forests.select(*_SCREEN, "symbol", F.col("prob_up").alias("confidence"))
    return scored.join(confidence, [*_SCREEN, "symbol"], "left").select(
        "as_of", "symbol", "closing_date", "close", "passes_screen", "confidence",
        F.coalesce(F.col("confidence") > 0.5, F.lit(False)).alias("signal"), "realized_return",
    )


def summary(results: DataFrame) -> DataFrame:
    """Per month end: number of signals, and the mean realized return of the signals and of all rows."""
    return results.groupBy("as_of").agg(
        F.count_if("signal").alias("signals"),
        F.avg(F.when(F.col("signal"), F.col("realized_return"))).alias("signal_return"),
        F.avg("realized_return").alias("mean_return"),
    )
