"""Technical indicators over each symbol's bars, as window expressions.

A "row" is one bar of the symbol, not a calendar day. Every expression
shares one window partitioned by symbol and ordered by date, so the whole
feature table plans as one exchange on ``symbol`` and one sort. Partitions
stay small: a symbol has at most one bar per calendar date.

``order="desc"`` reproduces the newest-first row order in which the
original screen applied these operators, so "previous" means the next
later bar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barwise.functions.columns import ratio_minus_one

SMA_SHORT = 20
SMA_LONG = 50
RSI_WINDOW = 14

#: Bars after a row that decide its label.
HORIZON = 5


def bar_window(order: str = "asc", key: str | Sequence[str] = "symbol", time: str = "date") -> WindowSpec:
    """The per-symbol window in time order, or newest first for ``desc``."""
    if order not in ("asc", "desc"):
        raise ValueError("order must be 'asc' or 'desc'")
    by = F.col(time).asc() if order == "asc" else F.col(time).desc()
    return Window.partitionBy(*([key] if isinstance(key, str) else key)).orderBy(by)


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """This row and the ``n - 1`` rows before it."""
    return w.rowsBetween(1 - n, Window.currentRow)


def sma(c: Column, n: int, w: WindowSpec) -> Column:
    """Mean of the last ``n`` values; NULL unless all ``n`` exist and are non-null."""
    frame = trailing(w, n)
    return F.when(F.count(c).over(frame) == n, F.avg(c).over(frame))


def price_delta(c: Column, w: WindowSpec) -> Column:
    """This value minus the previous row's value."""
    return c - F.lag(c).over(w)


def gains_losses(c: Column, w: WindowSpec, n: int = RSI_WINDOW) -> tuple[Column, Column]:
    """Simple ``n``-row means of gains and of losses; a NULL delta counts as 0.

    Both are NULL until the symbol has ``n`` rows.
    """
    delta = price_delta(c, w)
    gain = F.when(delta > 0, delta).otherwise(F.lit(0.0))
    loss = F.when(delta < 0, -delta).otherwise(F.lit(0.0))
    frame = trailing(w, n)
    warm = F.count(F.lit(1)).over(frame) == n
    return F.when(warm, F.avg(gain).over(frame)), F.when(warm, F.avg(loss).over(frame))


def rsi(c: Column, w: WindowSpec, n: int = RSI_WINDOW) -> Column:
    """Relative strength index from simple means: ``100 * gain / (gain + loss)``.

    Equal to ``100 - 100 / (1 + gain / loss)``; 100 with no losses, 0 with no
    gains, NULL when both means are 0 or during warm-up.
    """
    gain, loss = gains_losses(c, w, n)
    return F.try_divide(F.lit(100.0) * gain, gain + loss)


def sma_uptrend(c: Column, w: WindowSpec, n: int = SMA_SHORT) -> Column:
    """1 when the ``n``-row average rose strictly from the previous row, else 0.

    Both averages exist exactly when the last ``n + 1`` values are present,
    and the average rose exactly when the newest value exceeds the one that
    left the frame, which avoids comparing two rounded means.
    """
    complete = F.count(c).over(trailing(w, n + 1)) == n + 1
    rising = c > F.lag(c, n).over(w)
    return F.when(complete & rising, F.lit(1)).otherwise(F.lit(0))


def simple_return(c: Column, w: WindowSpec) -> Column:
    """``value / previous value - 1``; NULL on gaps and on a zero previous value."""
    return ratio_minus_one(c, F.lag(c).over(w))


def forward_return(c: Column, w: WindowSpec, k: int = HORIZON) -> Column:
    """``value k rows later / value - 1``; NULL on the last ``k`` rows."""
    return ratio_minus_one(F.lead(c, k).over(w), c)


def with_features(
    bars: DataFrame, order: str = "asc", price: str = "close", key: str | Sequence[str] = "symbol"
) -> DataFrame:
    """Bars plus sma20, sma50, sma20_uptrend, returns and rsi."""
    w = bar_window(order, key)
    c = F.col(price)
    return bars.withColumns(
        {
            "sma20": sma(c, SMA_SHORT, w),
            "sma50": sma(c, SMA_LONG, w),
            "sma20_uptrend": sma_uptrend(c, w, SMA_SHORT),
            "returns": simple_return(c, w),
            "rsi": rsi(c, w),
        }
    )


def with_labels(
    bars: DataFrame,
    order: str = "asc",
    price: str = "close",
    horizon: int = HORIZON,
    threshold: float = 0.02,
    key: str | Sequence[str] = "symbol",
) -> DataFrame:
    """Bars plus future_returns, the 0/1 label and the trainable flag.

    The label is 1 when the forward return is strictly above ``threshold``;
    an unknown future gives 0 and ``trainable = false``.
    """
    w = bar_window(order, key)
    fwd = forward_return(F.col(price), w, horizon)
    return bars.withColumn("future_returns", fwd).withColumns(
        {
            "label": F.when(F.col("future_returns") > threshold, F.lit(1)).otherwise(F.lit(0)),
            "trainable": F.col("future_returns").isNotNull(),
        }
    )


def with_features_and_labels(
    bars: DataFrame, order: str = "asc", price: str = "close", key: str | Sequence[str] = "symbol"
) -> DataFrame:
    """Feature table and labels in one pass over the same window.

    ``key`` names what separates one series from the next: the symbol, or more
    columns where a symbol's bars appear in several windows.
    """
    return with_labels(with_features(bars, order, price, key), order, price, key=key)
