"""Multi-horizon returns and three-class buy / sell / hold labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.functions.columns import ieee_relative_change, relative_change
from barwise.operators.indicators import bar_window

HORIZONS = range(1, 8)
HORIZON_COLUMNS = [f"r{h}" for h in HORIZONS]
MOVE_THRESHOLD = 0.02


def horizon_returns(bars: DataFrame, price: str = "adjclose", key: str = "symbol") -> DataFrame:
    """``r1..r7``: ``(price h rows later - price) / price`` over the key's own rows.

    NULL when either price is NULL, the base price is 0, or fewer than ``h``
    later rows exist.
    """
    w = bar_window("asc", key=key)
    p = F.col(price)
    return bars.withColumns({f"r{h}": relative_change(F.lead(p, h).over(w), p) for h in HORIZONS})


def horizon_returns_ieee(panel: DataFrame, price: str = "adjclose", key: str = "symbol") -> DataFrame:
    """Horizon returns on a zero-filled panel with floating point semantics.

    A zero base gives +/-Infinity, and 0/0 as well as horizons past the
    last row give 0, the way a dense price matrix filled with zeros
    behaves.
    """
    w = bar_window("asc", key=key)
    p = F.col(price)
    cols = {}
    for h in HORIZONS:
        later = F.lead(p, h).over(w)
        change = ieee_relative_change(later, p)
        cols[f"r{h}"] = F.when(later.isNull() | F.isnan(change), F.lit(0.0)).otherwise(change)
    return panel.withColumns(cols)


def first_decisive_label(threshold: float = MOVE_THRESHOLD):
    """The first horizon beyond +/-threshold decides; NULL horizons are skipped."""
    decided = [
        F.when(F.col(c) > threshold, F.lit("buy")).when(F.col(c) < -threshold, F.lit("sell"))
        for c in HORIZON_COLUMNS
    ]
    return F.coalesce(*decided, F.lit("hold"))


def first_horizon_label(threshold: float = MOVE_THRESHOLD):
    """Only the next-row return counts; NULL gives hold."""
    r1 = F.col("r1")
    return F.when(r1 > threshold, "buy").when(r1 < -threshold, "sell").otherwise("hold")


def buy_sell_hold(returns: DataFrame, threshold: float = MOVE_THRESHOLD) -> DataFrame:
    """Label each row and flag it trainable when all seven horizons are known."""
    known = F.lit(True)
    for c in HORIZON_COLUMNS:
        known = known & F.col(c).isNotNull()
    return returns.withColumns(
        {"label": first_decisive_label(threshold), "trainable": known}
    )
