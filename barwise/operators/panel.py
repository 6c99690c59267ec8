"""Cross-asset price panels in long form.

A panel has one cell per (time, symbol) over all panel times and all panel
symbols. Times are either calendar dates (aligned on date) or each
symbol's bar number (aligned on position, the way a row-number join lines
series up). The grid is generated per symbol from a range of times and an
equi-join, never by a cross join; only two scalars, the bounds of the time
range, reach the driver. A list of symbols is short but its grid is long, so
the symbols are dealt out over all tasks first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import ratio_minus_one
from barwise.operators.grouping import spread_by


def _bounds(df: DataFrame, col: str):
    row = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).collect()[0]
    return row["lo"], row["hi"]


def date_panel(listed_bars: DataFrame, value: str = "adjclose", extra: tuple[str, ...] = ()) -> DataFrame:
    """(date, symbol, value): every panel date times every panel symbol.

    Panel dates are the dates on which at least one panel symbol has a bar.
    A cell holds the symbol's value on that date, NULL without a bar.
    """
    cells = listed_bars.select("symbol", "date", value, *extra)
    dates = cells.select("date").distinct()
    symbols = cells.select("symbol").distinct()
    lo, hi = _bounds(dates, "date")
    if lo is None:
        return cells.select("date", "symbol", value, *extra).limit(0)
    days = F.explode(F.sequence(F.lit(lo), F.lit(hi), F.expr("INTERVAL 1 DAY")))
    grid = spread_by(symbols, "symbol").select("symbol", days.alias("date"))
    # Calendar days are few. Sizes are estimated before symbols are multiplied by them, so the choice is not left to Spark.
    grid = grid.join(F.broadcast(dates), "date")
    return grid.join(cells, ["symbol", "date"], "left").select("date", "symbol", value, *extra)


def bar_numbers(listed_bars: DataFrame) -> DataFrame:
    """Bars with ``t``, the zero-based bar number of the symbol in date order."""
    w = Window.partitionBy("symbol").orderBy("date")
    return listed_bars.withColumn("t", (F.row_number().over(w) - 1).cast("bigint"))


def positional_panel(listed_bars: DataFrame, value: str = "adjclose") -> DataFrame:
    """(t, symbol, value) for t = 0 .. the longest series' last bar number."""
    numbered = bar_numbers(listed_bars).select("symbol", "t", value)
    symbols = numbered.select("symbol").distinct()
    _, t_max = _bounds(numbered, "t")
    if t_max is None:
        return numbered.select("t", "symbol", value).limit(0)
    grid = spread_by(symbols, "symbol").select("symbol", F.explode(F.sequence(F.lit(0), F.lit(int(t_max)))).alias("t"))
    grid = grid.withColumn("t", F.col("t").cast("bigint"))
    return grid.join(numbered, ["symbol", "t"], "left").select("t", "symbol", value)


def zero_fill(panel: DataFrame, value: str = "adjclose") -> DataFrame:
    """Missing cells become 0.0."""
    return panel.withColumn(value, F.coalesce(F.col(value), F.lit(0.0)))


def with_bar_returns(listed_bars: DataFrame, value: str = "adjclose") -> DataFrame:
    """Bars plus ``ret``: value over the previous bar's value minus 1."""
    w = Window.partitionBy("symbol").orderBy("date")
    return listed_bars.withColumn("ret", ratio_minus_one(F.col(value), F.lag(value).over(w)))


def return_panel(listed_bars: DataFrame, value: str = "adjclose") -> DataFrame:
    """(date, symbol, ret) on the date panel; NULL where the cell has no bar."""
    panel = date_panel(with_bar_returns(listed_bars, value), value="ret")
    return panel.select("date", "symbol", "ret")


def panel_symbol_count(panel: DataFrame) -> DataFrame:
    """Number of distinct symbols in a panel."""
    return panel.agg(F.count_distinct("symbol").cast("bigint").alias("n_symbols"))


def wide_panel(panel: DataFrame, time: str = "date", value: str = "adjclose") -> DataFrame:
    """One row per time with ``values``: an array with every symbol's value in ascending symbol order, for export only.

    A column for each symbol would make the query plan grow with the symbols.
    """
    ordered = F.array_sort(F.collect_list(F.struct("symbol", value)))
    return panel.groupBy(time).agg(F.transform(ordered, lambda cell: cell.getField(value)).alias("values"))
