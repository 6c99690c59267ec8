"""Adjusted prices on one basis across deliveries.

A provider restates adjusted closes when a dividend or split happens, but a
delivery only restates the dates that it covers. Older bars keep the basis of
their time, so a return across that edge would hold a false jump. The dates
that two successive deliveries share show by how much the basis moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.operators.ingest import normalize_feed


def adjusted_history(feed: DataFrame) -> DataFrame:
    """Every bar's adjusted close, brought to the basis of its symbol's newest delivery.

    A delivery's step is the median ratio of its adjusted closes to those of
    the delivery before it, over the dates with a positive price in both; 1
    without such dates. A bar's factor is the product of all steps after the
    delivery that it comes from. Prices are compared within (symbol, date), so
    a symbol with much of the feed is spread over many tasks; only its list of
    deliveries is ordered as a whole.
    """
    rows = (
        normalize_feed(feed)
        .select("symbol", "date", "adjclose", "fetch_id", "fetched_at")
        .dropDuplicates(["symbol", "date", "fetch_id"])
    )
    in_order = Window.partitionBy("symbol").orderBy("fetched_at", "fetch_id")
    numbered = (
        rows.select("symbol", "fetch_id", "fetched_at").distinct()
        .select("symbol", "fetch_id", F.row_number().over(in_order).alias("n"))
    )
    shown = rows.drop("fetched_at").join(numbered, ["symbol", "fetch_id"])
    by_date = Window.partitionBy("symbol", "date").orderBy("n")
    earlier = F.lag("adjclose").over(by_date)
    comparable = (F.lag("n").over(by_date) == F.col("n") - 1) & (earlier > 0) & (F.col("adjclose") > 0)
    compared = shown.select(
        "symbol", "date", "n", "adjclose",
        F.when(comparable, F.try_divide("adjclose", earlier)).alias("ratio"),
        F.lead("n").over(by_date).isNull().alias("is_current"),
    )
    steps = compared.groupBy("symbol", "n").agg(F.coalesce(F.median("ratio"), F.lit(1.0)).alias("step"))
    later = Window.partitionBy("symbol").orderBy(F.desc("n")).rowsBetween(Window.unboundedPreceding, -1)
    factors = steps.select("symbol", "n", F.coalesce(F.product("step").over(later), F.lit(1.0)).alias("factor"))
    return compared.filter("is_current").join(factors, ["symbol", "n"]).select(
        "symbol", "date", "adjclose", "factor", (F.col("adjclose") * F.col("factor")).alias("adjusted_close")
    )
