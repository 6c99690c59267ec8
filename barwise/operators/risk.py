"""Risk of each symbol: volatility, market beta, and the deepest fall with its recovery."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import ratio_minus_one
from barwise.operators.indicators import bar_window


def risk_report(prices: DataFrame) -> DataFrame:
    """One row per symbol from (symbol, date, price); bars without a price stay in the order of bars.

    The market's return on a date is the mean of all symbols' returns. It is a
    table of dates, joined back by adaptive execution's choice. Everything else
    of a symbol comes from one sorted pass over its bars. Of equal falls the
    earliest counts. Without a fall there are no dates.
    """
    bars = bar_window()
    so_far = F.max("price").over(bars)
    rows = prices.withColumns({
        "ret": ratio_minus_one(F.col("price"), F.lag("price").over(bars)),
        "peak": so_far,
        "fall": ratio_minus_one(F.col("price"), so_far),
    }).checkpoint()
    market = rows.groupBy("date").agg(F.avg("ret").alias("market"))
    returns = rows.join(market, "date").filter("ret is not null").groupBy("symbol").agg(
        F.count("ret").alias("n_returns"),
        F.stddev_samp("ret").alias("volatility"),
        F.try_divide(F.covar_samp("ret", "market"), F.var_samp("market")).alias("beta"),
    )
    top_date = F.max(F.when(F.col("price") == F.col("peak"), F.col("date"))).over(bars)
    known = F.when(F.col("fall").isNotNull(), F.struct("fall", "date", "top_date", "peak"))
    falls = rows.withColumn("top_date", top_date).withColumn("low", F.min(known).over(Window.partitionBy("symbol")))
    recovered = (F.col("date") > F.col("low.date")) & (F.col("price") >= F.col("low.peak"))
    deepest = falls.groupBy("symbol").agg(
        F.first("low").alias("low"), F.min(F.when(recovered, F.col("date"))).alias("recovery_date")
    )

    def if_fallen(name: str):
        return F.when(F.col("low.fall") < 0, F.col(name))

    return deepest.join(returns, "symbol", "left").select(
        "symbol",
        F.coalesce("n_returns", F.lit(0)).cast("bigint").alias("n_returns"),
        "volatility",
        "beta",
        F.col("low.fall").alias("max_drawdown"),
        if_fallen("low.top_date").alias("peak_date"),
        if_fallen("low.date").alias("trough_date"),
        if_fallen("recovery_date").alias("recovery_date"),
    )
