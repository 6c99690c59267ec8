"""Monthly returns of each index's industries, by the lists of their time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import ratio_minus_one
from barwise.operators.universe import good_lists

FIRST_MONTH = dt.date(2021, 1, 1)
LAST_MONTH = dt.date(2025, 12, 1)


def monthly_members(payloads: DataFrame, exchanges: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """(index_name, month, symbol, industry): who was listed when each month began.

    A payload counts for the months that begin after it and not after the next
    one. A symbol listed twice has the industry of its first record.
    """
    good = good_lists(payloads)
    in_order = Window.partitionBy("index_name").orderBy("fetched_at", "payload_id")
    # The lists themselves stay out of the sort.
    times = good.select("payload_id", F.lead("fetched_at").over(in_order).alias("next_at"))
    months = F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("interval 1 month")))
    valid = good.join(times, "payload_id").withColumn("month", months).filter(
        (F.col("fetched_at") < F.col("month")) & (F.col("next_at").isNull() | (F.col("next_at") >= F.col("month")))
    )
    records = valid.select("index_name", "exchange_code", "month", F.posexplode("data").alias("pos", "record"))
    code = F.col("record.symbol")
    records = records.filter((code != "") & (code != F.col("index_name")))
    firsts = records.groupBy("index_name", "exchange_code", "month", code.alias("code")).agg(
        F.min_by("record.meta.industry", "pos").alias("industry")
    )
    suffixes = F.broadcast(exchanges.select("exchange_code", "suffix"))
    return firsts.join(suffixes, "exchange_code").select(
        "index_name", "month", F.concat("code", "suffix").alias("symbol"), "industry"
    )


def monthly_returns(prices: DataFrame) -> DataFrame:
    """(symbol, month, ret): a month's last known price against the last one before the month."""
    priced = prices.filter("price is not null").groupBy("symbol", F.trunc("date", "month").alias("month"))
    last = priced.agg(F.max_by("price", "date").alias("price"))
    before = F.lag("price").over(Window.partitionBy("symbol").orderBy("month"))
    return last.select("symbol", "month", ratio_minus_one(F.col("price"), before).alias("ret"))


def sector_performance(members: DataFrame, returns: DataFrame) -> DataFrame:
    """Members, mean return and return above the whole index, by index, month and industry."""
    sums = members.join(returns, ["symbol", "month"], "left").groupBy("index_name", "month", "industry").agg(
        F.count(F.lit(1)).alias("n_members"), F.count("ret").alias("n_priced"), F.sum("ret").alias("total")
    )
    index = Window.partitionBy("index_name", "month")
    mean = F.try_divide("total", "n_priced")
    whole = F.try_divide(F.sum("total").over(index), F.sum("n_priced").over(index))
    return sums.select(
        "index_name", "month", "industry", "n_members", "n_priced",
        mean.alias("mean_return"), (mean - whole).alias("excess_return"),
    )
