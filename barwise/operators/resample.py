"""Calendar resampling of each symbol's bars into fixed-width day buckets.

Buckets are left-closed and anchored at the symbol's first bar date:
bucket k covers ``[origin + k * width, origin + (k + 1) * width)``. Every
bucket from the first to the one holding the last bar is emitted, empty
ones with NULL prices and zero volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barwise.functions.columns import date_number

BUCKET_DAYS = 10


def resample_ohlc(bars: DataFrame, width_days: int = BUCKET_DAYS, price: str = "adjclose") -> DataFrame:
    """OHLC of ``price`` and summed volume per bucket, empty buckets included.

    Open and close come from the earliest and latest bars whose price is
    known; the ordering key is masked on NULL prices so those rows never
    win. Each bucket also emits the empty ones up to the next, so the bars are
    read once, and all steps share one hash partitioning by symbol.
    """
    origin = F.min("date").over(Window.partitionBy("symbol"))
    p = F.col(price)
    keyed = bars.select(
        "symbol",
        "date",
        p.alias("p"),
        "volume",
        origin.alias("origin"),
    ).withColumn("k", F.floor(F.datediff("date", "origin") / width_days).cast("int"))
    known_date = F.when(F.col("p").isNotNull(), F.col("date"))
    buckets = keyed.groupBy("symbol", "origin", "k").agg(
        F.min_by("p", known_date).alias("open"),
        F.max("p").alias("high"),
        F.min("p").alias("low"),
        F.max_by("p", known_date).alias("close"),
        F.sum("volume").alias("volume"),
    )
    following = F.lead("k", 1).over(Window.partitionBy("symbol").orderBy("k"))
    spans = buckets.withColumn("until", F.coalesce(following - 1, F.col("k")))
    filled = spans.select("*", F.explode(F.sequence("k", "until")).alias("at"))
    has_bars = F.col("at") == F.col("k")
    return filled.select(
        "symbol",
        F.date_add("origin", F.col("at") * width_days).alias("bucket_start"),
        *[F.when(has_bars, F.col(c)).alias(c) for c in ("open", "high", "low", "close")],
        F.coalesce(F.when(has_bars, F.col("volume")), F.lit(0)).cast("bigint").alias("volume"),
    )


def candlesticks(resampled: DataFrame) -> DataFrame:
    """Chart data of resampled bars: dates as day numbers, and whether the price rose in the bucket."""
    return resampled.select(
        "symbol",
        date_number(F.col("bucket_start")).alias("date_number"),
        "open",
        "high",
        "low",
        "close",
        "volume",
        (F.col("close") >= F.col("open")).alias("rising"),
    )


def first_buckets(resampled: DataFrame, n: int = 5) -> DataFrame:
    """Each symbol's first ``n`` buckets with their rank 1..n."""
    w = Window.partitionBy("symbol").orderBy("bucket_start")
    ranked = resampled.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
    return ranked.select(
        "symbol", "bucket_start", "rank", "open", "high", "low", "close", "volume"
    )
