"""Every version of every bar, kept current from the feed as a stream.

A bar is delivered again and again, and sometimes differently. Its versions say
what the provider showed from when to when. They follow from the bar's
deliveries alone, so each micro-batch stores its deliveries and works out anew
the versions of the quarters that they touch, usually the newest two or three.
A delivery that lands late thus takes the place that its fetch time gives it.

Deliveries and versions are only ever added to; a quarter's versions are those
of its newest batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.operators.ingest import normalize_feed
from barwise.schemas import BARS, VALUE_COLUMNS
from barwise.streaming.batches import placed, read_newest, read_touched, write_batch, write_placed
from barwise.streaming.upsert import feed_stream

VERSIONS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("version", T.IntegerType()),
    T.StructField("valid_from", T.TimestampType()),
    T.StructField("valid_to", T.TimestampType()),
    *(BARS[name] for name in VALUE_COLUMNS),
])


def bar_versions(deliveries: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Versions of each bar from its deliveries, which may repeat.

    Of deliveries fetched at one time the one with the largest id counts.
    Neighbouring ones with equal values, nulls included, are one version.
    ``within`` names columns that a bar's deliveries share; they are kept.
    """
    values = F.struct(*VALUE_COLUMNS)
    shown = deliveries.groupBy(*within, "symbol", "date", "fetched_at").agg(F.max_by(values, "fetch_id").alias("shown"))
    bar = Window.partitionBy(*within, "symbol", "date").orderBy("fetched_at")
    before = F.lag("shown").over(bar)
    changed = shown.withColumn("new", before.isNull() | ~before.eqNullSafe(F.col("shown"))).filter("new")
    return changed.select(
        *within, "symbol", "date", F.row_number().over(bar).alias("version"), F.col("fetched_at").alias("valid_from"),
        F.lead("fetched_at").over(bar).alias("valid_to"), "shown.*",
    )


def merge_deliveries(feed_rows: DataFrame, batch: int, root: str) -> None:
    """Store a batch of feed rows and renew the versions of the quarters that it touches."""
    quarter = F.concat_ws("-", F.year("date"), F.quarter("date"))
    write_batch(normalize_feed(feed_rows), f"{root}/deliveries", batch, quarter)
    stored = read_touched(feed_rows.sparkSession, f"{root}/deliveries", BARS, batch)
    # Placed first, the deliveries are shuffled once, and their versions not at all.
    write_placed(bar_versions(placed(stored, quarter), ["part", "share"]), f"{root}/versions", batch)


def read_history(spark: SparkSession, root: str) -> DataFrame:
    """The versions as of the last batch."""
    return read_newest(spark, f"{root}/versions", VERSIONS)


def run_history(spark: SparkSession, landing_dir: str, root: str, files_per_trigger: int = 16) -> DataFrame:
    """Take in everything that has landed since the last run, then return the table."""
    query = (
        feed_stream(spark, landing_dir, files_per_trigger)
        .writeStream.foreachBatch(lambda rows, batch: merge_deliveries(rows, batch, root))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_history(spark, root)
