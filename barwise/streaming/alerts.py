"""Screening every delivery as it lands, with an alert when a symbol newly passes.

A delivery is screened on its own rows. Its outcome is stored by the month of
its fetch, and a month's outcomes are worked out anew when more rows of it land.
Whether an outcome is an alert depends on the symbol's delivery before it, by
fetch time; so a late landing can change the one after it, and alerts are
derived from the stored outcomes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.operators import screen
from barwise.operators.indicators import with_features_and_labels
from barwise.operators.ingest import normalize_feed
from barwise.schemas import BARS
from barwise.streaming.batches import read_newest, read_touched, write_batch
from barwise.streaming.upsert import feed_stream

OUTCOMES = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("closing_date", T.DateType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("passes_screen", T.BooleanType()),
])


def screen_deliveries(rows: DataFrame) -> DataFrame:
    """The price screen's outcome for each delivery that has a complete row; repeated rows count once."""
    delivery = ["fetch_id", "symbol"]
    # Dealt out by delivery once: the steps below need no further shuffle.
    rows = rows.select(*BARS.names).repartition(*delivery).dropDuplicates([*delivery, "date"])
    rows = rows.withColumn("fetched_at", F.max("fetched_at").over(Window.partitionBy(*delivery)))
    scored = screen.scoring_rows(with_features_and_labels(rows, key=delivery), ["fetch_id"])
    return screen.sma_screen(scored, keep=["fetch_id", "fetched_at"]).select(*OUTCOMES.names)


def merge_deliveries(feed_rows: DataFrame, batch: int, root: str) -> None:
    """Store a batch of feed rows and renew the outcomes of the fetch months that it touches."""
    month = F.date_format("fetched_at", "yyyy-MM")
    write_batch(normalize_feed(feed_rows), f"{root}/deliveries", batch, month)
    stored = read_touched(feed_rows.sparkSession, f"{root}/deliveries", BARS, batch)
    write_batch(screen_deliveries(stored), f"{root}/outcomes", batch, month)


def with_alerts(outcomes: DataFrame) -> DataFrame:
    """Add ``is_alert``: the delivery passes and the symbol's one before it does not, or there is none."""
    before = F.lag("passes_screen", 1, False).over(Window.partitionBy("symbol").orderBy("fetched_at", "fetch_id"))
    return outcomes.withColumn("is_alert", F.col("passes_screen") & ~before)


def run_alerts(spark: SparkSession, landing_dir: str, root: str, files_per_trigger: int = 16) -> DataFrame:
    """Screen everything that has landed since the last run, and return all outcomes with their alerts.

    The alerts alone are written to ``root``/alerts.
    """
    query = (
        feed_stream(spark, landing_dir, files_per_trigger)
        .writeStream.foreachBatch(lambda rows, batch: merge_deliveries(rows, batch, root))
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    outcomes = with_alerts(read_newest(spark, f"{root}/outcomes", OUTCOMES))
    outcomes.filter("is_alert").write.mode("overwrite").parquet(f"{root}/alerts")
    return outcomes
