"""Keeping the bars table current from the feed as a stream.

Landed feed files are read as a file stream in arrival order; every
micro-batch is merged into the bars table with the batch merge rule (a
stored bar is replaced only by a later delivery). There is no watermark:
a delivery landing weeks late still competes on its fetch time, and since
the merge keeps a maximum, replaying a micro-batch after a restart from
the checkpoint changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barwise.operators import merge
from barwise.schemas import PRICE_FEED
from barwise.sources import bars_table


def feed_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int = 4) -> DataFrame:
    """The landed feed files as a stream, oldest files first.

    By default a file source skips files much older than the newest one; here
    files copied with their old times must count too, so no age is too high.
    """
    return (
        spark.readStream.schema(PRICE_FEED)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .option("maxFileAge", "36500d")
        .parquet(landing_dir)
    )


def start_upsert(
    spark: SparkSession,
    landing_dir: str,
    table_root: str,
    checkpoint_dir: str,
    files_per_trigger: int = 4,
    available_now: bool = True,
    processing_time: str | None = None,
):
    """Start the stream that upserts each micro-batch into ``table_root``.

    With ``available_now`` the query processes everything landed so far in
    micro-batches and stops; otherwise it runs on ``processing_time``.
    """

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        merge.merge_feed_rows(batch.sparkSession, table_root, batch)

    writer = (
        feed_stream(spark, landing_dir, files_per_trigger)
        .writeStream.foreachBatch(merge_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_upsert(
    spark: SparkSession, landing_dir: str, table_root: str, checkpoint_dir: str, files_per_trigger: int = 4
) -> DataFrame:
    """Consume everything landed so far, then return the table's rows."""
    query = start_upsert(spark, landing_dir, table_root, checkpoint_dir, files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return bars_table.read_bars(spark, table_root)
