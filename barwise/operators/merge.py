"""Upserting newly landed feed rows into the bars table.

The merge rule is the ingest rule: per (symbol, date) the row of the
highest (fetched_at, fetch_id) wins. Because that is a maximum, merging is
idempotent and order-free: replaying a batch, or landing rows late, gives
the table a full rebuild would give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.operators.ingest import BAR_COLUMNS, best_delivery, normalize_feed
from barwise.sources import bars_table


def improving_rows(existing: DataFrame, batch_best: DataFrame) -> DataFrame:
    """Batch rows that are new keys or outrank the stored row of their key."""
    stored = existing.select(
        "symbol", "date", F.struct("fetched_at", "fetch_id").alias("stored_rank")
    )
    joined = batch_best.join(stored, ["symbol", "date"], "left")
    return joined.filter(
        F.col("stored_rank").isNull()
        | (F.struct("fetched_at", "fetch_id") > F.col("stored_rank"))
    ).select(*BAR_COLUMNS)


def merge_feed_rows(spark: SparkSession, root: str, feed_rows: DataFrame) -> bool:
    """Upsert raw feed rows into the table at ``root``; True when it changed.

    Only buckets of the table with an improving row are rewritten, from their
    stored rows and the batch; a batch with nothing new commits nothing, so a
    rerun is a no-op. The few numbers of the batch's buckets select the stored
    files to read; names of symbols never leave Spark's tasks.
    """
    batch_best = best_delivery(normalize_feed(feed_rows)).persist()
    try:
        version = bars_table.current_version(spark, root)
        existing = bars_table.read_buckets(spark, root, version, _buckets(batch_best))
        touched = _buckets(improving_rows(existing, batch_best))
        if not touched:
            return False
        stored = bars_table.read_buckets(spark, root, version, touched)
        batch = batch_best.filter(bars_table.bucket().isin(touched))
        bars_table.replace_buckets(spark, root, best_delivery(stored.unionByName(batch)), version)
        return True
    finally:
        batch_best.unpersist()


def _buckets(rows: DataFrame) -> list[int]:
    return [r["bucket"] for r in rows.select(bars_table.bucket().alias("bucket")).distinct().collect()]
