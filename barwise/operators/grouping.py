"""Spreading CPU-heavy grouped work over all task slots.

Model fitting costs much more CPU per byte than scans or joins, so the
shuffle in front of a grouped map is tiny while its groups are slow.
Adaptive execution sizes partitions by bytes and would fold such a shuffle
into a handful of tasks; an explicit hash repartition by the group key
keeps one partition per task slot (adaptive execution leaves a numbered
repartition alone) and is reused by the grouped map without another shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def task_slots(df: DataFrame) -> int:
    """Partitions for grouped model work: four per task slot, at least the shuffle width.

    Under dynamic allocation a cluster can start with few slots; the shuffle
    width then keeps the work spread for the executors that join later.
    The count differs from the session's shuffle width on purpose: an
    upstream shuffle on the same key with the same count would make the
    repartition look redundant, and the optimizer would drop it together
    with its protection against coalescing.
    """
    spark = df.sparkSession
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    try:
        slots = spark.sparkContext.defaultParallelism
    except Exception:  # sessions without a local SparkContext
        slots = shuffle
    n = max(4 * slots, shuffle)
    return n + 1 if n == shuffle else n


def spread_by(df: DataFrame, *keys: str) -> DataFrame:
    """Hash-partition ``df`` by ``keys`` into several partitions per task slot."""
    return df.repartition(task_slots(df), *keys)
