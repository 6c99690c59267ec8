"""Exact-size train / test splits per group.

The shuffled split ranks each group's rows by a seeded hash of
``(seed, key, date)``; the first ``ceil(f * n)`` are the test rows. The
hash depends only on the row's own values, so the split is the same on
every run, for any partitioning and any input order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEED = 42


def _test_count(fraction: float, *keys: str):
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return F.ceil(n * F.lit(fraction))


def shuffled_split(
    df: DataFrame,
    fraction: float = 0.2,
    seed: int = SEED,
    key: str = "symbol",
    time: str = "date",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``is_test``: a seeded pseudo-random ``ceil(fraction * n)`` rows per key.

    With ``within``, each combination of the key and these columns is split for itself.
    """
    order = F.xxhash64(F.lit(seed), F.col(key), F.col(time))
    rank = F.row_number().over(Window.partitionBy(*within, key).orderBy(order, F.col(time)))
    return df.withColumn("is_test", rank <= _test_count(fraction, *within, key))


def time_split(df: DataFrame, fraction: float = 0.2, key: str = "symbol", time: str = "date") -> DataFrame:
    """Add ``is_test``: the ``ceil(fraction * n)`` latest rows per key."""
    rank = F.row_number().over(Window.partitionBy(key).orderBy(F.col(time).desc()))
    return df.withColumn("is_test", rank <= _test_count(fraction, key))
