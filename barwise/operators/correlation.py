"""Pairwise Pearson correlation of price levels over shared observations.

Each pair uses only the times where both symbols have a value (pairwise
complete), as a correlation matrix of a sparse panel does. Symbols are
hashed into blocks of about ``block_size``; one grouped task per block
pair receives the observations of its two blocks and computes all their
pairs with matrix products. A task's input is bounded by two blocks times the
number of panel times, whatever the size of the data, and no per-time pair
rows are ever generated. A symbol's series is packed into one row before it
goes to the ``n_blocks`` block pairs that it takes part in, so large blocks
keep the copies few; a task's results leave it in strips.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.operators.grouping import spread_by, task_slots

#: A task holds two blocks, and every series is copied once for each block.
BLOCK_SIZE = 4096

#: Symbols of a block that are compared with the other block at a time.
STRIP = 128

#: Share of a series' squares that must be left after centring it on a pair's shared times. Below it
#: the sums of products have lost digits, and the pair is worked out from its values.
LEAST_SPREAD = 1e-3

PAIR_SCHEMA = T.StructType(
    [
        T.StructField("symbol_a", T.StringType()),
        T.StructField("symbol_b", T.StringType()),
        T.StructField("n_obs", T.LongType()),
        T.StructField("corr", T.DoubleType()),
    ]
)


def _dense(series: pd.DataFrame, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A (times x symbols) value matrix and its presence mask, one column for each row of ``series``."""
    values = np.zeros((len(times), len(series)))
    mask = np.zeros((len(times), len(series)), dtype=bool)
    for i, (t, v) in enumerate(zip(series["t"], series["v"])):
        at = np.searchsorted(times, t)
        values[at, i] = v
        mask[at, i] = True
    return values, mask


def pair_statistics(
    xa: np.ndarray, ma: np.ndarray, xb: np.ndarray, mb: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """n_obs and correlation of one column ``xa`` against every column of ``xb``.

    Means are taken over each pair's shared rows, then the centred sums; a
    side whose shared values are all equal (min equals max) gives NULL, as
    does an overlap under two rows.
    """
    shared = ma[:, None] & mb
    n = shared.sum(axis=0)
    safe_n = np.maximum(n, 1)
    xa_s = np.where(shared, xa[:, None], 0.0)
    xb_s = np.where(shared, xb, 0.0)
    mean_a = xa_s.sum(axis=0) / safe_n
    mean_b = xb_s.sum(axis=0) / safe_n
    da = np.where(shared, xa[:, None] - mean_a, 0.0)
    db = np.where(shared, xb - mean_b, 0.0)
    sxy = (da * db).sum(axis=0)
    sxx = (da * da).sum(axis=0)
    syy = (db * db).sum(axis=0)
    a_const = np.where(shared, xa[:, None], -np.inf).max(axis=0, initial=-np.inf) == np.where(
        shared, xa[:, None], np.inf
    ).min(axis=0, initial=np.inf)
    b_const = np.where(shared, xb, -np.inf).max(axis=0, initial=-np.inf) == np.where(
        shared, xb, np.inf
    ).min(axis=0, initial=np.inf)
    valid = (n >= 2) & ~a_const & ~b_const & (sxx > 0) & (syy > 0)
    with np.errstate(invalid="ignore", divide="ignore"):
        corr = np.where(valid, sxy / np.sqrt(np.where(valid, sxx * syy, 1.0)), np.nan)
    return n, np.clip(corr, -1.0, 1.0)


def _centred(values: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Columns minus the mean of their present values; missing cells stay 0."""
    with np.errstate(invalid="ignore", over="ignore"):
        return np.where(mask, values - values.sum(axis=0) / np.maximum(mask.sum(axis=0), 1), 0.0)


def block_statistics(xa: np.ndarray, ma: np.ndarray, xb: np.ndarray, mb: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """n_obs and correlation of every column of ``xa`` against every column of ``xb``.

    All sums over shared rows are matrix products. Pairs for which these are
    not precise, constant and infinite series among them, go through
    ``pair_statistics``.
    """
    ca, cb, pa, pb = _centred(xa, ma), _centred(xb, mb), ma.astype(float), mb.astype(float)
    with np.errstate(all="ignore"):
        n = pa.T @ pb
        sum_a, sum_b, square_a, square_b = ca.T @ pb, pa.T @ cb, (ca * ca).T @ pb, pa.T @ (cb * cb)
        sxx, syy = square_a - sum_a * sum_a / n, square_b - sum_b * sum_b / n
        corr = np.clip((ca.T @ cb - sum_a * sum_b / n) / np.sqrt(sxx * syy), -1.0, 1.0)
        sure = (sxx > LEAST_SPREAD * square_a) & (syy > LEAST_SPREAD * square_b) & np.isfinite(corr)
    corr[~sure] = np.nan
    unsure = ~sure & (n >= 2)
    for i in np.flatnonzero(unsure.any(axis=1)):
        at = np.flatnonzero(unsure[i])
        corr[i, at] = pair_statistics(xa[:, i], ma[:, i], xb[:, at], mb[:, at])[1]
    return n.astype(np.int64), np.where(n >= 2, corr, np.nan)


def _block_pair_correlations(groups: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All pairs between the two blocks of one group (within one block if equal)."""
    pdf = pd.concat(groups, ignore_index=True).sort_values("symbol", ignore_index=True)
    bi, bj = int(pdf["bi"].iloc[0]), int(pdf["bj"].iloc[0])
    times = np.unique(np.concatenate(pdf["t"].to_list()))
    left, right = pdf[pdf["blk"] == bi], pdf[pdf["blk"] == bj]
    xr, mr = _dense(right, times)
    names = pdf["symbol"].to_numpy(dtype=object)
    for start in range(0, len(left), STRIP):
        strip = left.iloc[start : start + STRIP]
        n, corr = block_statistics(*_dense(strip, times), xr, mr)
        # Rows are in order of their symbols, so row numbers tell which of two symbols comes first.
        a, b = np.repeat(strip.index.to_numpy(), len(right)), np.tile(right.index.to_numpy(), len(strip))
        once = a < b if bi == bj else np.ones(len(a), bool)
        a, b = a[once], b[once]
        yield pd.DataFrame({
            "symbol_a": names[np.minimum(a, b)],
            "symbol_b": names[np.maximum(a, b)],
            "n_obs": n.ravel()[once],
            "corr": corr.ravel()[once],
        })


def block_count(n_symbols: int, tasks: int, block_size: int = BLOCK_SIZE) -> int:
    """Blocks of about ``block_size`` symbols at most, and enough that their pairs give ``tasks`` tasks work.

    Every series is copied once for each block.
    """
    n_blocks = max(1, math.ceil(n_symbols / block_size))
    while n_blocks * (n_blocks + 1) // 2 < tasks and n_blocks * 8 < n_symbols:
        n_blocks += 1
    return n_blocks


def correlation_pairs(
    panel: DataFrame, time: str = "date", value: str = "adjclose", block_size: int = BLOCK_SIZE
) -> DataFrame:
    """One row per unordered symbol pair (symbol_a < symbol_b): n_obs and corr.

    ``panel`` is a long (time, symbol, value) panel; every symbol in it
    gets a row with every other, also when they share no observation.
    """
    t = F.col(time)
    if not isinstance(panel.schema[time].dataType, T.NumericType):
        t = F.unix_date(t)
    # A symbol without any value has an empty series and still pairs with every other.
    seen = F.when(F.col(value).isNotNull(), F.struct(t.cast("int").alias("t"), F.col(value).cast("double").alias("v")))
    series = panel.groupBy("symbol").agg(F.collect_list(seen).alias("seen")).checkpoint()
    n_symbols = series.count()
    n_blocks = block_count(n_symbols, task_slots(panel) // 4, block_size)
    blocks = series.select(
        "symbol", F.col("seen.t").alias("t"), F.col("seen.v").alias("v"),
        F.pmod(F.xxhash64("symbol"), F.lit(n_blocks)).cast("int").alias("blk"),
    )
    other = F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("other")
    routed = blocks.select("*", other).select(
        "symbol", "t", "v", "blk", F.least("blk", "other").alias("bi"), F.greatest("blk", "other").alias("bj")
    )
    return spread_by(routed, "bi", "bj").groupBy("bi", "bj").applyInPandas(_block_pair_correlations, PAIR_SCHEMA)
