"""Removal of passages that an earlier document already has.

Two kinds of units are hashed, and their digests grouped over the whole
corpus. Of each digest the document with the smallest id keeps its text. What
is removed stays known by its offsets in the original text.

Whole lines are the natural units: a repeated one is removed whatever its
length. But a passage may also stand in the middle of another line or be laid
out in other lines. So stretches of ``STRETCH`` words are hashed as well,
across line breaks, and removed where enough repeated words stand in a row. Of
``STRETCH`` successive stretches the one with the smallest hash is used
(winnowing). These are the same wherever a passage stands and leave no gap, so
of a passage of n words at least n - 2 * (STRETCH - 1) are found. Words are
compared with A-Z lower-cased and white space left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm import texts
from barwise.session import fresh_dir
from barwise.sources.tables import table_path

#: Repeated words in a row from which on they are removed, also if they are no whole line.
LEAST_WORDS = 16

#: Words of a stretch, and successive stretches of which one is used.
STRETCH = 10

_BASE = 0x9E3779B97F4A7C15
_LINE = 0xD1B54A32D192ED03
_WORD = re.compile(r"[^\x20\x09-\x0D]+")


class Units(NamedTuple):
    """Units of a column of texts: first all lines, then all stretches, each in order."""

    digests: np.ndarray
    texts: np.ndarray  # number of the text
    starts: np.ndarray  # first word, counted over the column
    ends: np.ndarray
    lines: int  # how many of the units are lines
    bounds: np.ndarray  # of the texts' words


def _winnowed(digests: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """First words of the stretches to use, by the digest of the stretch from each word on."""
    size = len(digests) - STRETCH + 1
    if size <= 0:
        return np.zeros(0, np.int64)
    least = digests[:size].copy()
    for i in range(1, STRETCH):
        np.minimum(least, digests[i : i + size], out=least)
    # The last stretch of a window has to end in the text that the window starts in.
    ends = np.repeat(bounds[1:], np.diff(bounds))[:size]
    inside = np.arange(size) + 2 * STRETCH - 1 <= ends
    used = np.zeros(len(digests), bool)
    for i in range(STRETCH):
        used[i : i + size] |= (digests[i : i + size] == least) & inside
    return np.flatnonzero(used)


def split_units(column: pa.Array) -> Units:
    """Cut texts into units and hash them."""
    lines = pc.split_pattern(pc.fill_null(column, ""), "\n")
    at = lines.offsets.to_numpy().astype(np.int64)
    words = texts.split_words(lines.values.slice(at[0], at[-1] - at[0]))
    bounds = words.bounds[at - at[0]]
    hashes = texts.mix(texts.hash_strings(words.vocabulary))[words.codes]
    size = len(hashes)
    # Sums of hash times power give the digest of any stretch of words.
    powers = np.full(size + 1, _BASE, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers)
    back = np.full(size + 1, pow(_BASE, -1, 1 << 64), np.uint64)
    back[0] = 1
    back = np.cumprod(back)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers[:size])])
    full = np.flatnonzero(np.diff(words.bounds))
    starts, ends = words.bounds[full], words.bounds[full + 1]
    # A line only equals other whole lines.
    lines = texts.mix((sums[ends] - sums[starts]) * back[starts] ^ np.uint64(_LINE))
    stretches = texts.mix((sums[STRETCH:] - sums[:-STRETCH]) * back[: max(0, size + 1 - STRETCH)])
    used = _winnowed(stretches, bounds)
    starts, ends = np.concatenate([starts, used]), np.concatenate([ends, used + STRETCH])
    text = np.searchsorted(bounds, starts, "right") - 1
    return Units(np.concatenate([lines, stretches[used]]), text, starts, ends, len(full), bounds)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct digests of each document."""
    for batch in texts.slices(batches, "text"):
        units = split_units(batch.column("text"))
        keys = texts.mix(units.digests + units.texts.astype(np.uint64))
        _, first = np.unique(keys, return_index=True)
        ids = batch.column("doc_id").take(pa.array(units.texts[first]))
        yield pa.RecordBatch.from_arrays([ids, pa.array(units.digests[first].view(np.int64))], ["doc_id", "digest"])


def _covered(units: Units, chosen: np.ndarray) -> np.ndarray:
    """Which words of a column stand in one of the chosen units."""
    size = int(units.bounds[-1]) + 1
    opened = np.bincount(units.starts[chosen], minlength=size) - np.bincount(units.ends[chosen], minlength=size)
    return np.cumsum(opened)[:-1] > 0


def _repeated(units: Units, listed: pa.ListArray, least: int) -> np.ndarray:
    """Which words of a column stand in a repeated line or among enough repeated words in a row."""
    rows = np.repeat(np.arange(len(listed)), pc.fill_null(pc.list_value_length(listed), 0).to_numpy(zero_copy_only=False))
    known = texts.mix(listed.flatten().to_numpy(zero_copy_only=False).view(np.uint64) + rows.astype(np.uint64))
    keys = texts.mix(units.digests + units.texts.astype(np.uint64))
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False  # the first of a text's own repeats stays
    repeated = np.flatnonzero(again | np.isin(keys, known))
    covered = _covered(units, repeated)
    if not len(covered):
        return covered
    # Runs of words that are all repeated or all not, within a text.
    new = np.ones(len(covered) + 1, bool)
    new[1:-1] = covered[1:] != covered[:-1]
    new[units.bounds] = True
    run = np.cumsum(new[:-1]) - 1
    return covered & (np.bincount(run)[run] >= least) | _covered(units, repeated[repeated < units.lines])


def remove_repeats(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Take passages out of ``text`` that a document with a smaller ``doc_id`` has, or the text itself before.

    These are whole lines of any length, and ``least_words`` or more repeated
    words in a row.

    Adds ``removed``, the stretches of characters taken out, by their offsets
    in the original text. Rows of the same ``doc_id`` count as one document;
    rows without an id keep what others repeat but not their own repeats. Null
    texts stay null, and so do all rows and other columns.
    """
    spark = docs.sparkSession
    folder = fresh_dir(spark, "repeats")
    docs = docs.drop("removed")
    read = docs.filter("doc_id is not null").select("doc_id", "text")
    read.mapInArrow(_digests, "doc_id long, digest long").write.parquet(f"{folder}/units")
    units = spark.read.parquet(f"{folder}/units")
    shared = units.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
    shared = shared.filter("first < last").select("digest", "first")
    later = units.join(shared, "digest").filter("doc_id > first").groupBy("doc_id")
    listed = texts.free_name(docs.columns, "repeated")
    joined = docs.join(later.agg(F.collect_set("digest").alias(listed)), "doc_id", "left")
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches, "text"):
            column = batch.column("text")
            found = split_units(column)
            gone = _repeated(found, batch.column(listed), least_words)
            cleaned, removed = texts.to_list(column), [[] for _ in range(batch.num_rows)]
            for i in np.flatnonzero(texts.run_sums(gone.astype(np.int64), found.bounds)).tolist():
                inside = np.concatenate([[0], gone[found.bounds[i] : found.bounds[i + 1]], [0]])
                edges = np.flatnonzero(np.diff(inside)).reshape(-1, 2).tolist()
                words = [m.span() for m in _WORD.finditer(cleaned[i])]
                spans = [(words[a][0], words[b - 1][1]) for a, b in edges]
                cleaned[i] = texts.without(cleaned[i], spans)
                removed[i] = [{"start": a, "end": b} for a, b in spans]
            columns = [pa.array(cleaned, pa.string()) if n == "text" else batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, span)], [*names, "removed"])

    added = spark.createDataFrame([], "removed array<struct<start:int,end:int>>").schema
    return joined.mapInArrow(run, type(added)([*docs.schema.fields, *added.fields]))


def deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages that earlier documents have."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return remove_repeats(docs)
