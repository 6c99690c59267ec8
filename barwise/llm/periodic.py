"""Stretches of text that repeat themselves: a word or phrase again and again.

A run is a stretch of words with a smallest period, at least ``LEAST_TURNS``
periods long, that no neighbouring word continues. Runs are found with a
dictionary of basic factors: all stretches of 1, 2, 4, 8 ... words get a number
that equal stretches share. Where a stretch comes back at equal distances of at
most twice its length, the distance is a possible period. The same numbers tell
how far it holds to both sides, in one step for each length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from barwise.llm import texts

#: Periods that a run holds at least. The search below needs four.
LEAST_TURNS = 4

#: Words that a run holds at least.
LEAST_WORDS = 6

_RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


def _next_level(names: np.ndarray, size: int) -> np.ndarray:
    """Numbers of the stretches of twice ``size`` words; -1 for those that occur once."""
    first = np.flatnonzero(names >= 0)
    first = first[first + size < len(names)]
    first = first[names[first + size] >= 0]
    pairs = names[first].astype(np.int64) * len(names) + names[first + size]
    _, number, times = np.unique(pairs, return_inverse=True, return_counts=True)
    doubled = np.full(len(names), -1, np.int32)
    often = times[number] > 1
    doubled[first[often]] = number[often]
    return doubled


def _proposals(names: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and distances of stretches that come back twice at the same distance, up to twice their size.

    Of neighbouring places with one distance only the first is given, since all lie in one run.
    """
    at = np.flatnonzero(names >= 0)
    at = at[np.argsort(names[at], kind="stable")]
    step = np.where(names[at[1:]] == names[at[:-1]], np.diff(at), 0)
    regular = np.flatnonzero((step[1:] == step[:-1]) & (step[1:] > 0) & (step[1:] <= 2 * size))
    place, period = at[regular], step[regular]
    order = np.lexsort((place, period))
    place, period = place[order], period[order]
    new = np.ones(len(place), bool)
    new[1:] = (np.diff(place) != 1) | (np.diff(period) != 0)
    return place[new], period[new]


def word_runs(codes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Rows of text, start, length and period for all runs, in order of text, start and period.

    Text ``i`` holds the word numbers ``codes[bounds[i]:bounds[i + 1]]``.
    """
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    # One free place follows each text, so that no stretch reaches into the next.
    _, number, times = np.unique(text * (codes.max(initial=0) + 1) + codes, return_inverse=True, return_counts=True)
    names = np.full(len(codes) + len(bounds) - 1, -1, np.int32)
    names[np.arange(len(codes)) + text] = np.where(times[number] > 1, number, -1)
    levels, places, periods = [], [], []
    while (names >= 0).any():
        place, period = _proposals(names, 1 << len(levels))
        places.append(place)
        periods.append(period)
        levels.append(names)
        names = _next_level(names, 1 << (len(levels) - 1))
    if not levels:
        return np.zeros((0, 4), np.int64)
    period = np.concatenate(periods)
    start, end = np.concatenate(places), np.concatenate(places)
    for level in reversed(range(len(levels))):
        names, size = levels[level], 1 << level
        ahead = names[end]
        end = end + size * ((ahead >= 0) & (ahead == names[end + period]))
        back = np.maximum(start - size, 0)
        behind = names[back]
        start = start - size * ((start >= size) & (behind >= 0) & (behind == names[back + period]))
    end = end + period
    long = end - start >= np.maximum(LEAST_WORDS, LEAST_TURNS * period)
    found = np.unique(np.stack([start, end, period], 1)[long], axis=0)
    # Multiples of the smallest period give the same stretch again.
    same = np.zeros(len(found), bool)
    same[1:] = (found[1:, :2] == found[:-1, :2]).all(1)
    start, end, period = found[~same].T
    first = bounds[:-1] + np.arange(len(bounds) - 1)
    owner = np.searchsorted(first, start, "right") - 1
    runs = np.stack([owner, start - first[owner], end - start, period], 1)
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def find_runs(docs: DataFrame) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to rows with a ``text``; columns of these names are replaced.

    ``runs`` lists start (number of the word, from 0), length and period in
    words, by start and period. ``collapsed`` holds the text's words joined by
    one space, without those that only repeat: of each run the first period
    stays, unless another run repeats it. Words are told apart by case. A text that is
    null, empty or without words has no runs and collapses to an empty one.
    Every row is handled for itself, repeated rows too.
    """
    kept = docs.drop("runs", "collapsed")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches, "text"):
            words = texts.split_words(batch.column("text"), lower=False)
            runs = word_runs(words.codes, words.bounds)
            owner, start, length, period = runs.T
            first = words.bounds[owner] + start
            change = np.bincount(first + period, minlength=len(words.codes) + 1)
            change -= np.bincount(first + length, minlength=len(words.codes) + 1)
            left = np.cumsum(change)[:-1] == 0
            bounds = np.concatenate([[0], np.cumsum(left)])[words.bounds]
            values = words.vocabulary.take(pa.array(words.codes[left]))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)
            columns = [pa.array(np.ascontiguousarray(c)) for c in (start, length, period)]
            counts = np.searchsorted(owner, np.arange(batch.num_rows + 1))
            spans = pa.StructArray.from_arrays(columns, _RUN.names)
            found = pa.ListArray.from_arrays(pa.array(counts, pa.int32()), spans)
            yield batch.append_column("runs", found).append_column("collapsed", pc.binary_join(lists, " "))

    added = [T.StructField("runs", T.ArrayType(_RUN)), T.StructField("collapsed", T.StringType())]
    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, *added]))
