"""Benchmark phrases in training documents, found with an FM-index of each shard.

A test item gives one phrase per window of ten words. Every shard of the
corpus (a slice of a partition) is indexed once: suffix array, Burrows-Wheeler
transform, wavelet matrix for ranks, and sampled suffix positions. All phrases
are then searched backwards at the same time, a word a step, and their
occurrences located from the samples.

A word that no test item has cannot be part of an occurrence. It ends the
stretch of text that it stands in, and stretches shorter than the shortest
phrase are left out of the index; this changes no result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm import texts
from barwise.session import fresh_dir
from barwise.sources.tables import table_path

#: Words of a phrase; an item with fewer is one phrase.
WINDOW = 10

#: Bytes of test texts, about, whose phrases every task holds at a time; a larger benchmark takes several passes.
PART_BYTES = 8 << 20

#: Columns that the search adds.
FOUND = ["n_words", "n_hit", "items", "spans"]

#: Every so many positions of a shard the suffix array keeps a sample.
SAMPLING = 8


class Phrases(NamedTuple):
    """Distinct phrases of the test items; word codes start at 1."""

    vocabulary: pa.Array
    words: np.ndarray  # phrases x WINDOW, aligned to the right, 0 where a phrase is shorter
    sizes: np.ndarray
    items: pa.ListArray  # ids of the items that hold each phrase


class Index(NamedTuple):
    """An FM-index over word codes in which 0 separates stretches."""

    first: np.ndarray  # for each code, the suffixes that start with a smaller one
    transform: np.ndarray
    ones: list[np.ndarray]  # for each bit of the codes, the ones before each position
    samples: np.ndarray  # text position of a suffix, or -1


def phrases_of(items: pa.Table, window: int = WINDOW) -> Phrases:
    """Phrases of test items (``item_id``, ``text``)."""
    column = items.column("text").combine_chunks() if items.num_rows else pa.array([], pa.string())
    words = texts.split_words(column, letters_only=True)
    lengths = np.diff(words.bounds)
    count = np.where(lengths == 0, 0, np.maximum(1, lengths - window + 1))
    item = np.repeat(np.arange(len(lengths)), count)
    first = np.arange(len(item)) + (words.bounds[:-1] - (np.cumsum(count) - count))[item]
    before = first + np.minimum(lengths, window)[item] - window
    table = np.zeros((len(item), window), np.int32)
    for i in range(window):
        inside = before + i >= first
        table[inside, i] = words.codes[(before + i)[inside]] + 1
    table, phrase = np.unique(table, axis=0, return_inverse=True)
    ids = items.column("item_id").to_numpy().astype(np.int64)[item]
    owners = np.unique(np.stack([phrase.reshape(-1), ids], 1), axis=0)
    bounds = np.searchsorted(owners[:, 0], np.arange(len(table) + 1))
    held = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(owners[:, 1]))
    return Phrases(words.vocabulary, table, (table > 0).sum(1), held)


def benchmark_parts(benchmark: DataFrame) -> list[DataFrame]:
    """The usable items, dealt out so that each part has about ``PART_BYTES`` of text."""
    usable = benchmark.filter("item_id is not null and text is not null").select("item_id", "text")
    size = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / PART_BYTES))
    return [usable.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part) for part in range(parts)]


def suffix_array(codes: np.ndarray) -> np.ndarray:
    """Order of all suffixes by prefix doubling; every 0 is smaller than the next one and than all words."""
    ends = codes == 0
    rank = np.where(ends, np.cumsum(ends) - 1, codes + ends.sum())
    step = 1
    while True:
        after = np.zeros(len(rank), np.int64)
        after[:-step] = rank[step:] + 1
        # Suffixes that a 0 has told apart need no further look.
        after[ends] = 0
        key = rank * (max(int(rank.max()), 0) + 2) + after
        order = np.argsort(key, kind="stable")
        ordered = key[order]
        new = np.empty(len(rank), np.int64)
        new[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
        if new[order[-1]] == len(rank) - 1:
            return order
        rank, step = new, step * 2


def build_index(codes: np.ndarray, size: int) -> Index:
    """Index a text of codes below ``size`` that starts and ends with a 0."""
    suffixes = suffix_array(codes)
    transform = codes[suffixes - 1]
    first = np.concatenate([[0], np.cumsum(np.bincount(codes, minlength=size))])
    ones, row = [], transform
    for bit in reversed(range(max(1, int(size - 1).bit_length()))):
        set_ = (row >> bit) & 1
        ones.append(np.concatenate([[0], np.cumsum(set_)]))
        row = np.concatenate([row[set_ == 0], row[set_ == 1]])
    # A stretch's first word is always sampled, so no walk has to pass a 0.
    sampled = (suffixes % SAMPLING == 0) | (transform == 0)
    return Index(first, transform, ones, np.where(sampled, suffixes, -1))


def ranks(index: Index, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How often each code stands before a position of the transform."""
    low = np.zeros(len(codes), np.int64)
    for i, ones in enumerate(index.ones):
        one = (codes >> (len(index.ones) - 1 - i)) & 1 == 1
        zeros = len(ones) - 1 - ones[-1]
        low = np.where(one, zeros + ones[low], low - ones[low])
        at = np.where(one, zeros + ones[at], at - ones[at])
    return at - low


def search(index: Index, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All occurrences: number of the phrase, and position of its first word."""
    low = np.zeros(len(phrases), np.int64)
    high = np.full(len(phrases), len(index.transform))
    alive = np.arange(len(phrases))
    for word in reversed(range(phrases.shape[1])):
        going = alive[phrases[alive, word] > 0]
        code = phrases[going, word]
        low[going] = index.first[code] + ranks(index, code, low[going])
        high[going] = index.first[code] + ranks(index, code, high[going])
        alive = alive[low[alive] < high[alive]]
    count = high[alive] - low[alive]
    phrase = np.repeat(alive, count)
    row = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + low[phrase]
    moved = np.zeros(len(row), np.int64)
    walking = np.flatnonzero(index.samples[row] < 0)
    while len(walking):
        code = index.transform[row[walking]]
        row[walking] = index.first[code] + ranks(index, code, row[walking])
        moved[walking] += 1
        walking = walking[index.samples[row[walking]] < 0]
    return phrase, index.samples[row] + moved


def occurrences(words: texts.Words, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Phrases in a shard's texts: number of the phrase, and index of its first word in the shard."""
    none = np.zeros(0, np.int64)
    if not len(phrases.sizes) or not len(words.codes):
        return none, none
    known = pc.fill_null(pc.index_in(words.vocabulary, phrases.vocabulary), -1).to_numpy(zero_copy_only=False)
    codes = (known + 1)[words.codes].astype(np.int64)
    # Stretches of known words, none across two texts.
    new = np.ones(len(codes) + 1, bool)
    new[1:-1] = (codes[1:] == 0) | (codes[:-1] == 0)
    new[words.bounds] = True
    starts = np.flatnonzero(new)
    lengths = np.diff(starts)
    starts = starts[:-1]
    kept = (codes[starts] > 0) & (lengths >= phrases.sizes.min())
    starts, lengths = starts[kept], lengths[kept]
    if not len(starts):
        return none, none
    # Every stretch with a 0 before it, and one at the end; origin leads back to the shard.
    step = lengths + 1
    origin = np.repeat(starts - 1 - (np.cumsum(step) - step), step) + np.arange(step.sum())
    text = np.append(codes[np.maximum(origin, 0)], 0)
    text[np.cumsum(step) - step] = 0
    phrase, at = search(build_index(text, len(phrases.vocabulary) + 1), phrases.words)
    return phrase, origin[at]


def _mark(docs: DataFrame, phrases: Phrases, names: list[str]) -> DataFrame:
    """Add the four columns of ``FOUND`` under ``names``, or add to them where an earlier pass left them."""
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(phrases)
    again = names[0] in docs.columns
    others = [f for f in docs.schema.fields if f.name not in names]
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        phrases = shared.value
        for batch in texts.slices(batches, "text"):
            column = batch.column("text")
            words = texts.split_words(column, letters_only=True)
            phrase, at = occurrences(words, phrases)
            change = np.bincount(at, minlength=len(words.codes) + 1)
            change -= np.bincount(at + phrases.sizes[phrase], minlength=len(words.codes) + 1)
            hit = np.cumsum(change)[:-1] > 0
            items: list[list[int]] = batch.column(names[2]).to_pylist() if again else [[] for _ in range(batch.num_rows)]
            places: dict[int, list[tuple[int, int]]] = {}
            for i in [i for i, held in enumerate(items) if held]:
                places[i] = [m.span() for m in texts.LETTER_WORD.finditer(column[i].as_py())]
                starts = [a for a, _ in places[i]]
                for s in batch.column(names[3])[i].as_py():
                    a, b = np.searchsorted(starts, [s["start"], s["end"]]) + words.bounds[i]
                    hit[a:b] = True
            row = np.searchsorted(words.bounds, at, "right") - 1
            for i, p in np.unique(np.stack([row, phrase], 1), axis=0).tolist():
                items[i] += phrases.items[p].as_py()
            n_hit = texts.run_sums(hit.astype(np.int64), words.bounds)
            spans: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for i in np.flatnonzero(n_hit).tolist():
                items[i] = sorted(set(items[i]))
                inside = np.concatenate([[0], hit[words.bounds[i] : words.bounds[i + 1]], [0]])
                edges = np.flatnonzero(np.diff(inside)).reshape(-1, 2).tolist()
                found = places.get(i) or [m.span() for m in texts.LETTER_WORD.finditer(column[i].as_py())]
                spans[i] = [{"start": found[a][0], "end": found[b - 1][1]} for a, b in edges]
            added = [
                pa.array(np.diff(words.bounds)),
                pa.array(n_hit),
                pa.array(items, pa.list_(pa.int64())),
                pa.array(spans, span),
            ]
            kept = [batch.column(f.name) for f in others]
            yield pa.RecordBatch.from_arrays([*kept, *added], [*(f.name for f in others), *names])

    types = ["long", "long", "array<long>", "array<struct<start:int,end:int>>"]
    added = spark.createDataFrame([], ", ".join(f"`{n}` {t}" for n, t in zip(names, types))).schema
    return docs.mapInArrow(run, type(added)([*others, *added.fields]))


def _search_all(docs: DataFrame, benchmark: DataFrame, window: int, names: list[str]) -> DataFrame:
    """One pass over the documents for each part of the benchmark, each written before the next starts."""
    spark = docs.sparkSession
    for number, part in enumerate(benchmark_parts(benchmark)):
        if number:
            path = fresh_dir(spark, "decontaminate")
            docs.write.parquet(path)
            docs = spark.read.parquet(path)
        docs = _mark(docs, phrases_of(part.toArrow(), window), names)
    return docs


def find_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Mark what documents with a ``text`` share with test items.

    Adds ``n_words``; ``n_hit``, the words inside any occurrence of a phrase;
    ``items``, the ids of the items concerned, ascending; and ``spans``, the
    merged stretches of characters to remove. Columns of these names are
    replaced. Words are runs of letters, digits and non-ASCII characters,
    compared with A-Z lower-cased. Null and empty texts have no words, items
    without an id or text no phrases. All rows and other columns stay. The
    benchmark may have any size.
    """
    return _search_all(docs.drop(*FOUND), benchmark, window, FOUND)


def remove_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Take every stretch that ``find_leaks`` finds out of ``text``; rows and columns stay as they are."""
    names = [texts.free_name(docs.columns, n) for n in FOUND]
    found = _search_all(docs, benchmark, window, names)
    fields = [f for f in found.schema.fields if f.name not in names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cleaned, listed = texts.to_list(batch.column("text")), batch.column(names[3])
            leaking = pc.greater(pc.list_value_length(listed), 0)
            for i in np.flatnonzero(leaking.to_numpy(zero_copy_only=False)).tolist():
                cleaned[i] = texts.without(cleaned[i], [(s["start"], s["end"]) for s in listed[i].as_py()])
            columns = [pa.array(cleaned, pa.string()) if f.name == "text" else batch.column(f.name) for f in fields]
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in fields])

    return found.mapInArrow(run, type(found.schema)(fields))


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document shares with the benchmark."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    found = find_leaks(docs, spark.read.parquet(table_path(data_dir, "benchmark")))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(F.col("items").cast("array<string>")), ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )
