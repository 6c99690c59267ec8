"""Language of texts by known words, backing off to character n-grams.

A word seen often enough in training is scored by its log frequency in each
language. A word that is not known is scored by its character n-grams of the
longest length of which any is known. A text's language is the one with the
highest sum over its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm import texts
from barwise.llm.toxicity import held_out
from barwise.sources.tables import table_path

#: Share of a language's words or n-grams of a length that one must reach to be kept. It bounds
#: the model: no language can have more than 1 / LEAST_SHARE entries of a length.
LEAST_SHARE = 1e-5

#: Lengths of the character n-grams for unknown words, the longest first. Words end in a newline.
NGRAMS = (4, 3, 2, 1)

#: What a text without letters gets.
UNKNOWN = "und"


class Model(NamedTuple):
    """Hashes of known words and n-grams with their log frequency in every language."""

    languages: list[str]
    priors: np.ndarray
    keys: list[np.ndarray]  # for words, then for each n-gram length, ascending
    values: list[np.ndarray]  # keys x languages


def _ngrams(words: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all n-grams of the words, and the word that each comes from."""
    text = "\n" + "\n".join(texts.to_list(words)) + "\n"
    signs = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    breaks = signs == 10
    word = np.cumsum(breaks) - 1
    count = len(signs) - size + 1
    keys, inner = np.full(count, size, np.uint64), np.ones(count, bool)
    for j in range(size):
        keys = keys * np.uint64(0x9E3779B97F4A7C15) + signs[j : j + count]
        if 0 < j < size - 1 or size == 1:
            inner &= ~breaks[j : j + count]
    inner &= word[:count] < len(words)
    # An n-gram belongs to the word that its second sign is in, as a newline may come first.
    return texts.mix(keys[inner]), word[:count][inner]


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each word (level 0) and n-gram (its length) by language."""
    for batch in texts.slices(batches, "text"):
        words = texts.split_words(batch.column("text"), letters_only=True)
        coded = batch.column("lang").dictionary_encode()
        row = np.repeat(np.arange(batch.num_rows), np.diff(words.bounds))
        lang = coded.indices.to_numpy(zero_copy_only=False)[row]
        hashes = texts.hash_strings(words.vocabulary)
        grams = [_ngrams(words.vocabulary, n) for n in NGRAMS]
        for i, name in enumerate(texts.to_list(coded.dictionary)):
            times = np.bincount(words.codes[lang == i], minlength=len(hashes))
            levels = [(0, hashes, times)]
            for n, (keys, word) in zip(NGRAMS, grams):
                used = times[word] > 0
                distinct, at = np.unique(keys[used], return_inverse=True)
                levels.append((n, distinct, np.bincount(at, times[word][used], len(distinct)).astype(int)))
            for level, keys, times_ in levels:
                keys, times_ = keys[times_ > 0], times_[times_ > 0]
                size = len(keys)
                columns = [pa.repeat(name, size), pa.repeat(level, size), pa.array(keys.view(np.int64)), pa.array(times_)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "level", "key", "times"])


def fit(docs: DataFrame) -> Model:
    """Count words and n-grams of all documents with a ``text`` and a ``lang``; others teach nothing."""
    usable = docs.filter("text is not null and lang is not null").select("text", "lang")
    counts = usable.mapInArrow(_counts, "lang string, level long, key long, times long")
    counts = counts.groupBy("lang", "level", "key").agg(F.sum("times").alias("times")).checkpoint()
    totals = counts.groupBy("lang", "level").agg(F.sum("times").alias("total"))
    kept = counts.join(F.broadcast(totals), ["lang", "level"]).filter(F.col("times") >= LEAST_SHARE * F.col("total"))
    found = kept.toPandas()
    languages = sorted(found["lang"].unique())
    sizes = {(r["lang"], r["level"]): r["total"] for r in totals.collect()}
    keys, values = [], []
    for level in (0, *NGRAMS):
        rows = found[found["level"] == level]
        distinct, at = np.unique(rows["key"].to_numpy(np.int64).view(np.uint64), return_inverse=True)
        # A word missing from a language is taken for half as rare as the rarest kept one.
        table = np.full((len(distinct), len(languages)), np.log(LEAST_SHARE / 2))
        lang = rows["lang"].map({name: i for i, name in enumerate(languages)}).to_numpy(int)
        table[at, lang] = np.log(rows["times"].to_numpy(float) / rows["total"].to_numpy(float))
        keys.append(distinct)
        values.append(table)
    words = np.array([float(sizes[name, 0]) for name in languages])
    return Model(languages, np.log(words / words.sum()) if len(words) else words, keys, values)


def _found(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of keys in an ascending table, and which of them are there."""
    if not len(table):
        return np.zeros(len(keys), int), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def word_scores(words: pa.Array, model: Model) -> np.ndarray:
    """Log frequency of each word in every language, by the longest known form."""
    at, known = _found(model.keys[0], texts.hash_strings(words))
    scores = np.zeros((len(words), len(model.languages)))
    scores[known] = model.values[0][at[known]]
    for size, table, values in zip(NGRAMS, model.keys[1:], model.values[1:]):
        open_ = np.flatnonzero(~known)
        if not len(open_):
            break
        keys, word = _ngrams(words.take(pa.array(open_)), size)
        at, there = _found(table, keys)
        at, word = at[there], word[there]
        count = np.bincount(word, minlength=len(open_))
        for i in range(len(model.languages)):
            total = np.bincount(word, values[at, i], len(open_))
            scores[open_, i] = np.where(count > 0, total / np.maximum(count, 1), 0)
        known[open_[count > 0]] = True
    return scores


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the share of the evidence for it (0 to 1), to rows with a ``text``.

    Null texts and texts without letters get ``und`` and 0, as do all texts if
    nothing was learned. Of equally likely languages the first by name wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("lang_pred", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.languages, UNKNOWN], object)
        for batch in texts.slices(batches, "text"):
            column = batch.column("text")
            words = texts.split_words(column, letters_only=True)
            scores = word_scores(words.vocabulary, known)
            lettered = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False)
            best, share = np.full(batch.num_rows, len(names) - 1), np.zeros(batch.num_rows)
            if known.languages:
                sums = [texts.run_sums(scores[:, i][words.codes], words.bounds) for i in range(len(known.languages))]
                total = np.stack(sums, 1) + known.priors
                likely = np.exp(total - total.max(1, keepdims=True))
                some = lettered.to_numpy(zero_copy_only=False)
                best[some] = total.argmax(1)[some]
                share[some] = (1 / likely.sum(1))[some]
            yield batch.append_column("lang_pred", pa.array(names[best], pa.string())).append_column(
                "score", pa.array(share)
            )

    added = docs.sparkSession.createDataFrame([], "lang_pred string, score double").schema
    return kept.mapInArrow(run, type(added)([*kept.schema.fields, *added.fields]))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text", "lang")
    held = held_out(F.col("doc_id"), 4, 2)
    found = identify(docs.select("doc_id", "text"), fit(docs.filter(~held)))
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score")
