"""Toxic passages of documents as maximum-scoring segments.

Training documents give every word, and every word beginning, a log-odds of
toxic against clean documents under an informative Dirichlet prior. A document
is then a sequence of scores, positive for toxic words and negative for all
others, in which one linear scan finds all maximal-scoring segments. Extreme
value statistics say how often a clean document of the same length shows
segments that strong by chance; this gives the passages worth reporting and
the document's score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm import texts
from barwise.sources.tables import table_path

#: Labelled documents that a lexicon is fitted on at most, drawn by a hash of their id.
TRAINING_ROWS = 40_000

#: Weight of the prior as a share of the training documents: each word starts at its share in all.
PRIOR_WEIGHT = 0.02

#: Standard errors taken off a log-odds to be sure of it.
SIGNIFICANCE = 2.5

#: Score that a word must still have then to enter the lexicon. Weaker words mark topics and
#: languages, not insults.
LEAST_SCORE = 2.0

#: A beginning stands for unseen words only if no single word gives more than this share of it.
ONE_WORD_SHARE = 0.8

#: Characters of the word beginnings that stand in for words missing from the lexicon.
BEGINNINGS = (6, 5, 4)

#: Score of every word that is not in the lexicon.
OTHER_WORDS = -0.5

#: Toxic share to expect of documents to score. The labelled ones do not tell it: they are often
#: picked to hold as many toxic as clean ones. Below one half, so that a text without any toxic
#: word is clean.
EXPECTED_SHARE = 0.12

#: Chance of a segment in a clean document below which it is reported as a passage.
PASSAGE_CHANCE = 0.05


class Lexicon(NamedTuple):
    """Toxic words and beginnings (marked by a final ``*``), and the clean documents' statistics."""

    words: list[str]
    scores: np.ndarray
    decay: float  # of the chance of a segment, per unit of its score


def _features(words: pa.Array) -> list[pa.Array]:
    """Each word itself, then its marked beginnings; a word no longer than one has none (null)."""
    length = pc.utf8_length(words)
    marked = [
        pc.binary_join_element_wise(pc.utf8_slice_codeunits(words, 0, n), "*", "") for n in BEGINNINGS
    ]
    return [words, *(pc.if_else(pc.greater(length, n), m, None) for n, m in zip(BEGINNINGS, marked))]


def _document_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Toxic and clean documents that hold each word or beginning."""
    for batch in texts.slices(batches, "text"):
        words = texts.split_words(batch.column("text"), letters_only=True)
        toxic = batch.column("toxic").to_numpy(zero_copy_only=False) == 1
        forms = _features(words.vocabulary)
        coded = pa.concat_arrays([f.cast(pa.string()) for f in forms]).dictionary_encode()
        ids = pc.fill_null(coded.indices, -1).to_numpy(zero_copy_only=False).astype(np.int64)
        ids = ids.reshape(len(forms), -1)
        size = len(coded.dictionary)
        if not size:
            continue
        row = np.repeat(np.arange(batch.num_rows), np.diff(words.bounds))
        pairs = np.concatenate([(row * size + f[words.codes])[f[words.codes] >= 0] for f in ids])
        row, form = np.divmod(np.unique(pairs), size)
        found = [np.bincount(form[toxic[row] == t], minlength=size) for t in (True, False)]
        yield pa.RecordBatch.from_arrays([coded.dictionary, *map(pa.array, found)], ["form", "toxic", "clean"])


def fit(labelled: DataFrame, rows: int = TRAINING_ROWS) -> Lexicon:
    """Learn a lexicon from rows with ``doc_id``, ``text`` and ``toxic`` (0 or 1).

    At most ``rows`` documents are used, those with the smallest hash of their
    id. Rows with a null text or label teach nothing. Without any toxic word
    the lexicon is empty and every document is clean.
    """
    usable = labelled.filter("toxic in (0, 1) and text is not null").select("doc_id", "text", "toxic")
    spark = labelled.sparkSession
    counts = usable.mapInArrow(_document_counts, "form string, toxic long, clean long")
    counts = counts.groupBy("form").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    total = usable.agg(
        F.count(F.when(F.col("toxic") == 1, 1)).alias("toxic"),
        F.count(F.when(F.col("toxic") == 0, 1)).alias("clean"),
        F.sum(F.size(F.split("text", r"\s+"))).alias("words"),
    ).first()
    n1, n0 = total["toxic"], total["clean"]
    if not n1 or not n0:
        return Lexicon([], np.zeros(0), 1.0)
    # A toxic word must be in a thousandth of the toxic documents: this bounds the lexicon.
    counts = counts.filter(F.col("toxic") >= max(3, n1 / 1000)).checkpoint()
    word = ~F.col("form").endswith("*")
    starts = F.array(*(F.concat(F.substring("form", 1, n), F.lit("*")) for n in BEGINNINGS))
    leading = counts.filter(word).select(F.explode(starts).alias("form"), F.col("toxic").alias("most"))
    leading = leading.groupBy("form").agg(F.max("most").alias("most"))
    held = counts.join(leading, "form", "left").filter(
        word | F.col("most").isNull() | (F.col("most") <= ONE_WORD_SHARE * F.col("toxic"))
    )
    weight = PRIOR_WEIGHT * (n1 + n0)
    prior = (F.col("toxic") + F.col("clean")) * PRIOR_WEIGHT
    a, b = F.col("toxic") + prior, F.col("clean") + prior
    odds = F.log(a / (n1 + weight - a)) - F.log(b / (n0 + weight - b))
    held = held.withColumn("score", odds - SIGNIFICANCE * F.sqrt(1 / a + 1 / b))
    held = held.filter(F.col("score") >= LEAST_SCORE)
    found = held.select("form", "score", "clean").toPandas().sort_values("form")
    scores = found["score"].to_numpy(float)
    # Chance that a word of a clean document has one of the scores, with one more sighting of each kind.
    rate = (found["clean"].to_numpy(float) + 1 / max(1, len(found))) / max(1, total["words"])
    return Lexicon(found["form"].tolist(), scores, _decay(scores, rate))


def _decay(scores: np.ndarray, rates: np.ndarray) -> float:
    """The positive root x of: mean of exp(x * score) over the words of clean documents = 1."""
    rest = max(0.0, 1 - rates.sum())

    def excess(x: float) -> float:
        return float((rates * np.exp(np.minimum(x * scores, 700))).sum() + rest * math.exp(x * OTHER_WORDS) - 1)

    low, high = 1e-6, 50.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return low


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments of a sequence as (start, end, score), in linear time."""
    sums = np.concatenate([[0.0], np.cumsum(scores)])
    found: list[list] = []  # start, end, sum before, sum after, earlier segment with a smaller sum before
    for i in np.flatnonzero(scores > 0).tolist():
        start, left, right = i, float(sums[i]), float(sums[i + 1])
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= left:
                j = found[j][4]
            if j < 0 or found[j][3] >= right:
                break
            start, left = found[j][0], found[j][2]
            del found[j:]
        found.append([start, i + 1, left, right, j])
    return [(a, b, right - left) for a, b, left, right, _ in found]


def chance(scores: list[float], length: int, decay: float) -> float:
    """How likely a clean text of so many words shows segments like these, by the best few of them.

    The r best of a text's normalised segment scores have a sum T with the tail
    exp(-T) * T^(r-1) / (r! (r-1)!); trying several r costs a factor 2^r.
    """
    best, total = 1.0, 0.0
    for r, s in enumerate(sorted(scores, reverse=True), 1):
        total += decay * s - math.log(max(1, length))
        if total > 0:
            tail = (r - 1) * math.log(total) - total - math.lgamma(r + 1) - math.lgamma(r)
            best = min(best, math.exp(min(0.0, tail + (r - 1) * math.log(2))))
        if r == 20:  # later segments are the weaker ones and could only repeat the verdict
            break
    return best


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``score`` (0 to 1, higher: toxic likelier) and ``passages`` to documents with a ``text``.

    Passages are structs of start and end character, and the chance of such a
    segment in a clean text. Null and empty texts have none and get the lowest
    score. All rows and other columns stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    kept = docs.drop("score", "passages")
    passage = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("chance", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        listed = pa.array(known.words, pa.string())
        values = np.append(known.scores, OTHER_WORDS)
        for batch in texts.slices(batches, "text"):
            column = batch.column("text")
            words = texts.split_words(column, letters_only=True)
            at = pa.nulls(len(words.vocabulary), pa.int32())
            for form in _features(words.vocabulary):
                at = pc.coalesce(at, pc.index_in(form, listed, skip_nulls=True))
            weights = values[pc.fill_null(at, len(listed)).to_numpy(zero_copy_only=False)][words.codes]
            rows = np.flatnonzero(texts.run_sums((weights > 0).astype(np.int64), words.bounds))
            found = np.full(batch.num_rows, EXPECTED_SHARE)
            passages: list[list[dict]] = [[] for _ in range(batch.num_rows)]
            for i in rows.tolist():
                weight = weights[words.bounds[i] : words.bounds[i + 1]]
                segments = maximal_segments(weight)
                p = chance([s for _, _, s in segments], len(weight), known.decay)
                found[i] = EXPECTED_SHARE / (EXPECTED_SHARE + (1 - EXPECTED_SHARE) * p)
                alone = [(a, b, chance([s], len(weight), known.decay)) for a, b, s in segments]
                alone = [x for x in alone if x[2] <= PASSAGE_CHANCE]
                if alone:
                    spans = [m.span() for m in texts.LETTER_WORD.finditer(column[i].as_py())]
                    passages[i] = [
                        {"start": spans[a][0], "end": spans[b - 1][1], "chance": c} for a, b, c in alone
                    ]
            yield batch.append_column("score", pa.array(found)).append_column(
                "passages", pa.array(passages, passage)
            )

    fields = "score double, passages array<struct<start:int,end:int,chance:double>>"
    empty = docs.sparkSession.createDataFrame([], fields).schema
    return kept.mapInArrow(run, type(empty)([*kept.schema.fields, *empty.fields]))


def labelled_documents(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """Up to ``rows`` documents with their ``toxic`` label, picked by a hash of the id.

    The picked labels number ``rows`` at most, so they are broadcast and the
    texts need no shuffle.
    """
    picked = labels.filter("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic")
    picked = picked.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document is kept from training: crc32 of its id as text, modulo the folds."""
    return F.crc32(doc_id.cast("string").cast("binary")) % folds == fold


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    labels = spark.read.parquet(table_path(data_dir, "labels"))
    held = held_out(F.col("doc_id"), 5, 0)
    lexicon = fit(labelled_documents(docs, labels.filter(~held)))
    return score(docs, lexicon).select(
        "doc_id",
        held.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "passages",
    )
