"""Log probability of texts by partial matching of byte contexts.

The model is a trie of the byte contexts of a training corpus, up to
``ORDER`` bytes long. A byte is predicted from the longest context the trie
holds; if it never followed there, an escape probability is paid and the next
shorter context is asked, from which the bytes already excluded are taken out
(symbol exclusion, escape method D). Texts are read as lower-cased words, each
ended by a space, the last one by a newline, so that the probabilities of all
texts sum to one.

Counting is one pass over the corpus: shorter contexts are sums of longer
ones. No context is left out. Those above a share of the corpus are in a trie
that every task has. Bytes after all others are sent to the counts, which are
dealt out by the last bytes of the context: so each part has all that its
contexts escape to, and makes a trie of its own. For comparison, every text
also gets the base probability from counts of its words, exact for every word:
words above a share of the corpus are looked up in the task, all others by a
join.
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
from barwise.operators.grouping import task_slots
from barwise.session import fresh_dir
from barwise.sources.tables import table_path

#: Bytes of the longest context.
ORDER = 5

#: Bytes of a context by which the counts are dealt out. Counts of shorter contexts go to every part.
SUFFIX = 3

#: Share of the corpus' bytes after a context above which it is looked up without sending the byte.
CONTEXT_SHARE = 5e-7

#: Share of the corpus' words above which a word is looked up without a join.
WORD_SHARE = 2e-6

#: Bytes of text that a task counts, and that it scores, at a time. Each byte takes some 40 more
#: on the way; counts of larger slices are fewer.
COUNTED_BYTES, SCORED_BYTES = 2 << 20, 1 << 20

#: Byte strings are handled in blocks of this size, so that the arrays stay in the CPU's cache.
BLOCK = 1 << 18

_ENDS = "\n" * ORDER

#: Marks a key of the trie as a context of ``ORDER`` bytes.
_LONGEST = np.uint64((2 * ORDER + 3) << 56)


class Trie(NamedTuple):
    """Contexts and their followers in one open-addressing hash table.

    A key holds up to six bytes and, in its top byte, the order and whether it
    is a context alone. Contexts come first, then one empty place, then the
    followers. Values are log10 probabilities, and by how much these change
    when the step came from an escape.
    """

    missing: int  # the empty place
    shift: int
    slots: np.ndarray  # position in the arrays below
    keys: np.ndarray
    direct: np.ndarray  # of a follower: log p; of a context: log escape
    mass: np.ndarray  # of a follower: log of its occurrences less a half; of a context: log of
    # what the next shorter one has left after exclusion
    escape: np.ndarray  # of contexts only: log escape from the next shorter one after exclusion


def _stream(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of texts as words with ends, each after ``ORDER`` newlines; and where each text starts."""
    joined = pc.binary_join_element_wise(_ENDS, pc.binary_join(words, " "), "\n", "")
    _, offsets, data = joined.buffers()
    bounds = np.frombuffer(offsets, np.int32)[joined.offset : joined.offset + len(joined) + 1]
    return np.frombuffer(data, np.uint8), bounds.astype(np.int64)


def _normal(column: pa.Array) -> pa.ListArray:
    """Lower-cased words of each text, without empty strings."""
    words = texts.split_words(column)
    values = words.vocabulary.take(pa.array(words.codes))
    return pa.ListArray.from_arrays(pa.array(words.bounds, pa.int32()), values), words


def _keys(data: np.ndarray, start: int, end: int) -> np.ndarray:
    """For positions start to end: the byte there and the ``ORDER`` bytes before it, as one integer."""
    keys = np.zeros(end - start, np.uint64)
    for j in range(ORDER, -1, -1):
        keys <<= np.uint64(8)
        keys |= data[start - j : end - j]
    return keys


def _inner(bounds: np.ndarray, size: int) -> np.ndarray:
    """Which bytes of a stream are predicted: all but the newlines before each text."""
    inner = np.ones(size, bool)
    for j in range(ORDER):
        inner[bounds[:-1] + j] = False
    return inner


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their counts, and contexts with the byte that follows and their counts."""
    for batch in texts.slices(batches, "text", COUNTED_BYTES):
        lists, words = _normal(batch.column("text"))
        times = pa.array(np.bincount(words.codes, minlength=len(words.vocabulary)))
        yield pa.RecordBatch.from_arrays(
            [words.vocabulary.cast(pa.string()), pa.nulls(len(times), pa.int64()), times], ["word", "gram", "times"]
        )
        data, bounds = _stream(lists)
        inner = _inner(bounds, len(data))
        grams = np.concatenate([
            _keys(data, s, min(s + BLOCK, len(data)))[inner[s : s + BLOCK]] for s in range(ORDER, len(data), BLOCK)
        ] or [np.zeros(0, np.uint64)]) if inner[:ORDER].sum() == 0 else np.zeros(0, np.uint64)
        distinct, times = np.unique(grams, return_counts=True)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(distinct), pa.string()), pa.array(distinct.view(np.int64)), pa.array(times)],
            ["word", "gram", "times"],
        )


def build_trie(orders: list[tuple[np.ndarray, np.ndarray]]) -> Trie:
    """Make the lookup table from the (context and follower, count) arrays of orders 0, 1, 2 ...

    Keys ascend; the contexts of an order extend contexts of the order below.
    """
    contexts_, followers = [], []
    shorter = None
    for order, (grams, times) in enumerate(orders):
        tag = np.uint64(2 * order + 2) << np.uint64(56)
        contexts, first = np.unique(grams >> np.uint64(8), return_index=True)
        ends = np.append(first[1:], len(grams)).astype(np.int64)
        follow = np.diff(np.append(first, len(grams)))
        total = np.add.reduceat(times, first) if len(first) else times
        owner = np.repeat(np.arange(len(contexts)), follow)
        with np.errstate(divide="ignore", invalid="ignore"):
            direct = np.log10((times - 0.5) / total[owner])
            escape = np.log10(follow / 2 / total)
            if shorter is None:
                # Below order 0 every byte that never occurred is equally likely.
                mass, after = np.full(len(contexts), np.log10(max(1, 256 - len(grams)))), np.zeros(len(contexts))
            else:
                below, below_times, below_contexts, below_total, below_follow = shorter
                low = np.uint64((1 << 8 * order) - 1)
                same = below_times[np.searchsorted(below, grams & low)]
                parent = np.searchsorted(below_contexts, contexts & (low >> np.uint64(8)))
                left = below_total[parent] - np.add.reduceat(same, first)
                new = below_follow[parent] - follow
                mass = np.where(left > 0, np.log10(np.maximum(left, 0.5)), 0.0)
                after = np.where(new > 0, np.log10(np.maximum(new, 0.5) / 2) - mass, 0.0)
        followers.append((grams | tag, direct.astype(np.float32), np.log10(times - 0.5).astype(np.float32)))
        values = (escape.astype(np.float32), mass.astype(np.float32), after.astype(np.float32))
        contexts_.append((contexts | tag | np.uint64(1 << 56), *values))
        shorter = grams, times, contexts, total, follow
    missing = sum(len(p[0]) for p in contexts_)
    contexts_.append((np.zeros(1, np.uint64), *3 * [np.zeros(1, np.float32)]))
    keys, direct, mass = (np.concatenate([p[i] for p in contexts_ + followers]) for i in range(3))
    bits = max(4, int(2 * len(keys)).bit_length())
    slots = np.full(1 << bits, missing, np.int32)
    waiting = np.delete(np.arange(len(keys), dtype=np.int32), missing)
    at = _slot(keys[waiting], 64 - bits)
    while len(waiting):
        free = slots[at] == missing
        slots[at[free]] = waiting[free]
        out = slots[at] != waiting
        waiting, at = waiting[out], (at[out] + 1) & (len(slots) - 1)
    return Trie(missing, 64 - bits, slots, keys, direct, mass, np.concatenate([p[3] for p in contexts_]))


def _slot(keys: np.ndarray, shift: int) -> np.ndarray:
    mixed = (keys ^ (keys >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(shift)).astype(np.int64)


def _find(trie: Trie, keys: np.ndarray) -> np.ndarray:
    """Position of each key in the trie's arrays; the empty place if it is missing."""
    missing = trie.missing
    slot = _slot(keys, trie.shift)
    found = trie.slots[slot]
    wrong = np.flatnonzero((trie.keys[found] != keys) & (found != missing))
    while len(wrong):
        slot[wrong] = (slot[wrong] + 1) & (len(trie.slots) - 1)
        found[wrong] = trie.slots[slot[wrong]]
        wrong = wrong[(trie.keys[found[wrong]] != keys[wrong]) & (found[wrong] != missing)]
    return found


def log_probabilities(grams: np.ndarray, trie: Trie, orders: int = ORDER) -> np.ndarray:
    """log10 probability of the last byte of each key after the bytes before it."""
    missing = trie.missing
    result = np.zeros(len(grams))
    open_, escaped = np.arange(len(grams)), np.full(len(grams), missing)
    for order in range(orders, -1, -1):
        tag = np.uint64(2 * order + 2) << np.uint64(56)
        keys = grams[open_] & np.uint64((1 << 8 * (order + 1)) - 1)
        at = _find(trie, keys | tag)
        hit = at != missing
        before = escaped[open_[hit]]
        after_escape = trie.mass[at[hit]] - trie.mass[before]
        result[open_[hit]] += np.where(before == missing, trie.direct[at[hit]], after_escape)
        open_, keys = open_[~hit], keys[~hit]
        if not len(open_):
            return result
        context = _find(trie, keys >> np.uint64(8) | tag | np.uint64(1 << 56))
        known = context != missing
        before = escaped[open_[known]]
        paid = np.where(before == missing, trie.direct[context[known]], trie.escape[before])
        result[open_[known]] += paid
        escaped[open_[known]] = context[known]
    # Bytes that the corpus never had.
    last = escaped[open_]
    result[open_] -= np.where(last == missing, np.log10(256), trie.mass[last])
    return result


class Model(NamedTuple):
    """What scoring needs: frequent contexts and words, and tables of all others' counts."""

    trie: Trie
    short: list[tuple[np.ndarray, np.ndarray]]  # all contexts of fewer than SUFFIX bytes, by order
    grams: DataFrame  # gram, times: of every longest context and its follower
    words: pa.Array  # frequent words
    times: np.ndarray  # and their counts
    counts: DataFrame  # word, times: of every other word
    tokens: int
    distinct: int


def _ascending(counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Contexts with followers, ascending, and their counts."""
    keys = counts.column("gram").to_numpy().view(np.uint64)
    rank = np.argsort(keys)
    return keys[rank], counts.column("times").to_numpy()[rank]


def _longer(grams: np.ndarray, times: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Counts of the contexts of ``SUFFIX`` bytes and more, from those of the longest."""
    orders = []
    for order in range(SUFFIX, ORDER + 1):
        keys = grams & np.uint64((1 << 8 * (order + 1)) - 1)
        rank = np.argsort(keys)
        keys, first = np.unique(keys[rank], return_index=True)
        orders.append((keys, np.add.reduceat(times[rank], first) if len(first) else times))
    return orders


def _sent_scores(sent: DataFrame, model: Model) -> DataFrame:
    """Sums by row of the log probabilities of ``gram``, from the counts of all contexts."""
    shared = sent.sparkSession.sparkContext.broadcast(model.short)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, trie = [(np.zeros(0, np.uint64), np.zeros(0, np.int64))], None
        for batch in batches:
            grams = batch.column("gram").to_numpy().view(np.uint64)
            counted = batch.column("row").null_count  # the counts come first
            if counted:
                counts.append((grams[:counted].copy(), batch.column("times")[:counted].to_numpy().copy()))
            if counted == len(grams):
                continue
            if trie is None:
                trie = build_trie(shared.value + _longer(*map(np.concatenate, zip(*counts))))
                counts.clear()
            rows, at = np.unique(batch.column("row")[counted:].to_numpy(), return_inverse=True)
            sums = np.bincount(at, log_probabilities(grams[counted:], trie))
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(sums)], ["row", "score"])

    none = F.lit(None).cast("long")
    both = model.grams.select(none.alias("row"), "gram", "times").union(sent.select("row", "gram", none))
    suffix = F.shiftright("gram", 8).bitwiseAND(F.lit((1 << 8 * SUFFIX) - 1))
    # Every part gives a sum for each text, so their number must not follow the size of the counts.
    return both.repartition(task_slots(both), suffix).sortWithinPartitions("row").mapInArrow(run, "row long, score double")


def fit(docs: DataFrame) -> Model:
    """Count contexts and words of all rows with ``text``; a null text counts as an empty one."""
    spark = docs.sparkSession
    folder = fresh_dir(spark, "matching")
    docs = docs.select("text")
    counted = docs.mapInArrow(_counts, "word string, gram long, times long")
    # One sum for both: contexts are told apart from words by a null.
    counted.groupBy("word", "gram").agg(F.sum("times").alias("times")).write.parquet(f"{folder}/counts")
    counted = spark.read.parquet(f"{folder}/counts")
    words, grams = counted.filter("word is not null"), counted.filter("gram is not null")
    total = words.agg(F.count("*").alias("v"), F.sum("times").alias("n")).first()
    texts_read = docs.count()
    tokens = (total["n"] or 0) + texts_read
    size = grams.agg(F.sum("times")).first()[0] or 1
    orders, short = [], []
    for order in range(ORDER + 1):
        context = F.shiftright("gram", 8)
        cut = grams.select(F.col("gram").bitwiseAND(F.lit((1 << 8 * (order + 1)) - 1)).alias("gram"), "times")
        cut = cut.groupBy("gram").agg(F.sum("times").alias("times"))
        if order < SUFFIX:
            short.append(_ascending(cut.toArrow()))
        kept = cut.groupBy(context.alias("context")).agg(F.sum("times").alias("total"))
        kept = kept.filter(F.col("total") >= CONTEXT_SHARE * size).select("context")
        found = cut.withColumn("context", context).join(kept, "context", "left_semi").select("gram", "times")
        orders.append(_ascending(found.toArrow()))
    frequent = words.filter(F.col("times") >= WORD_SHARE * tokens).select("word", "times").toArrow()
    return Model(
        build_trie(orders),
        short,
        grams.select("gram", "times"),
        frequent.column("word").combine_chunks(),
        frequent.column("times").to_numpy(),
        words.filter(F.col("times") < WORD_SHARE * tokens).select("word", "times"),
        tokens,
        total["v"] + (1 if texts_read else 0),
    )


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Score every row's whole ``text``: returns doc_id, n_tokens, n_known, base_score and score.

    Tokens are the words and one end. Repeated rows are scored one by one; a
    null text counts as an empty one, of which only the end is scored.
    """
    spark = docs.sparkSession
    ends = docs.sparkSession.sparkContext.broadcast(
        (model.trie, model.words, model.times, model.tokens, model.distinct)
    )
    trained = model.tokens - (model.counts.agg(F.sum("times")).first()[0] or 0) - int(model.times.sum())
    parts = (
        "row long, doc_id long, word string, times long, n_tokens long, known long, base double, score double, gram long"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, frequent, times, tokens, distinct = ends.value
        unit = np.log10(tokens + distinct + 1.0)
        times = np.append(times, 0)
        for batch in texts.slices(batches, "text", SCORED_BYTES):
            size = batch.num_rows
            lists, words = _normal(batch.column("text"))
            at = pc.fill_null(pc.index_in(words.vocabulary, frequent), len(frequent)).to_numpy(zero_copy_only=False)
            seen = times[at]
            known = texts.run_sums((seen > 0).astype(np.int64)[words.codes], words.bounds)
            n_tokens = np.diff(words.bounds) + 1
            base = texts.run_sums(np.log10(seen + 1.0)[words.codes], words.bounds)
            base += np.log10(trained + 1.0) - n_tokens * unit
            data, bounds = _stream(lists)
            sums, sent = np.zeros(size), []
            inner = _inner(bounds, len(data))
            text = np.repeat(np.arange(size, dtype=np.int32), np.diff(bounds))
            for start in range(ORDER, len(data), BLOCK):
                end = min(start + BLOCK, len(data))
                used = inner[start:end]
                keys, owner = _keys(data, start, end)[used], text[start:end][used]
                here = _find(trie, keys >> np.uint64(8) | _LONGEST) != trie.missing
                sent.append((owner[~here], keys[~here]))
                first = text[start]
                found = np.bincount(owner[here] - first, log_probabilities(keys[here], trie))
                sums[first : first + len(found)] += found
            row, ids = batch.column("row"), batch.column("doc_id")
            for owner, keys in sent:
                none = pa.nulls(len(keys), pa.int64())
                real = none.cast(pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [row.take(pa.array(owner)), none, none.cast(pa.string()), none, none, none, real, real,
                     pa.array(keys.view(np.int64))],
                    _PARTS,
                )
            # A text's own row has a word that no text holds, different in each, to spread them in the join.
            mark = pc.binary_join_element_wise(" ", row.cast(pa.string()), "")
            whole = [row, ids, mark, pa.repeat(0, size), n_tokens, known + int(trained > 0), base, sums,
                     pa.nulls(size, pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in whole], _PARTS)
            rare = (seen == 0)[words.codes]
            pairs = np.repeat(np.arange(size), np.diff(words.bounds))[rare] * len(seen) + words.codes[rare]
            distinct_pairs, n = np.unique(pairs, return_counts=True)
            at_row, word = np.divmod(distinct_pairs, max(1, len(seen)))
            none = pa.nulls(len(n), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [row.take(pa.array(at_row)), none, words.vocabulary.take(pa.array(word)), pa.array(n),
                 none, none, none.cast(pa.float64()), none.cast(pa.float64()), none],
                _PARTS,
            )

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    folder = fresh_dir(spark, "matching")
    numbered.mapInArrow(run, parts).write.parquet(f"{folder}/parts")
    scored = spark.read.parquet(f"{folder}/parts")
    sent = _sent_scores(scored.filter("gram is not null"), model)
    counts = model.counts.select("word", F.col("times").alias("seen"))
    joined = scored.filter("gram is null").drop("gram").join(counts, "word", "left")
    joined = joined.unionByName(sent, allowMissingColumns=True)
    rare = F.coalesce("seen", F.lit(0))
    return (
        joined.groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("n_tokens").alias("n_tokens"),
            (F.sum(F.when(rare > 0, F.col("times")).otherwise(0)) + F.max("known")).alias("n_known"),
            (F.sum(F.col("times") * F.log10(rare + 1)) + F.max("base")).alias("base_score"),
            F.sum("score").alias("score"),
        )
        .drop("row")
    )


_PARTS = ["row", "doc_id", "word", "times", "n_tokens", "known", "base", "score", "gram"]


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    held = held_out(F.col("doc_id"), 7, 2)
    model = fit(docs.filter(~held))
    return score(docs, model).select(
        "doc_id", held.alias("held_out"), "n_tokens", "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score",
    )
