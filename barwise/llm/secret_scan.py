"""Credentials in texts: marked ones by their context, others by the format that these teach.

Marked credentials are values given to a name such as ``password``, access
keys with a fixed start, and long hexadecimal numbers. From the values of each
kind a probabilistic automaton is inferred: all of them form a prefix tree with
counts, and states whose continuations do not differ significantly are merged.
Other automata are inferred from ordinary words and numbers. A word that no
context marks is a credential if its format is far likelier under a kind of
credentials than under any of these.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.llm import texts
from barwise.sources.tables import table_path

#: Kinds of marked credentials, with the pattern, the group that holds the value, and its least length.
KINDS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
        ),
        2,
        8,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 32),
}

#: Words without such a word in them need no search for marked credentials. One pattern for all kinds.
_HINT = r"(?i:password|passwd|secret|token|api_?key)|AKIA|[0-9a-f]{32}"

#: What may be a credential without a mark: characters of assigned values, not next to other letters.
CANDIDATE = re.compile(r"(?<!\w)[A-Za-z0-9+/_.=-]{8,}+(?!\w)")

#: Distinct values of each kind, and ordinary words, that an automaton is inferred from.
SAMPLE = 2000

#: Chance of keeping two states apart that continue alike.
SIGNIFICANCE = 0.05

#: How much likelier a kind must be than an ordinary word, as a power of ten. Few words are credentials.
EVIDENCE = 6.0

#: Kinds of ordinary words. One that mixes letters and digits may be an unmarked credential and teaches nothing.
ORDINARY = {
    "capitals": re.compile(r"[^a-z0-9]+"),
    "letters": re.compile(r"[^0-9]+"),
    "number": re.compile(r"[^A-Za-z]+"),
}

_SYMBOLS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"
_CODES = np.zeros(128, np.int64)
_CODES[[ord(c) for c in _SYMBOLS]] = np.arange(len(_SYMBOLS))

_SPAN = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("start", T.LongType()),
    T.StructField("end", T.LongType()),
    T.StructField("marked", T.BooleanType()),
])

_ARROW_SPANS = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("marked", pa.bool_())])
)


class Automata(NamedTuple):
    """One automaton for each kind; states of all of them are rows of the same tables."""

    kinds: list[str]
    starts: np.ndarray
    steps: np.ndarray  # state x symbol: next state
    odds: np.ndarray  # state x symbol: log10 probability; last column: of the end


def marked_spans(text: str) -> list[tuple[int, int, str, str]]:
    """Start, end, kind and value of marked credentials, by start and then kind.

    Matches of a kind do not overlap; those with a short value are dropped after matching.
    """
    spans = []
    for order, (kind, (pattern, group, least)) in enumerate(KINDS.items()):
        for m in pattern.finditer(text):
            if len(m[group]) >= least:
                spans.append((m.start(), order, m.end(), kind, m[group]))
    return [(start, end, kind, value) for start, _, end, kind, value in sorted(spans)]


def _infer(values: list[str]) -> list[tuple[dict[str, int], dict[str, int], int]]:
    """Merge the prefix tree of some values: for each state the next states, their counts and the ends.

    States are taken in order of their depth. Each is merged into the first
    earlier state that it agrees with, together with all that follows.
    """
    after, times, ends, arrivals = [{}], [{}], [0], [0]
    for value in values:
        state = 0
        arrivals[0] += 1
        for symbol in value:
            if symbol not in after[state]:
                after[state][symbol] = len(after)
                after.append({})
                times.append({})
                ends.append(0)
                arrivals.append(0)
            times[state][symbol] = times[state].get(symbol, 0) + 1
            state = after[state][symbol]
            arrivals[state] += 1
        ends[state] += 1
    bound = np.sqrt(0.5 * np.log(2 / SIGNIFICANCE))

    def agree(a: int, b: int) -> bool:
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            n, m = arrivals[a], arrivals[b]
            allowed = bound * (n**-0.5 + m**-0.5)
            if abs(ends[a] / n - ends[b] / m) > allowed:
                return False
            for symbol in times[a].keys() | times[b].keys():
                if abs(times[a].get(symbol, 0) / n - times[b].get(symbol, 0) / m) > allowed:
                    return False
                if symbol in after[a] and symbol in after[b]:
                    waiting.append((after[a][symbol], after[b][symbol]))
        return True

    def merge(a: int, b: int) -> None:
        waiting = [(a, b)]
        while waiting:
            a, b = waiting.pop()
            arrivals[a] += arrivals[b]
            ends[a] += ends[b]
            for symbol, count in times[b].items():
                times[a][symbol] = times[a].get(symbol, 0) + count
                if symbol in after[a]:
                    waiting.append((after[a][symbol], after[b][symbol]))
                else:
                    after[a][symbol] = after[b][symbol]

    final, seen, changed = [0], {0}, True
    while changed:
        changed = False
        for state in final:
            for symbol in sorted(after[state]):
                child = after[state][symbol]
                if child in seen:
                    continue
                changed = True
                same = next((earlier for earlier in final if agree(earlier, child)), None)
                if same is None:
                    final.append(child)
                    seen.add(child)
                else:
                    after[state][symbol] = same
                    merge(same, child)
    number = {state: i for i, state in enumerate(final)}
    return [({c: number[t] for c, t in after[s].items()}, times[s], ends[s]) for s in final]


def _automaton(examples: pd.DataFrame) -> pd.DataFrame:
    """One row for each state inferred from the values of one kind."""
    rows = []
    for state, (after, times, ends) in enumerate(_infer(sorted(examples["value"]))):
        # A symbol never seen here has a small chance and leads back to the start.
        total = np.log10(sum(times.values()) + ends + 0.1 * (len(_SYMBOLS) + 1))
        odds = [np.log10(n + 0.1) - total for n in [*(times.get(c, 0) for c in _SYMBOLS), ends]]
        rows.append((examples["kind"].iat[0], state, [after.get(c, 0) for c in _SYMBOLS], odds))
    return pd.DataFrame(rows, columns=["kind", "state", "steps", "odds"])


def _hinted(words: texts.Words) -> np.ndarray:
    """Which distinct words may belong to a marked credential."""
    return pc.match_substring_regex(words.vocabulary, _HINT).to_numpy(zero_copy_only=False)


def _candidates(vocabulary: pa.Array) -> tuple[list[str], np.ndarray]:
    """Candidates in distinct words, and the word of each. Full stops at the end belong to the sentence."""
    long = pc.match_substring_regex(vocabulary, "[A-Za-z0-9+/_.=-]{8}").to_numpy(zero_copy_only=False)
    listed = texts.to_list(vocabulary.filter(pa.array(long)))
    ends = np.cumsum(np.fromiter(map(len, listed), np.int64, len(listed)) + 1)
    found = [(m[0].rstrip("."), m.start()) for m in CANDIDATE.finditer("\n".join(listed))]
    found = [(value, start) for value, start in found if len(value) >= 8]
    starts = np.array([start for _, start in found], np.int64)
    return [value for value, _ in found], np.flatnonzero(long)[np.searchsorted(ends, starts, "right")]


def _holders(words: texts.Words, wanted: np.ndarray) -> np.ndarray:
    """Texts with any of the wanted distinct words."""
    return np.flatnonzero(texts.run_sums(wanted[words.codes].astype(np.int64), words.bounds))


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Values of marked credentials and ordinary words, with their kinds."""
    for batch in texts.slices(batches, "text"):
        column = batch.column("text")
        words = texts.split_words(column, lower=False)
        marked = {
            (kind, value.rstrip("."))
            for i in _holders(words, _hinted(words))
            for _, _, kind, value in marked_spans(column[i].as_py())
        }
        secret = {value for _, value in marked}
        rows = list(marked)
        for value in _candidates(words.vocabulary)[0]:
            kind = next((kind for kind, pattern in ORDINARY.items() if pattern.fullmatch(value)), None)
            if kind and value not in secret:
                rows.append((kind, value))
        columns = [pa.array([row[i] for row in rows], pa.string()) for i in (0, 1)]
        yield pa.RecordBatch.from_arrays(columns, ["kind", "value"])


def fit(docs: DataFrame) -> Automata:
    """Infer the formats of marked credentials and of ordinary words in all rows with a ``text``.

    All texts are searched. Of the distinct values of a kind, one for each of
    ``SAMPLE`` hash values is kept, so the model does not grow with the corpus.
    Without marked credentials, or without ordinary words to compare them with, no format is known.
    """
    found = docs.select("text").mapInArrow(_examples, "kind string, value string")
    key = F.xxhash64("value")
    kept = found.groupBy("kind", F.pmod(key, F.lit(SAMPLE)).alias("share")).agg(F.min_by("value", key).alias("value"))
    states = kept.groupBy("kind").applyInPandas(
        _automaton, "kind string, state long, steps array<long>, odds array<double>"
    )
    rows = states.toPandas().sort_values(["kind", "state"])
    kinds = [kind for kind in (*KINDS, *ORDINARY) if kind in set(rows["kind"])]
    if not set(kinds) & set(KINDS) or not set(kinds) & set(ORDINARY):
        return Automata([], np.zeros(0, np.int64), np.zeros((0, 0), np.int64), np.zeros((0, 0)))
    rows = pd.concat([rows[rows["kind"] == kind] for kind in kinds])
    sizes = [int((rows["kind"] == kind).sum()) for kind in kinds]
    starts = np.cumsum([0, *sizes])[:-1]
    steps = np.stack(rows["steps"].to_list()) + np.repeat(starts, sizes)[:, None]
    return Automata(kinds, starts, steps, np.stack(rows["odds"].to_list()))


def format_scores(values: list[str], model: Automata) -> np.ndarray:
    """log10 probability of each value under every kind's automaton."""
    sizes = np.fromiter(map(len, values), np.int64, len(values))
    order = np.argsort(-sizes, kind="stable")
    symbols = _CODES[np.frombuffer("".join(values).encode(), np.uint8)]
    first = (np.cumsum(sizes) - sizes)[order]
    state = np.repeat(model.starts[None], len(values), 0)
    scores = np.zeros(state.shape)
    left = np.searchsorted(-sizes[order], -np.arange(sizes.max(initial=0)), "left")
    for i, count in enumerate(left):
        symbol = symbols[first[:count] + i][:, None]
        scores[:count] += model.odds[state[:count], symbol]
        state[:count] = model.steps[state[:count], symbol]
    result = np.empty(scores.shape)
    result[order] = scores + model.odds[state, -1]
    return result


def _by_format(vocabulary: pa.Array, model: Automata) -> tuple[dict[str, str], np.ndarray]:
    """Candidates with the format of a credential and their kinds, and the distinct words that they are in."""
    values, words = _candidates(vocabulary) if model.kinds else ([], np.zeros(0, np.int64))
    if not values:
        return {}, words
    scores, secret = format_scores(values, model), sum(kind in KINDS for kind in model.kinds)
    least = np.array([KINDS[kind][2] for kind in model.kinds[:secret]])
    long = np.fromiter(map(len, values), np.int64, len(values))[:, None] >= least
    secrets = np.where(long, scores[:, :secret], -np.inf)
    best = secrets.argmax(1)
    likely = secrets.max(1) - scores[:, secret:].max(1) >= EVIDENCE
    return {values[i]: model.kinds[best[i]] for i in np.flatnonzero(likely)}, words[likely]


def scan(docs: DataFrame, model: Automata) -> DataFrame:
    """Add ``secrets`` to rows with a ``text``; a column of this name is replaced.

    Secrets have a kind, start and end in characters (the end is the first one
    after it), and whether their context or form marks them. A marked one
    includes the name that it is given to. They are listed by start and kind.
    One known by its format alone never overlaps a marked one. Null and empty
    texts have none. Every row is handled for itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kept = docs.drop("secrets")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches, "text"):
            column = batch.column("text")
            words = texts.split_words(column, lower=False)
            credentials, holding = _by_format(words.vocabulary, shared.value)
            wanted = _hinted(words).copy()
            wanted[holding] = True
            found = [[] for _ in range(batch.num_rows)]
            for i in _holders(words, wanted):
                text = column[i].as_py()
                spans = [(start, kind, end, True) for start, end, kind, _ in marked_spans(text)]
                marked = np.zeros(len(text) + 1, bool)
                for start, _, end, _ in spans:
                    marked[start:end] = True
                for m in CANDIDATE.finditer(text) if credentials else ():
                    value = m[0].rstrip(".")
                    if value in credentials and not marked[m.start() : m.start() + len(value)].any():
                        spans.append((m.start(), credentials[value], m.start() + len(value), False))
                order = list(KINDS)
                spans.sort(key=lambda span: (span[0], order.index(span[1])))
                found[i] = [{"kind": k, "start": s, "end": e, "marked": m} for s, k, e, m in spans]
            yield batch.append_column("secrets", pa.array(found, _ARROW_SPANS))

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField("secrets", T.ArrayType(_SPAN))]))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the marked ones by kind, their digest, and all of them."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    found = scan(docs, fit(docs)).withColumn("marked", F.filter("secrets", lambda s: s["marked"]))

    def listed(spans: str) -> Column:
        return F.expr(f"array_join(transform({spans}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')")

    counts = [
        F.expr(f"cast(size(filter(marked, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in KINDS
    ]
    return found.select(
        "doc_id", *counts, F.sha2(listed("marked").cast("binary"), 256).alias("base_sha256"), listed("secrets").alias("spans")
    )
