"""Byte-pair encoding of text columns with a pair occurrence index.

The distinct pre-tokens of a partition's texts lie side by side in one array
of symbols. An index maps each mergeable pair to all its positions there.
The pairs present are applied in ascending order of rank, each at all its
positions at once; a merge adds the new neighbouring pairs to the index.
A token's rank is above the ranks that build it, so one ascending pass is
enough. Texts then take the ids of their pre-tokens by position.

Reads tokenizer files of the byte-level BPE kind (vocabulary, merges and
added special tokens in JSON).
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.llm import texts
from barwise.sources.tables import table_path

#: How byte-level BPE splits text before merging: contractions, words, numbers, other signs, space.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Texts in which a space follows white space and precedes more of it, or ends the text.
_WIDE_SPACE = r"[\x09-\x0D\x1C-\x20\x{85}\p{Z}] ([\x09-\x0D\x1C-\x20\x{85}\p{Z}]|\z)"

#: Words of which the patterns above make one pre-token, together with the space before them.
_PLAIN_WORD = r"\A[A-Za-zÀ-ÖØ-öø-ÿ]+\z"

VOCABULARY_FILE = "byte_bpe_50k.json"


def default_vocabulary() -> str:
    """Path of the vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


class Vocabulary(NamedTuple):
    """Merges and tokens of a tokenizer; small enough to broadcast (a few MB)."""

    pairs: np.ndarray  # left id * 2^32 + right id of every merge, ascending
    ranks: np.ndarray  # rank of each of these pairs
    merged: np.ndarray  # id that the merge of a rank gives
    byte_ids: np.ndarray  # id of each single byte
    pieces: list[bytes]  # bytes of every id
    special: dict[str, int]  # strings that are one token wherever they stand


def _byte_signs() -> dict[str, int]:
    """The printable sign that stands for each byte in vocabulary files."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def load_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE tokenizer file."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    signs, ids = _byte_signs(), stored["model"]["vocab"]
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    pieces = [b""] * (1 + max([*ids.values(), *special.values()]))
    for token, i in ids.items():
        if token not in special:
            pieces[i] = bytes(signs[c] for c in token)
    for token, i in special.items():
        pieces[i] = token.encode()
    merges = [m if isinstance(m, list) else m.split(" ") for m in stored["model"]["merges"]]
    pairs = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
    order = np.argsort(pairs)
    return Vocabulary(
        pairs[order],
        order,
        np.array([ids[a + b] for a, b in merges], np.int64),
        np.array([ids[sign] for sign, _ in sorted(signs.items(), key=lambda x: x[1])], np.int64),
        pieces,
        special,
    )


def merge_pairs(tokens: list[bytes], vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Encode byte strings; string ``i`` gets ``ids[bounds[i]:bounds[i + 1]]``."""
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    symbols = vocabulary.byte_ids[np.frombuffer(b"".join(tokens), np.uint8)]
    n = len(symbols)
    ends = np.cumsum(sizes)
    # A dead cell with no symbol stands at n; links that leave a string lead there.
    symbols = np.append(symbols, -1)
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    after[ends[sizes > 0] - 1] = n
    before[(ends - sizes)[sizes > 0]] = n
    occurrences: dict[int, list[np.ndarray]] = {}
    active: list[int] = []

    def add(left: np.ndarray) -> None:
        """Enter the pairs that start at these positions into the index."""
        keys = symbols[left] << 32 | symbols[after[left]]
        at = np.minimum(np.searchsorted(vocabulary.pairs, keys), len(vocabulary.pairs) - 1)
        known = np.flatnonzero(vocabulary.pairs[at] == keys)
        if not len(known):
            return
        ranks, left = vocabulary.ranks[at[known]], left[known]
        order = np.argsort(ranks, kind="stable")
        ranks, left = ranks[order], left[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        starts = [0, *cuts.tolist(), len(ranks)]
        for rank, start, end in zip(ranks[starts[:-1]].tolist(), starts, starts[1:]):
            if rank not in occurrences:
                occurrences[rank] = []
                heapq.heappush(active, rank)
            occurrences[rank].append(left[start:end])

    if len(vocabulary.pairs):
        inner = np.flatnonzero(after[:n] < n)
        add(inner)
    by_rank = np.empty(len(vocabulary.pairs), np.int64)
    by_rank[vocabulary.ranks] = vocabulary.pairs
    while active:
        rank = heapq.heappop(active)
        found = occurrences.pop(rank)
        left = found[0] if len(found) == 1 else np.concatenate(found)
        first, second = by_rank[rank] >> 32, by_rank[rank] & 0xFFFFFFFF
        left = left[(symbols[left] == first) & (symbols[after[left]] == second)]
        if len(found) > 1 or first == second:
            left = np.unique(left)
        if first == second and len(left) > 1:
            # In a run of equal symbols every other pair merges, from the left.
            index = np.arange(len(left))
            chained = np.append(False, after[left[:-1]] == left[1:])
            start = np.maximum.accumulate(np.where(chained, 0, index))
            left = left[(index - start) % 2 == 0]
        if not len(left):
            continue
        gone = after[left]
        beyond = after[gone]
        symbols[left], symbols[gone] = vocabulary.merged[rank], -1
        after[left] = beyond
        before[beyond] = left
        ahead = before[left]
        add(np.concatenate([ahead[ahead < n], left[beyond < n]]))
    alive = symbols[:n] >= 0
    kept = np.concatenate([[0], np.cumsum(alive)])
    return symbols[:n][alive], kept[np.concatenate([[0], ends])]


def pre_tokens(text: str, special: dict[str, int], pattern: regex.Pattern) -> list[str]:
    """The pre-tokens of a text; special strings stand alone."""
    if not any(s in text for s in special):
        return pattern.findall(text)
    cut = regex.split("(" + "|".join(map(regex.escape, sorted(special, key=len, reverse=True))) + ")", text)
    return [t for i, part in enumerate(cut) for t in ([part] if i % 2 else pattern.findall(part))]


class Pieces(NamedTuple):
    """Texts as pre-tokens: text i has chunks ``codes[bounds[i]:bounds[i + 1]]``."""

    codes: np.ndarray
    bounds: np.ndarray
    chunks: pa.ListArray  # of each distinct chunk, the indices of its pre-tokens
    tokens: list[str]  # the distinct pre-tokens


def split_pieces(column: pa.Array, special: dict[str, int]) -> Pieces:
    """Cut texts into pre-tokens, looking at each distinct stretch between spaces once.

    A space always starts a pre-token unless white space stands on both
    sides; texts with such spaces or special strings are split as a whole.
    """
    filled = pc.fill_null(column.cast(pa.string()), "")
    whole = pc.match_substring_regex(filled, _WIDE_SPACE)
    for token in special:
        whole = pc.or_(whole, pc.match_substring(filled, token))
    parts = pc.split_pattern(pc.if_else(whole, "", filled), " ")
    bounds = parts.offsets.to_numpy().astype(np.int64)
    strings = parts.values.slice(bounds[0], bounds[-1] - bounds[0])
    bounds = bounds - bounds[0]
    coded = strings.dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    # A text's first stretch has no space before it.
    first = pc.if_else(whole, filled, strings.take(pa.array(bounds[:-1])))
    codes[bounds[:-1]] = len(coded.dictionary) + np.arange(len(filled))
    pattern = regex.compile(PRE_TOKENS)
    word = texts.to_list(pc.match_substring_regex(coded.dictionary, _PLAIN_WORD))
    spaced = pc.binary_join_element_wise("", coded.dictionary, " ")
    spaced = ([s] if w else pattern.findall(s) for s, w in zip(texts.to_list(spaced), word))
    found, ends = [], [0]
    for tokens in chain(spaced, (pre_tokens(s, special, pattern) for s in texts.to_list(first))):
        found += tokens
        ends.append(len(found))
    distinct = pa.array(found, pa.string()).dictionary_encode()
    chunks = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), distinct.indices)
    return Pieces(codes, bounds, chunks, texts.to_list(distinct.dictionary))


def encode_tokens(tokens: list[str], vocabulary: Vocabulary) -> pa.ListArray:
    """Ids of each pre-token."""
    plain = [b"" if t in vocabulary.special else t.encode() for t in tokens]
    ids, bounds = merge_pairs(plain, vocabulary)
    marked = [i for i, t in enumerate(tokens) if t in vocabulary.special]
    if marked:
        ids = np.insert(ids, bounds[marked], [vocabulary.special[tokens[i]] for i in marked])
        extra = np.zeros(len(bounds), np.int64)
        extra[np.array(marked) + 1] = 1
        bounds = bounds + np.cumsum(extra)
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))


def encode_column(column: pa.Array, vocabulary: Vocabulary) -> pa.ListArray:
    """Token ids of every text of a column."""
    pieces = split_pieces(column, vocabulary.special)
    ids = encode_tokens(pieces.tokens, vocabulary)
    flat = pieces.chunks.take(pa.array(pieces.codes))
    tokens = ids.take(flat.flatten())
    at = flat.offsets.to_numpy()[pieces.bounds]
    return pa.ListArray.from_arrays(pa.array(tokens.offsets.to_numpy()[at], pa.int32()), tokens.flatten())


def decode_column(ids: pa.ListArray, pieces: pa.Array) -> pa.Array:
    """Texts of lists of token ids; bytes that form no character become U+FFFD."""
    bounds = ids.offsets.to_numpy()
    joined = pieces.take(ids.values.slice(bounds[0], bounds[-1] - bounds[0]))
    offsets = joined.offsets if hasattr(joined, "offsets") else np.frombuffer(joined.buffers()[1], np.int32)
    offsets = np.asarray(offsets)[: len(joined) + 1][bounds - bounds[0]]
    raw = pa.BinaryArray.from_buffers(
        pa.binary(), len(ids), [None, pa.py_buffer(np.ascontiguousarray(offsets)), joined.buffers()[2]]
    )
    try:
        return raw.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([b.decode("utf-8", "replace") for b in raw.to_pylist()], pa.string())


def map_column(
    rows: DataFrame,
    column: str,
    added: T.StructField,
    make: Callable[[], Callable[[pa.Array], pa.Array]],
    most: int = texts.SLICE_BYTES,
) -> DataFrame:
    """Add a column computed from another one, a slice of rows at a time.

    ``make`` runs once in each task and returns the function of the column.
    An existing column of the added one's name is replaced.
    """
    kept = rows.drop(added.name)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        for batch in texts.slices(batches, column, most):
            yield batch.append_column(added.name, compute(batch.column(column)))

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, added]))


def encode(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add ``ids``, the token ids of each document's whole ``text``.

    The ids equal those of the tokenizer library without added begin or end
    tokens; special strings inside a text are one token. Null and empty texts
    have no ids. All other columns are kept, repeated rows too.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(vocabulary_path))
    added = T.StructField("ids", T.ArrayType(T.IntegerType()))
    return map_column(
        docs, "text", added, lambda: lambda column: encode_column(column, shared.value)
    )


def decode(encoded: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add ``decoded``, the text of each row's ``ids``, special tokens included; null ids give null."""
    shared = encoded.sparkSession.sparkContext.broadcast(load_vocabulary(vocabulary_path).pieces)
    kept = encoded.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(shared.value, pa.binary())
        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part = batch.slice(start, 2000)
                ids = part.column("ids")
                text = decode_column(pc.fill_null(ids, pa.scalar([], ids.type)), pieces)
                text = pc.if_else(pc.is_valid(ids), text, None)
                yield part.append_column("decoded", text)

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField("decoded", T.StringType())]))


def encode_and_decode(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add ``ids`` and ``decoded`` in one pass over ``text``, as ``encode`` and ``decode`` do in two."""
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(vocabulary_path))
    kept = docs.drop("ids", "decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = pa.array(shared.value.pieces, pa.binary())
        for batch in texts.slices(batches, "text"):
            ids = encode_column(batch.column("text"), shared.value)
            yield batch.append_column("ids", ids).append_column("decoded", decode_column(ids, pieces))

    added = [T.StructField("ids", T.ArrayType(T.IntegerType())), T.StructField("decoded", T.StringType())]
    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, *added]))


def document_tokens(
    spark: SparkSession, data_dir: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Encode and decode every document and give the number of tokens and digests of both results."""
    path = vocabulary_path or default_vocabulary()
    docs = spark.read.parquet(table_path(data_dir, "documents")).select("doc_id", "text")
    return encode_and_decode(docs, path).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
