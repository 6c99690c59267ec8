"""Words of whole text columns as NumPy arrays, for use inside Arrow tasks.

Splitting and dictionary coding run in Arrow's C++ kernels on a column at a
time, so Python only touches each distinct word once per slice. All helpers
read whole texts; a null text counts as an empty one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes of text that a task works on at a time; one longer text is a slice of its own.
SLICE_BYTES = 4 << 20

#: The words that ``split_words`` finds with ``letters_only``, as a pattern for single texts.
LETTER_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

#: What stands between words.
SPACES = re.compile(r"[\x20\x09-\x0D]+")

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_LETTERS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in _LOWER)


class Words(NamedTuple):
    """The words of a column: text ``i`` holds ``codes[bounds[i]:bounds[i + 1]]``."""

    codes: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array


def slices(
    batches: Iterator[pa.RecordBatch], column: str, most: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows whose texts hold about ``most`` bytes together.

    After each run, memory that Arrow has freed but kept goes back to the
    system, since several workers of an executor share its limit.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most
        starts = np.flatnonzero(np.diff(part, prepend=part[0] - 1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)
            pa.default_memory_pool().release_unused()


def _translated(texts: pa.Array, table: bytes) -> pa.Array:
    """Every byte of a null-free string array mapped through a 256-byte table."""
    _, offsets, data = texts.buffers()
    used = np.frombuffer(offsets, np.int32)[texts.offset : texts.offset + len(texts) + 1]
    raw = data.slice(int(used[0]), int(used[-1] - used[0])).to_pybytes() if data else b""
    return pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(np.ascontiguousarray(used - used[0])), pa.py_buffer(raw.translate(table))
    )


def split_words(texts: pa.Array, letters_only: bool = False, lower: bool = True) -> Words:
    """Words of texts in which A-Z are lower-cased, or of the texts as they are without ``lower``.

    Words are runs of bytes other than ASCII white space; with
    ``letters_only``, runs of ASCII letters, digits and non-ASCII characters.
    """
    filled = pc.fill_null(texts.cast(pa.string()), "")
    if lower or letters_only:
        filled = _translated(filled, _LETTERS if letters_only else _LOWER)
    parts = pc.ascii_split_whitespace(filled)
    bounds = parts.offsets.to_numpy().astype(np.int64)
    words = parts.values.slice(bounds[0], bounds[-1] - bounds[0])
    # White space at either end of a text gives empty strings, which are no words.
    full = pc.binary_length(words).to_numpy(zero_copy_only=False) > 0
    bounds = np.concatenate([[0], np.cumsum(full)])[bounds - bounds[0]]
    coded = words.filter(pa.array(full)).dictionary_encode()
    return Words(coded.indices.to_numpy(zero_copy_only=False), bounds, coded.dictionary)


def to_list(values: pa.Array) -> list:
    """Python objects of an Arrow array; far faster for strings than its own method."""
    return values.to_numpy(zero_copy_only=False).tolist()


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string, the same in every task."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, to_list(strings)), np.uint64, len(strings))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def free_name(taken: list[str], name: str) -> str:
    """``name``, or a longer one that is not taken yet; upper and lower case count as equal."""
    used = {t.lower() for t in taken}
    while name.lower() in used:
        name = f"_{name}"
    return name


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for every i, 0 for an empty run."""
    sums = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def without(text: str, spans: list[tuple[int, int]]) -> str:
    """A text without the given stretches of characters, which ascend and do not overlap.

    Of the white space around a stretch only what stood before it stays.
    """
    kept, start = [], 0
    for a, b in spans:
        kept.append(text[start:a])
        start = b
        while start < len(text) and text[start] in " \t\n\r\v\f" and (not a or text[a - 1].isspace()):
            start += 1
    return "".join([*kept, text[start:]])
