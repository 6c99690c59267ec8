"""Token counts of texts without encoding them.

Most pre-tokens of ordinary text are tokens themselves. Which vocabulary
strings encode alone as one token is proven once, by encoding the whole
vocabulary; pre-tokens found in that set count as one and only the others
are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.llm import byte_pair, texts
from barwise.sources.tables import table_path

#: Tokens that a document may have before it is over the context length.
TOKEN_LIMIT = 1024


def whole_tokens(vocabulary: byte_pair.Vocabulary) -> frozenset[str]:
    """The strings that are one pre-token and encode as exactly one token."""
    pattern, strings = regex.compile(byte_pair.PRE_TOKENS), []
    for piece in vocabulary.pieces:
        try:
            text = piece.decode()
        except UnicodeDecodeError:
            continue  # part of a character, never a pre-token
        if text in vocabulary.special or pattern.findall(text) == [text]:
            strings.append(text)
    ids = byte_pair.encode_tokens(strings, vocabulary)
    sizes = np.diff(ids.offsets.to_numpy())
    return frozenset(s for s, n in zip(strings, sizes) if n == 1)


def count_column(column: pa.Array, vocabulary: byte_pair.Vocabulary, whole: frozenset[str]) -> pa.Array:
    """Number of tokens of every text of a column."""
    pieces = byte_pair.split_pieces(column, vocabulary.special)
    sizes = np.ones(len(pieces.tokens), np.int64)
    rest = [i for i, t in enumerate(pieces.tokens) if t not in whole]
    merged = byte_pair.encode_tokens([pieces.tokens[i] for i in rest], vocabulary)
    sizes[rest] = np.diff(merged.offsets.to_numpy())
    inner = sizes[pieces.chunks.values.to_numpy(zero_copy_only=False)]
    chunks = texts.run_sums(inner, pieces.chunks.offsets.to_numpy())
    return pa.array(texts.run_sums(chunks[pieces.codes], pieces.bounds))


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add ``n_tokens``, the number of tokens of each document's whole ``text``.

    Equals the length of the tokenizer library's result without added begin or
    end tokens. Null and empty texts have 0 tokens; all rows and columns stay.
    """
    vocabulary = byte_pair.load_vocabulary(vocabulary_path)
    shared = docs.sparkSession.sparkContext.broadcast((vocabulary, whole_tokens(vocabulary)))
    return byte_pair.map_column(
        docs,
        "text",
        T.StructField("n_tokens", T.LongType()),
        lambda: lambda column: count_column(column, *shared.value),
    )


def document_sizes(spark: SparkSession, data_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    docs = spark.read.parquet(table_path(data_dir, "documents")).select(
        "doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    )
    counted = count_tokens(docs, vocabulary_path or byte_pair.default_vocabulary())
    return counted.select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    )
