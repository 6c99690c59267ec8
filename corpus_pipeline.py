"""From raw documents to token ids: the steps that prepare a training corpus.

Each step reads what its predecessor kept. All steps but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm import byte_pair, decontaminate, near_copies, repeats, toxicity
from barwise.session import fresh_dir
from barwise.sources.tables import table_path


def keeping_columns(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Apply a step that changes texts or drops rows; columns of any name come through it as they are."""
    used = {"doc_id", "text", "n_chars"}
    names = [n if n in used else f"other_{i}" for i, n in enumerate(docs.columns)]
    return step(docs.toDF(*names)).select(names).toDF(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likelier toxic than not, by a lexicon learned from the labelled ones."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    lexicon = toxicity.fit(toxicity.labelled_documents(docs, labels))
    return keeping_columns(docs, lambda rows: toxicity.score(rows, lexicon).filter("score < 0.5"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id."""
    copies = near_copies.near_copies(docs).filter("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages out of documents that earlier documents have."""
    cleaned = keeping_columns(docs, repeats.remove_repeats)
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def remove_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages of the benchmark out of documents."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    cleaned = decontaminate.remove_leaks(docs, benchmark)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document that is left."""
    encoded = byte_pair.encode(docs, byte_pair.default_vocabulary())
    return encoded.select("doc_id", "lang", "source", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", remove_repeats),
    ("benchmark", remove_benchmark),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All steps over ``documents``; each result is written to the shared folder and read again."""
    folder = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for number, (_, step) in enumerate(STAGES):
        step(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
