"""Near copies of documents by MinHash, confirmed on the full sets of shingles.

Every document becomes the set of its word shingles. Documents with equal sets
are one from then on. Many universal hash minima of a set are cut into bands;
sets that agree in a band are candidates. Where only two sets agree, which is
how chance brings unrelated ones together, their signatures are compared, and
the pair is dropped if too few minima are equal. The members of a larger band
are linked to its smallest document only, which keeps all candidates in one
group of connected sets without listing pairs. Inside a group all sets are compared in full: in
one task if the group is small, otherwise in blocks, first each block with
some common members, then what is still alone with every block. So a link is
never lost to a cap, and no group has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm import texts
from barwise.llm.components import connected_components
from barwise.session import fresh_dir
from barwise.sources.tables import table_path

#: Bands and minima in each. Sets with a similarity of 0.8 are missed once in 180,000 times; those
#: with one of 0.02, as unrelated texts have, agree in a band once in 600 billion times.
BANDS, ROWS = 66, 8

#: Minima of a signature, a byte each, and the share of equal ones from which on two sets are compared
#: in full: six standard errors below the least similarity.
SIGNATURE, AGREEMENT = 256, 0.65

#: Least similarity (intersection by union) of a link, in hundredths.
SIMILARITY = 80

#: A key is frequent if it has more than one row in so many; so at most as many keys are.
FREQUENT_EVERY = 10_000

#: Shingles of a block of sets that are compared in one task, about.
BLOCK_SHINGLES = 1_000_000

#: One member in so many of a block is compared with all blocks of its group.
COMMON_EVERY = 32


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, ascending: text i has ``hashes[bounds[i]:bounds[i + 1]]``.

    A text with fewer words than a shingle has one of all its words.
    """
    words = texts.split_words(column)
    coded = texts.mix(texts.hash_strings(words.vocabulary))[words.codes]
    lengths = np.diff(words.bounds)
    count = np.where(lengths == 0, 0, np.maximum(1, lengths - size + 1))
    bounds = np.concatenate([[0], np.cumsum(count)])
    first = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], count)
    end = np.repeat(words.bounds[1:], count)
    hashes = np.full(len(first), size, np.uint64)
    for j in range(size):
        inside = first + j < end
        hashes[inside] = texts.mix(hashes[inside] * np.uint64(31) + coded[(first + j)[inside]])
    parts = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    joined = np.concatenate(parts) if parts else hashes
    return joined, np.concatenate([[0], np.cumsum(sizes)])


def band_keys(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each non-empty set (a row), one key a band from its universal hash minima, and its signature."""
    random = np.random.default_rng(20240229)
    factors = random.integers(0, 1 << 32, BANDS * ROWS, np.uint32) | np.uint32(1)
    shifts = random.integers(0, 1 << 32, BANDS * ROWS, np.uint32)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    minima = np.empty((BANDS * ROWS, len(bounds) - 1), np.uint32)
    # In blocks of sets that stay in the CPU's cache for all hash functions.
    cuts = np.unique(np.append(np.flatnonzero(np.diff(bounds[:-1] // 65536, prepend=-1)), len(bounds) - 1))
    for a, b in zip(cuts[:-1], cuts[1:]):
        block, starts = short[bounds[a] : bounds[b]], bounds[a:b] - bounds[a]
        for i in range(BANDS * ROWS):
            minima[i, a:b] = np.minimum.reduceat(block * factors[i] + shifts[i], starts)
    keys = np.empty((len(bounds) - 1, BANDS), np.uint64)
    for band in range(BANDS):
        key = np.full(len(bounds) - 1, band, np.uint64)
        for row in range(ROWS):
            key = texts.mix(key + minima[band * ROWS + row])
        keys[:, band] = key
    return keys, minima[:SIGNATURE].astype(np.uint8).T


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches, "text"):
            hashes, bounds = shingle_sets(batch.column("text"), size)
            counts = np.diff(bounds)
            some = np.flatnonzero(counts)
            keys = np.zeros((len(counts), BANDS), np.uint64)
            signatures = np.zeros((len(counts), SIGNATURE), np.uint8)
            digests = np.zeros((2, len(counts)), np.uint64)
            if len(some):
                starts = np.append(bounds[some], bounds[-1])
                keys[some], signatures[some] = band_keys(hashes, starts)
                digests[0, some] = np.add.reduceat(texts.mix(hashes), starts[:-1])
                digests[1, some] = np.bitwise_xor.reduceat(texts.mix(hashes + np.uint64(1)), starts[:-1])
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(counts) + 1) * BANDS, pa.int32()), pa.array(keys.reshape(-1).view(np.int64))
            )
            offsets = pa.py_buffer(np.arange(len(counts) + 1, dtype=np.int32) * np.int32(SIGNATURE))
            packed = pa.BinaryArray.from_buffers(pa.binary(), len(counts), [None, offsets, pa.py_buffer(signatures)])
            columns = [batch.column("doc_id"), pa.array(counts), *(pa.array(d.view(np.int64)) for d in digests)]
            names = ["doc_id", "n_shingles", "d1", "d2", "bands", "signature"]
            yield pa.RecordBatch.from_arrays([*columns, lists, packed], names)

    return run


def _agreeing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs whose signatures have enough equal minima."""
    for batch in batches:
        one, other = (
            np.frombuffer(b"".join(batch.column(n).to_pylist()), np.uint8).reshape(-1, SIGNATURE)
            for n in ("signature", "other")
        )
        equal = (one == other).mean(1) >= AGREEMENT
        yield batch.select(["node", "least"]).filter(pa.array(equal))


def _sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in texts.slices(batches, "text"):
            hashes, bounds = shingle_sets(batch.column("text"), size)
            data = pa.BinaryArray.from_buffers(
                pa.binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * 8).astype(np.int32)), pa.py_buffer(hashes)]
            )
            kept = [batch.column(n) for n in ("node", "cluster", "blocks")]
            yield pa.RecordBatch.from_arrays([*kept, data], ["node", "cluster", "blocks", "shingles"])

    return run


def linked_sets(sets: list[np.ndarray], similarity: int = SIMILARITY) -> list[tuple[int, int]]:
    """Links that connect all sets which similar sets connect: each search compares with unseen sets only."""
    sizes = np.array([len(s) for s in sets])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    marked = np.zeros(codes.max(initial=0) + 1, bool)
    links, unseen = [], np.arange(len(sets))
    while len(unseen):
        waiting, unseen = [int(unseen[0])], unseen[1:]
        inner = np.concatenate([codes[bounds[i] : bounds[i + 1]] for i in unseen]) if len(unseen) else codes[:0]
        while waiting and len(unseen):
            one = waiting.pop()
            own = codes[bounds[one] : bounds[one + 1]]
            marked[own] = True
            starts = np.concatenate([[0], np.cumsum(sizes[unseen])[:-1]])
            common = np.add.reduceat(marked[inner], starts, dtype=np.int64)
            marked[own] = False
            near = 100 * common >= similarity * (len(own) + sizes[unseen] - common)
            if near.any():
                links += [(one, i) for i in unseen[near].tolist()]
                waiting += unseen[near].tolist()
                inner = inner[np.repeat(~near, sizes[unseen])]
                unseen = unseen[~near]
    return links


def _link_group(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.drop_duplicates("node")
    nodes = rows["node"].to_numpy()
    links = linked_sets([np.frombuffer(s, np.uint64) for s in rows["shingles"]])
    found = np.array(links, np.int64).reshape(-1, 2)
    return pd.DataFrame({"a": nodes[found[:, 0]], "b": nodes[found[:, 1]]})


def join_per_key(rows: DataFrame, table: DataFrame, key: str, total: int) -> DataFrame:
    """Join ``rows`` with a table of one row a key, whose column ``members`` counts the key's rows.

    Frequent keys, ``FREQUENT_EVERY`` at most, are broadcast, so the rows of a
    key that holds a large share of all ``total`` rows stay where they are.
    Only the others are shuffled.
    """
    frequent = F.col("members") > total / FREQUENT_EVERY
    few = table.filter(frequent)
    others = rows.join(F.broadcast(few.select(key)), key, "left_anti")
    return rows.join(F.broadcast(few), key).unionByName(others.join(table.filter(~frequent), key))


def _block(blocks: Column, salt: int = 0) -> Column:
    """The block of a group that a set belongs to."""
    return F.pmod(F.xxhash64("node", F.lit(salt)), blocks).cast("int")


def link_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per row: doc_id, n_shingles, component_id and kept, as described in ``near_copies``."""
    spark = docs.sparkSession
    folder = fresh_dir(spark, "near_copies")
    docs = docs.select("doc_id", "text")
    fields = "doc_id long, n_shingles long, d1 long, d2 long, bands array<long>, signature binary"
    docs.mapInArrow(_signatures(shingle_words), fields).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    usable = signed.filter("n_shingles > 0 and doc_id is not null")
    # Equal sets: one node each, the smallest document.
    same = ["n_shingles", "d1", "d2"]
    usable.groupBy(*same).agg(F.min("doc_id").alias("node")).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    # A node's own row; a repeated row of it only repeats its links.
    owners = usable.join(nodes.select("node"), F.col("doc_id") == F.col("node"), "left_semi")
    members = owners.select(F.col("doc_id").alias("node"), F.explode("bands").alias("band"))
    least = members.groupBy("band").agg(
        F.min("node").alias("least"), F.max("node").alias("most"), F.count("*").alias("members")
    )
    least.filter("least < most").write.parquet(f"{folder}/bands")
    bands = spark.read.parquet(f"{folder}/bands")
    pairs = bands.filter("members = 2").select(F.col("most").alias("node"), "least").distinct()
    signatures = owners.select(F.col("doc_id").alias("node"), "signature")
    pairs = pairs.join(signatures, "node").join(signatures.toDF("least", "other"), "least")
    pairs = pairs.select("node", "least", "signature", "other").mapInArrow(_agreeing, "node long, least long")
    shared = join_per_key(members, bands.filter("members > 2"), "band", nodes.count() * BANDS)
    candidates = shared.select("node", "least").union(pairs)
    clusters = connected_components(candidates).withColumnRenamed("component", "cluster")
    sized = clusters.join(nodes, "node").groupBy("cluster").agg(F.sum("n_shingles").alias("total"))
    blocks = F.ceil(F.col("total") / BLOCK_SHINGLES).cast("int")
    clusters = clusters.join(sized.select("cluster", blocks.alias("blocks")), "cluster")
    texts_of = docs.join(clusters, docs["doc_id"] == clusters["node"]).select("node", "cluster", "blocks", "text")
    fields = "node long, cluster long, blocks int, shingles binary"
    texts_of.mapInArrow(_sets(shingle_words), fields).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    def links_of(placed: DataFrame) -> DataFrame:
        return placed.groupBy("cluster", "part", "block").applyInPandas(_link_group, "a long, b long")

    own = sets.withColumn("block", _block(F.col("blocks")))
    everywhere = F.expr("sequence(0, blocks - 1)")
    common = sets.filter(F.col("blocks") > 1).filter(_block(F.col("blocks") * COMMON_EVERY, 1) == 0)
    placed = own.unionByName(common.withColumn("block", F.explode(everywhere)))
    links_of(placed.withColumn("part", F.lit(0))).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    found = connected_components(links)
    large = sets.filter(F.col("blocks") > 1)
    if not large.isEmpty():
        # All but the members of a group's largest component meet every block.
        named = large.select("node", "cluster").join(found, "node", "left")
        named = named.withColumn("component", F.coalesce("component", "node"))
        sizes = named.groupBy("cluster", "component").count()
        main = sizes.groupBy("cluster").agg(F.max(F.struct("count", "component"))["component"].alias("main"))
        alone = named.join(main, "cluster").filter("component != main").select("node", "cluster")
        parts = alone.join(large.select("node", "shingles"), "node").groupBy("cluster")
        parts = parts.agg(F.ceil(F.sum(F.octet_length("shingles")) / (8 * BLOCK_SHINGLES)).cast("int").alias("parts"))
        everyone = large.join(parts, "cluster").withColumn("block", _block(F.col("blocks")))
        everyone = everyone.withColumn("part", F.explode(F.expr("sequence(0, parts - 1)")))
        rest = large.join(alone.select("node"), "node", "left_semi").join(parts, "cluster")
        rest = rest.withColumn("part", _block(F.col("parts"), 2)).withColumn("block", F.explode(everywhere))
        links_of(everyone.unionByName(rest)).write.parquet(f"{folder}/more")
        found = connected_components(links.union(spark.read.parquet(f"{folder}/more")))
    components = nodes.join(found, "node", "left").select(*same, F.coalesce("component", "node").alias("component_id"))
    joined = signed.drop("bands", "signature").join(components, same, "left")
    component = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id"))
    return joined.select("doc_id", "n_shingles", F.coalesce(component, "doc_id").alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def near_copies(docs: DataFrame, shingle_words: int = 5) -> DataFrame:
    """The group of near copies that each document (``doc_id``, ``text``) is in.

    Two documents are linked if their sets of shingles, of ``shingle_words``
    words each with A-Z lower-cased, have a similarity of 0.8 or more.
    ``component_id`` is the smallest document reachable by links, the document
    itself included, and ``kept`` marks that one. Documents without words or
    text have no shingles and are alone, as are rows without an id. Repeated
    rows get equal results.
    """
    return link_documents(docs, shingle_words)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies over all documents, by shingles of four words."""
    return near_copies(spark.read.parquet(table_path(data_dir, "documents")), 4)
