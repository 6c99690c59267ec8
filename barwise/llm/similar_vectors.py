"""Links between embeddings of the same label by product quantisation.

A coarse quantiser gives every vector a home list, and a product quantiser a
short code for its residual there. A vector then visits the lists in which
similar vectors can stand, and reads its distances to their codes from a
table. As each code's own error is stored, the triangle inequality tells which
vectors can be close enough; only these are compared by exact cosine. The same
holds for the choice of lists, so nothing similar is missed, however well the
quantisers fit.

The quantisers are fitted on a bounded sample; all vectors are indexed. Equal
vectors are searched once and counted. Large lists and crowds of visitors are
cut into blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.llm.components import connected_components
from barwise.session import fresh_dir
from barwise.sources.tables import table_path

#: Least cosine of a link.
COSINE = 0.98

#: Vectors that the quantisers are fitted on at most, drawn by a hash of their id.
TRAINING_ROWS = 20_000

#: Inverted lists at most, parts of a vector that are coded apart, and codes of each part.
MOST_LISTS, PARTS, CODES = 1024, 8, 256

#: Vectors of a list, or visitors to it, that one task compares, about.
BLOCK_ROWS = 2048


class Quantiser(NamedTuple):
    lists: np.ndarray  # centroids
    codes: list[np.ndarray]  # for each part of the residual, its centroids
    cuts: np.ndarray  # bounds of the parts


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two matrices."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * a @ b.T, 0)


def _means(rows: np.ndarray, count: int, steps: int = 8) -> np.ndarray:
    """Centroids by k-means from evenly spaced rows; empty clusters keep their place."""
    centres = rows[np.linspace(0, len(rows) - 1, min(count, len(rows))).astype(int)]
    for _ in range(steps):
        near = _squares(rows, centres).argmin(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, near, rows)
        size = np.bincount(near, minlength=len(centres))[:, None]
        centres = np.where(size > 0, sums / np.maximum(size, 1), centres)
    return centres


def fit(sample: np.ndarray, lists: int) -> Quantiser:
    """Fit both quantisers on unit vectors."""
    centres = _means(sample, lists)
    rest = sample - centres[_squares(sample, centres).argmin(1)]
    cuts = np.linspace(0, sample.shape[1], min(PARTS, sample.shape[1]) + 1).astype(int)
    return Quantiser(centres, [_means(rest[:, a:b], CODES) for a, b in zip(cuts[:-1], cuts[1:])], cuts)


def unit_rows(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of length 1 in double precision, shorter ones filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    rows = np.zeros((len(vectors), size))
    rows[np.arange(size) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
    rows /= np.abs(rows).max(1, keepdims=True)  # no component is lost to a tiny or huge norm
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def _placed(quantiser: Quantiser, rows: np.ndarray, reach: float):
    """Home list, codes and coding error of each vector, and the lists that it has to visit."""
    squares = _squares(rows, quantiser.lists)
    home = squares.argmin(1)
    rest = rows - quantiser.lists[home]
    parts = [_squares(rest[:, a:b], c) for a, b, c in zip(quantiser.cuts[:-1], quantiser.cuts[1:], quantiser.codes)]
    codes = np.stack([p.argmin(1) for p in parts], 1).astype(np.uint8)
    error = np.sqrt(sum(p.min(1) for p in parts))
    # A vector within reach is in another list only if the plane between both centroids is within reach.
    between = np.sqrt(_squares(quantiser.lists, quantiser.lists))[home]
    visits = squares - squares.min(1, keepdims=True) <= 2 * between * reach + 1e-9
    # Each pair meets once: in the list with the higher number.
    return home, codes, error, visits & (np.arange(len(quantiser.lists)) >= home[:, None])


def _links(quantiser: Quantiser, size: int, cosine: float, reach: float):
    """A function that compares the visitors of a list's block with the vectors stored there."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        stored, visiting = rows[rows["stored"]], rows[~rows["stored"]]
        if stored.empty or visiting.empty:
            return pd.DataFrame({"node": [], "links": [], "root": []})
        here = int(rows["list"].iloc[0])
        x, q = (unit_rows(pa.array(r["embedding"], pa.list_(pa.float32())), size) for r in (stored, visiting))
        codes = np.stack([np.frombuffer(c, np.uint8) for c in stored["codes"]])
        rest = q - quantiser.lists[here]
        squares = np.zeros((len(q), len(x)))
        for i, (a, b) in enumerate(zip(quantiser.cuts[:-1], quantiser.cuts[1:])):
            squares += _squares(rest[:, a:b], quantiser.codes[i])[:, codes[:, i]]
        near = np.sqrt(squares) <= reach + stored["error"].to_numpy() + 1e-6
        ids, others = visiting["node"].to_numpy(), stored["node"].to_numpy()
        near &= (visiting["home"].to_numpy() != here)[:, None] | (ids[:, None] < others)
        i, j = np.nonzero(near)
        close = np.concatenate(
            [(q[i[s : s + 65536]] * x[j[s : s + 65536]]).sum(1) >= cosine for s in range(0, len(i), 65536)]
            or [np.zeros(0, bool)]
        )
        i, j = i[close], j[close]
        nodes, at = np.unique(np.concatenate([ids[i], others[j]]), return_inverse=True)
        first, second = at[: len(i)], at[len(i) :]
        links = np.bincount(first, stored["copies"].to_numpy()[j], len(nodes))
        links += np.bincount(second, visiting["copies"].to_numpy()[i], len(nodes))
        root = np.arange(len(nodes))
        while True:  # the links of a block become one link a node, to the smallest it reaches here
            least = np.minimum(root[first], root[second])
            new = root.copy()
            np.minimum.at(new, first, least)
            np.minimum.at(new, second, least)
            new = new[new]
            if (new == root).all():
                break
            root = new
        return pd.DataFrame({"node": nodes, "links": links.astype(np.int64), "root": nodes[root]})

    return run


def link_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links and groups of similar vectors: vec_id, n_links, component_id and kept.

    Rows of the same ``label`` are linked if the cosine of their ``embedding``
    is at least ``cosine``. ``n_links`` counts a row's linked rows, and
    ``component_id`` is the smallest vec_id reachable by links, its own
    included. Rows with a null label, and vectors that are null, empty, zero or
    hold a null or non-finite component, link with nothing. Of vectors of
    different length the shorter one counts as filled up with zeros. Rows that
    repeat a vec_id count as further vectors.
    """
    spark, folder = vectors.sparkSession, fresh_dir(vectors.sparkSession, "similar_vectors")
    vectors = vectors.select("vec_id", F.col("embedding").cast("array<float>").alias("embedding"), "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    equal = vectors.filter(usable).groupBy("label", "embedding")
    equal.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    count, size = nodes.agg(F.count("*"), F.max(F.size("embedding"))).first()
    found = spark.createDataFrame([], "node long, links long, component_id long")
    if count:
        sample = nodes.select("node", "embedding").orderBy(F.xxhash64("node"), "node").limit(TRAINING_ROWS)
        sample = unit_rows(sample.toArrow().column("embedding").combine_chunks(), size)
        quantiser = fit(sample, min(MOST_LISTS, max(1, int(math.sqrt(count) / 4))))
        reach = math.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-6
        shared = spark.sparkContext.broadcast(quantiser)

        def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                home, codes, error, visits = _placed(shared.value, unit_rows(batch.column("embedding"), size), reach)
                row, to = np.nonzero(visits)
                ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=batch.num_rows))])
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(n) for n in ("label", "embedding", "node", "copies")),
                        pa.array(home.astype(np.int32)),
                        pa.array([c.tobytes() for c in codes], pa.binary()),
                        pa.array(error),
                        pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(to, pa.int32())),
                    ],
                    ["label", "embedding", "node", "copies", "home", "codes", "error", "visits"],
                )

        label = nodes.schema["label"].dataType.simpleString()
        fields = f"label {label}, embedding array<float>, node long, copies long, home int, codes binary, error double"
        nodes.mapInArrow(place, f"{fields}, visits array<int>").write.parquet(f"{folder}/placed")
        placed = spark.read.parquet(f"{folder}/placed")
        stored = placed.drop("visits").withColumn("list", F.col("home")).withColumn("stored", F.lit(True))
        visiting = placed.withColumn("list", F.explode("visits")).drop("visits").withColumn("stored", F.lit(False))
        visiting = visiting.withColumn("codes", F.lit(None).cast("binary"))
        cell = ["label", "list"]
        visits = placed.select("label", F.explode("visits").alias("list")).groupBy(*cell).agg(
            F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("crowds")
        )
        blocks = stored.groupBy(*cell).agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
        sizes = visits.join(blocks, cell)

        def share(parts: str) -> F.Column:
            return F.pmod(F.xxhash64("node"), F.col(parts)).cast("int")

        stored = stored.join(sizes, cell).withColumn("block", share("blocks"))
        stored = stored.withColumn("crowd", F.explode(F.expr("sequence(0, crowds - 1)")))
        visiting = visiting.join(sizes, cell).withColumn("crowd", share("crowds"))
        visiting = visiting.withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)")))
        links = stored.unionByName(visiting).groupBy(*cell, "block", "crowd")
        compare = _links(quantiser, size, cosine, reach)
        links.applyInPandas(compare, "node long, links long, root long").write.parquet(f"{folder}/links")
        links = spark.read.parquet(f"{folder}/links")
        components = connected_components(links.select("node", "root")).withColumnRenamed("component", "component_id")
        found = links.groupBy("node").agg(F.sum("links").alias("links")).join(components, "node")
    known = nodes.join(found, "node", "left")
    result = vectors.join(known, ["label", "embedding"], "left")
    links = F.coalesce("links", F.lit(0)) + F.col("copies") - 1
    return result.select(
        "vec_id",
        F.when(usable, links).otherwise(F.lit(0)).cast("long").alias("n_links"),
        F.when(usable, F.coalesce("component_id", "node")).otherwise(F.col("vec_id")).alias("component_id"),
    ).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of similar vectors over all embeddings."""
    return link_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
