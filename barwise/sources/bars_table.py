"""The bars table on shared storage: Parquet in a fixed number of buckets of symbols.

A table is a folder of commits and a small file for each version::

    <root>/bars/commit=<id>/bucket=<n>/part-*.parquet
    <root>/versions/<number>      (one JSON line per bucket: bucket, commit)

A symbol's name decides its bucket, so the files stay few however many symbols
there are. A commit holds the buckets that it wrote and no others. A version
names, for every bucket, the commit that holds its current rows, so an update
writes only what changed and a reader opens only the folders named. Version
files appear whole, by a rename: a reader sees one version or the next, and a
job stopped before the rename leaves the table as it was. Two writers that
start from the same version cannot both commit.
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.schemas import BARS

#: Folders of a commit at most. Symbols are dealt out over them.
BUCKETS = 64

STORED = T.StructType([
    *BARS.fields, T.StructField("commit", T.StringType()), T.StructField("bucket", T.IntegerType())
])


def bucket_of(symbol: str) -> int:
    """The bucket that holds a symbol's rows."""
    return zlib.crc32(symbol.encode()) % BUCKETS


def bucket() -> Column:
    """``bucket_of`` the column ``symbol``."""
    return F.coalesce(F.crc32("symbol") % BUCKETS, F.lit(0)).cast("int")


class Version(NamedTuple):
    """A committed state of the table."""

    number: int
    commits: dict[int, str]  # the commit that holds each bucket's rows


class ConcurrentCommit(RuntimeError):
    """Another writer committed the version that this one was about to."""


def _located(spark: SparkSession, path: str):
    """A path's Hadoop file system, and the path in its terms."""
    located = spark._jvm.org.apache.hadoop.fs.Path(path)
    return located.getFileSystem(spark._jsc.hadoopConfiguration()), located


def current_version(spark: SparkSession, root: str) -> Version | None:
    """The latest committed version, or None for a new table."""
    files, folder = _located(spark, f"{root}/versions")
    if not files.exists(folder):
        return None
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    committed = [name for name in names if name.isdigit()]
    if not committed:
        return None
    latest = max(committed, key=int)
    lines = spark.read.schema("bucket int, commit string").json(f"{root}/versions/{latest}")
    return Version(int(latest), {r["bucket"]: r["commit"] for r in lines.collect()})


def _commit(spark: SparkSession, root: str, version: Version) -> None:
    """Publish a version; fails if one of its number exists."""
    files, staged = _located(spark, f"{root}/versions/_{uuid.uuid4().hex}")
    _, target = _located(spark, f"{root}/versions/{version.number:012d}")
    lines = [json.dumps({"bucket": b, "commit": c}) + "\n" for b, c in sorted(version.commits.items())]
    out = files.create(staged, False)
    out.write(bytearray("".join(lines).encode()))
    out.close()
    if files.exists(target) or not files.rename(staged, target):
        files.delete(staged, False)
        raise ConcurrentCommit(f"version {version.number} of {root} exists; merge again from there")


def _layout(bars: DataFrame) -> DataFrame:
    """Add ``bucket``, hash-partition on it, and sort by symbol and date before the write.

    Each bucket lands in one task, so its folder gets one file whose rows run
    in order (tight min/max statistics for filters). A symbol holds at most one
    row per calendar date, so buckets are alike however skewed the feed was.
    Hash partitioning needs no sampling pass, unlike range partitioning, which
    would compute the input twice.
    """
    return bars.withColumn("bucket", bucket()).repartition("bucket").sortWithinPartitions("bucket", "symbol", "date")


def _write(spark: SparkSession, root: str, bars: DataFrame, previous: Version | None, kept: dict[int, str]) -> Version:
    """Write ``bars`` as a commit and publish it together with the ``kept`` buckets."""
    commit = f"c{uuid.uuid4().hex}"
    folder = f"{root}/bars/commit={commit}"
    _layout(bars.select(*BARS.fieldNames())).write.partitionBy("bucket").parquet(folder)
    written = spark.read.schema(STORED).parquet(folder).select("bucket").distinct().collect()
    number = 0 if previous is None else previous.number + 1
    version = Version(number, kept | {r["bucket"]: commit for r in written})
    _commit(spark, root, version)
    return version


def write_bars(spark: SparkSession, root: str, bars: DataFrame) -> Version:
    """Replace the table's contents with ``bars``."""
    return _write(spark, root, bars, current_version(spark, root), {})


def replace_buckets(spark: SparkSession, root: str, rewritten: DataFrame, previous: Version | None) -> Version:
    """Give the buckets in ``rewritten`` its rows; all others keep their files.

    ``previous`` is the version that the rows were made from. If another
    writer has committed since, this raises ``ConcurrentCommit``.
    """
    return _write(spark, root, rewritten, previous, previous.commits if previous else {})


def replace_symbols(spark: SparkSession, root: str, rewritten: DataFrame, previous: Version | None) -> Version:
    """Give the symbols in ``rewritten`` its rows; all others keep theirs.

    Buckets without any of them keep their files. For ``previous`` see ``replace_buckets``.
    """
    if previous is None:
        return replace_buckets(spark, root, rewritten, previous)
    symbols = rewritten.select("symbol").distinct()
    buckets = [r["bucket"] for r in symbols.select(bucket().alias("bucket")).distinct().collect()]
    others = read_buckets(spark, root, previous, buckets).join(symbols, "symbol", "left_anti")
    return replace_buckets(spark, root, rewritten.select(*BARS.fieldNames()).unionByName(others), previous)


def read_buckets(spark: SparkSession, root: str, version: Version | None, buckets: Collection[int]) -> DataFrame:
    """The rows of some buckets at ``version``.

    Which files to open follows from partition filters, before any is read.
    """
    held = version.commits if version else {}
    commits = {b: held[b] for b in buckets if b in held}
    if not commits:
        return spark.createDataFrame([], BARS)
    folders = [f"{root}/bars/commit={c}" for c in sorted(set(commits.values()))]
    rows = spark.read.schema(STORED).option("basePath", f"{root}/bars").parquet(*folders)
    if len(commits) < len(held) or len(folders) > 1:
        rows = rows.filter(F.concat_ws("/", "commit", "bucket").isin([f"{c}/{b}" for b, c in commits.items()]))
    return rows.select(*BARS.fieldNames())


def read_bars(
    spark: SparkSession, root: str, version: Version | None = None, symbols: Collection[str] | None = None
) -> DataFrame:
    """The table's rows at ``version`` (default: the latest), of all or only some symbols.

    A table never written reads as an empty frame.
    """
    version = version or current_version(spark, root)
    if symbols is None:
        return read_buckets(spark, root, version, version.commits if version else ())
    rows = read_buckets(spark, root, version, {bucket_of(s) for s in symbols})
    return rows.filter(F.col("symbol").isin(list(symbols)))
