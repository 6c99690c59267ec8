"""URL rules decided by a cascade of Bloom filters.

A rule names a host and the start of a path. A URL can only be matched by
rules that equal one of its candidate keys: the last labels of its host plus
the first characters of its path, for the few shapes (labels, characters)
that the rules have. Whether a key is a rule is answered by filters alone:
the first level holds the rules, the second the keys of the corpus that the
first one takes for rules by mistake, the third the rules that the second one
takes for mistakes, and so on until no mistake is left. As the levels are
built over every candidate key of the corpus, the answers are exact, and no
URL is joined or shuffled to get them.

Everything is built-in Spark expressions. The filters' size depends on the
number of rules (some 20 to 70 bits each), not on the corpus.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwise.session import fresh_dir
from barwise.sources.tables import table_path

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Hash functions of each level.
HASHES = 4

#: By how much a level errs less often than the number of listed keys asks for.
SPARE = 16

#: The rules of the crawl: (host, start of the path, verdict).
CRAWL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def host_of(url: Column) -> Column:
    """Host with A-Z lower-cased: after the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    return F.translate(F.coalesce(host, F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """Path: what follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def _candidate(host: Column, path: Column, labels: int, length: int) -> Column:
    """The key that a rule with so many host labels and path characters would need, or null."""
    fits = (F.length(host) > 0) & (F.length(path) >= length) & (F.size(F.split(host, r"\.")) >= labels)
    return F.when(fits, F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, length)))


class Cascade:
    """Exact membership of corpus keys in a listed set, as Bloom filters of alternating meaning."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.levels = spark, folder, []

    def _positions(self, key: Column, level: int) -> list[Column]:
        bits = F.lit(self.levels[level])
        return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), bits) for i in range(HASHES)]

    def column(self, level: int) -> str:
        """Name of the column that holds a level's filter, unique to this cascade."""
        return f"{self.folder.rpartition('/')[2]}_{level}"

    def attach(self, rows: DataFrame, *levels: int) -> DataFrame:
        """Add the levels' filters (by default all) as columns, each read once as a scalar."""
        for level in levels or range(len(self.levels)):
            words = self.spark.read.parquet(f"{self.folder}/filter{level}").scalar()
            rows = rows.withColumn(self.column(level), words)
        return rows

    def hit(self, key: Column, level: int) -> Column:
        """Whether one level's filter, attached to the rows, holds the key or seems to."""
        words, found = F.col(self.column(level)), F.lit(True)
        for p in self._positions(key, level):
            mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(p, F.lit(64)).cast("int"))
            word = F.get(words, F.floor(p / 64).cast("int"))
            found = found & (word.bitwiseAND(mask) != 0)
        return found

    def _write(self, keys: DataFrame, count: int, rate: float) -> None:
        """Add a level that holds ``keys`` and errs on about ``rate`` of other keys."""
        level = len(self.levels)
        bits = math.ceil(-HASHES * count / math.log(1 - rate ** (1 / HASHES)))
        self.levels.append(64 * math.ceil(bits / 64))
        one = F.expr("shiftleft(1L, cast(pmod(position, 64) as int))")
        words = (
            keys.select(F.explode(F.array(*self._positions(F.col("key"), level))).alias("position"))
            .groupBy(F.floor(F.col("position") / 64).alias("id"))
            .agg(F.bit_or(one).alias("word"))
        )
        dense = self.spark.range(self.levels[level] // 64).join(words, "id", "left")
        row = F.struct("id", F.coalesce("word", F.lit(0).cast("long")).alias("word"))
        dense.agg(F.sort_array(F.collect_list(row))["word"].alias("words")).write.parquet(
            f"{self.folder}/filter{level}"
        )

    def build(self, listed: DataFrame, universe: DataFrame, universe_size: int) -> Cascade:
        """Fill the levels from the listed keys and all keys of the corpus (column ``key``).

        The first level's error rate follows from the share of listed keys, so
        that far fewer mistakes than listed keys go on to the next level.
        """
        listed = listed.distinct()
        count = listed.count()
        members, others, size = listed, universe, count
        while size:
            first = not self.levels
            rate = min(1.0, count / max(1, universe_size)) if first else 1.0
            self._write(members, size, rate / SPARE)
            level = len(self.levels) - 1
            mistaken = self.attach(others, level).filter(self.hit(F.col("key"), level)).select("key")
            if first:
                mistaken = mistaken.join(listed, "key", "left_anti").distinct()
            path = f"{self.folder}/keys{level}"
            mistaken.write.parquet(path)
            members, others = self.spark.read.parquet(path), members
            size = members.count()
        return self

    def contains(self, key: Column) -> Column:
        """Whether a key of the corpus is listed; false for a null key. Needs all levels attached."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(self.hit(key, level), answer).otherwise(F.lit(level % 2 == 1))
        return key.isNotNull() & answer


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Host, path, deciding rule and verdict of every URL.

    ``urls`` has columns ``id`` and ``url``; ``rules`` has ``host``, ``path``
    and ``verdict`` (allow or block). A rule fits its host and all subdomains
    when the URL's path starts with the rule's. The longest fitting rule wins,
    of two equally long ones that with the longer host; a key listed with both
    verdicts blocks. A URL without a fitting rule gets ``default`` and a null
    rule. Null URLs and URLs without ``://`` have an empty host and path and
    fit no rule. Repeated rows are judged one by one; rules with a null are
    ignored.
    """
    spark = urls.sparkSession
    keyed = rules.dropna().select(
        F.concat("host", "path").alias("key"),
        F.size(F.split("host", r"\.")).alias("labels"),
        F.length("path").alias("length"),
        "verdict",
    )
    shapes = sorted(tuple(r) for r in keyed.select("labels", "length").distinct().collect())
    parts = urls.select("id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    keys = [f"key{i}" for i in range(len(shapes))]
    parts = parts.select(
        "*",
        *(_candidate(F.col("host"), F.col("path"), *s).alias(k) for k, s in zip(keys, shapes)),
    )
    none = F.lit(None).cast("struct<size:int,host:int,rule:string,verdict:string>")
    found = [none, none]
    if shapes:
        universe = parts.select(F.explode(F.array(*keys)).alias("key")).filter("key is not null")
        size = urls.count() * len(shapes)
        blocked = keyed.filter("verdict = 'block'").select("key")
        allowed = keyed.filter("verdict = 'allow'").select("key").join(blocked, "key", "left_anti")
        for verdict, listed in (("block", blocked), ("allow", allowed)):
            cascade = Cascade(spark, fresh_dir(spark, "url_filter")).build(listed, universe, size)
            parts = cascade.attach(parts)
            for k, (_, length) in zip(keys, shapes):
                match = F.struct(
                    F.length(k).alias("size"),
                    (F.length(k) - length).alias("host"),
                    F.col(k).alias("rule"),
                    F.lit(verdict).alias("verdict"),
                )
                found.append(F.when(cascade.contains(F.col(k)), match))
    best = F.greatest(*found)
    return parts.select("id", "host", "path", best.alias("best")).select(
        "id", "host", "path", F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge the URL of every crawled page by the crawl's rules."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    rules = F.array(*(F.struct(*map(F.lit, rule)) for rule in CRAWL_RULES))
    rules = spark.range(1).select(F.inline(rules).alias("host", "path", "verdict"))
    judged = judge_urls(pages.select(F.col("page_id").alias("id"), "url"), rules)
    return judged.withColumnRenamed("id", "page_id")
