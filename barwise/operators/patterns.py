"""Past charts of the whole market that resemble each symbol's newest bars.

The newest patterns are the questions, all past patterns the answers. A task
searches the histories of one bucket of symbols for the matches of many
questions. It halves its past patterns again and again by their shape, and leaves
out every half that is farther from a question than the matches known already.
A first share of the buckets is searched beforehand, so that the others start
with close matches. Only the best few of each question leave a task, and no match
is lost: what is left out is certain to be farther.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.operators.grouping import spread_by
from barwise.operators.indicators import bar_window, forward_return

#: Bars of a pattern, and bars after it whose return is shown.
PATTERN, HORIZON = 20, 5

#: Matches of each symbol.
MATCHES = 5

#: Newest patterns, and histories, that a task compares.
BLOCK_SYMBOLS, BUCKET_SYMBOLS = 262_144, 512

#: One of so many buckets is searched first.
FIRST_SHARE = 32

#: Past patterns that are compared at once, and distances that are kept until they are ranked.
GROUP, PENDING = 256, 1 << 20

#: Squared distances are first worked out in single precision, which is exact to less than this.
SLACK = 1e-4

#: The slowest waves of a pattern, as unit vectors. They hold most of a chart's shape.
WAVES = (np.cos(np.pi * np.outer(np.arange(PATTERN) + 0.5, np.arange(1, 9)) / PATTERN) * math.sqrt(2 / PATTERN)).astype(
    np.float32
)

_MATCH = "symbol string, match_symbol string, match_day int, distance double, future_returns double"


def scaled(windows: np.ndarray) -> np.ndarray:
    """Each row shifted and scaled to mean 0 and population standard deviation 1."""
    centred = windows - windows.mean(1, keepdims=True)
    return centred / centred.std(1, keepdims=True)


class _Past:
    """All patterns of some symbols' histories that a fifth later bar follows."""

    def __init__(self, histories: pd.DataFrame):
        closes, bar, owner, later, shapes, offset = [np.zeros(0)], [], [], [], [np.zeros((0, PATTERN), np.float32)], 0
        for number, row in enumerate(histories.itertuples()):
            own, after, future = (np.asarray(x, float) for x in (row.closes, row.later, row.future))
            if len(own) >= PATTERN:
                windows = np.lib.stride_tricks.sliding_window_view(own, PATTERN)
                usable = np.isfinite(windows).all(1) & (windows.max(1) > windows.min(1))
                first = np.flatnonzero(usable & ~np.isnan(future[PATTERN - 1 :]) & ~np.isnan(after[PATTERN - 1 :]))
                shapes.append(scaled(windows[first]).astype(np.float32))
                bar.append(first + offset)
                owner.append(np.full(len(first), number))
                later.append(after[first + PATTERN - 1])
            closes.append(own)
            offset += len(own)
        self.closes, self.shapes = np.concatenate(closes), np.concatenate(shapes)
        self.bar, self.owner = (np.concatenate([np.zeros(0, np.int64), *x]) for x in (bar, owner))
        self.later = np.concatenate([np.zeros(0), *later])

    def exact(self, patterns: np.ndarray) -> np.ndarray:
        """Some patterns' shapes in double precision."""
        return scaled(self.closes[self.bar[patterns][:, None] + np.arange(PATTERN)])


class _Search:
    """The best matches of the newest patterns so far, and how near a further one has to be."""

    def __init__(self, past: _Past, newest: np.ndarray, starts: np.ndarray, limit: np.ndarray):
        self.past, self.newest, self.starts, self.limit = past, newest, starts, limit.copy()
        self.single = newest.astype(np.float32)
        self.found = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        self.pending: list[tuple[np.ndarray, np.ndarray]] = []
        self.waiting = 0

    def products(self, patterns: np.ndarray, questions: np.ndarray) -> np.ndarray:
        """Inner products, larger for nearer patterns; minus infinity for patterns that end too late for a question."""
        products = self.past.shapes[patterns] @ self.single[questions].T
        late = self.past.later[patterns]
        if late.max() >= self.starts[questions].min():
            products[late[:, None] >= self.starts[questions]] = -np.inf
        return products

    def reach(self, questions: np.ndarray) -> np.ndarray:
        """Squared distance within which a pattern can still be among the matches."""
        return np.minimum((self.limit[questions] + 2e-6) ** 2 + SLACK, 1e9).astype(np.float32)

    def first_limits(self) -> None:
        """Limits for questions without one, from a few patterns of each symbol."""
        owner, unknown = self.past.owner, np.flatnonzero(np.isinf(self.limit))
        some = np.arange(0, len(owner), max(1, len(owner) // 4096))
        starts = np.flatnonzero(np.diff(owner[some], prepend=-1))
        if len(starts) < MATCHES:
            return
        for at in range(0, len(unknown), 1024):
            questions = unknown[at : at + 1024]
            nearest = np.maximum.reduceat(self.products(some, questions), starts, axis=0)
            least = np.partition(nearest, -MATCHES, axis=0)[-MATCHES]
            # All patterns have the same length as vectors, so products give the distances.
            self.limit[questions] = np.sqrt(np.maximum(2 * PATTERN - 2 * least, 0) + SLACK)

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Questions, their matches' pattern numbers, and the distances."""
        if len(self.past.bar) and len(self.newest):
            unknown = np.flatnonzero(np.isinf(self.limit))
            self.first_limits()
            waves, asked = self.past.shapes @ WAVES, self.single @ WAVES
            # Some of the patterns give questions without a limit a close one before all are searched.
            if len(unknown):
                self.search(waves, asked, np.arange(0, len(waves), 16), unknown)
            self.search(waves, asked, np.arange(len(waves)), np.arange(len(asked)))
        return self.found

    def search(self, waves: np.ndarray, asked: np.ndarray, patterns: np.ndarray, questions: np.ndarray) -> None:
        """Compare questions with those groups of patterns that can hold a match."""
        todo = [(patterns, questions)]
        while todo:
            patterns, questions = todo.pop()
            own, at = waves[patterns], asked[questions]
            # A pattern is at least as far as the box that holds its group's waves.
            outside = at - np.clip(at, own.min(0), own.max(0))
            questions = questions[np.einsum("ij,ij->i", outside, outside) <= self.reach(questions)]
            if not len(questions):
                continue
            if len(patterns) <= GROUP:
                self.compare(patterns, questions)
                continue
            half = len(patterns) // 2
            order = np.argpartition(own[:, own.var(0).argmax()], half)
            todo += [(patterns[order[:half]], questions), (patterns[order[half:]], questions)]
        self.rank()

    def compare(self, patterns: np.ndarray, questions: np.ndarray) -> None:
        for at in range(0, len(questions), 4096):
            some = questions[at : at + 4096]
            near = np.flatnonzero(self.products(patterns, some) >= PATTERN - self.reach(some) / 2)
            row, column = np.divmod(near, len(some))
            self.pending.append((some[column], patterns[row]))
            self.waiting += len(near)
            if self.waiting > PENDING:
                self.rank()

    def rank(self) -> None:
        """Keep the best matches of each question: one of each symbol, the earliest of equal ones."""
        question, pattern = (np.concatenate(x) for x in zip(*self.pending)) if self.pending else self.found[:2]
        self.pending, self.waiting = [], 0
        distance = np.concatenate([
            np.round(np.sqrt(((self.past.exact(pattern[i : i + 65536]) - self.newest[question[i : i + 65536]]) ** 2).sum(1)), 6)
            for i in range(0, len(pattern), 65536)
        ] or [np.zeros(0)])
        question, pattern, distance = (np.concatenate(x) for x in zip(self.found, (question, pattern, distance)))
        owner = self.past.owner[pattern]
        # Patterns are numbered by symbol, then by date.
        order = np.lexsort((pattern, distance, owner, question))
        pair = question[order] * (len(self.past.owner) + 1) + owner[order]
        order = order[np.diff(pair, prepend=-1) != 0]
        order = order[np.lexsort((owner[order], distance[order], question[order]))]
        asked = question[order]
        place = np.arange(len(asked)) - np.searchsorted(asked, asked)
        last = order[place == MATCHES - 1]
        self.limit[question[last]] = np.minimum(self.limit[question[last]], distance[last])
        order = order[place < MATCHES]
        self.found = question[order], pattern[order], distance[order]


def _compare(questions: pd.DataFrame, histories: pd.DataFrame) -> pd.DataFrame:
    """The best matches of a block's newest patterns among the histories of a bucket."""
    if not len(questions) or not len(histories):
        return pd.DataFrame(columns=["symbol", "match_symbol", "match_day", "distance", "future_returns"])
    histories = histories.sort_values("symbol")
    past = _Past(histories)
    newest = scaled(np.stack(questions["newest"].to_list()).astype(float))
    limit = questions["limit"].to_numpy(float)
    question, pattern, distance = _Search(past, newest, questions["start"].to_numpy(), limit).run()
    last = past.bar[pattern] + PATTERN - 1
    return pd.DataFrame({
        "symbol": questions["symbol"].to_numpy()[question],
        "match_symbol": histories["symbol"].to_numpy()[past.owner[pattern]],
        "match_day": np.concatenate(histories["days"].to_list())[last],
        "distance": distance,
        "future_returns": np.concatenate(histories["future"].to_list()).astype(float)[last],
    })


def similar_patterns(bars: DataFrame) -> DataFrame:
    """Up to five matches of each symbol's newest 20 bars, from (symbol, date, close), and what followed them.

    A pattern needs 20 closes that are known, finite and not all equal. Each
    symbol, the asking one included, offers only its most similar pattern, the
    earliest of equal ones. Matches rank by distance, then by symbol.
    """
    order = bar_window()
    rows = bars.filter("symbol is not null").select(
        "symbol",
        F.struct(
            F.unix_date("date").alias("day"),
            F.col("close").cast("double").alias("close"),
            F.unix_date(F.lead("date", HORIZON).over(order)).alias("later"),
            forward_return(F.col("close"), order, HORIZON).alias("future"),
        ).alias("bar"),
    )
    series = rows.groupBy("symbol").agg(F.sort_array(F.collect_list("bar")).alias("bars")).select(
        "symbol",
        F.col("bars.day").alias("days"),
        F.col("bars.close").alias("closes"),
        F.col("bars.later").alias("later"),
        F.col("bars.future").alias("future"),
    ).checkpoint()
    count = series.count()
    blocks, buckets = math.ceil(count / BLOCK_SYMBOLS) or 1, math.ceil(count / BUCKET_SYMBOLS) or 1

    def dealt(number: int):
        return F.pmod(F.xxhash64("symbol"), F.lit(number)).cast("int")

    def each(number: int):
        return F.explode(F.sequence(F.lit(0), F.lit(number - 1)))

    newest = series.filter(F.size("closes") >= PATTERN).select(
        "symbol", F.slice("closes", -PATTERN, PATTERN).alias("newest"), F.element_at("days", -PATTERN).alias("start")
    )
    known = ~F.exists("newest", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    newest = newest.filter(known & (F.array_min("newest") < F.array_max("newest")))
    histories = series.withColumn("bucket", dealt(buckets)).withColumn("block", each(blocks))
    keys = ["block", "bucket"]
    ranked = Window.partitionBy("symbol").orderBy("distance", "match_symbol")

    def search(asked: DataFrame, part: Column) -> DataFrame:
        questions = asked.withColumn("block", dealt(blocks)).withColumn("bucket", each(buckets)).filter(part)
        found = spread_by(questions, *keys).groupBy(*keys).cogroup(
            spread_by(histories.filter(part), *keys).groupBy(*keys)
        )
        return found.applyInPandas(lambda a, b: _compare(a, b), _MATCH)

    first = F.col("bucket") % FIRST_SHARE == 0
    matches = search(newest.withColumn("limit", F.lit(float("inf"))), first)
    if buckets > 1:
        matches = matches.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= MATCHES).drop("rank")
        matches = matches.checkpoint()
        # A match in another bucket has to be as near as the last one known.
        limits = matches.groupBy("symbol").agg(
            F.when(F.count("*") == MATCHES, F.max("distance")).otherwise(float("inf")).alias("limit")
        )
        limited = newest.join(limits, "symbol", "left").select(
            "symbol", "newest", "start", F.coalesce("limit", F.lit(float("inf"))).alias("limit")
        ).checkpoint()
        matches = matches.unionByName(search(limited, ~first))
    matches = matches.withColumn("rank", F.row_number().over(ranked))
    return matches.filter(F.col("rank") <= MATCHES).select(
        "symbol", "rank", "match_symbol", F.date_from_unix_date("match_day").alias("match_date"), "distance",
        "future_returns",
    )
