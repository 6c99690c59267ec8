"""The few strongest correlations that connect all symbols which move together.

The result is a maximum spanning forest. A link that is the weakest of a cycle
is in no such forest, whatever other links there are, so each task first
reduces its own pairs to a forest. Forests have fewer links than symbols; they
are merged in two further steps, and no task ever holds all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Shared observations that a correlation needs to count.
MIN_OBS = 50

#: Tasks that merge the forests of all others before the last one.
MERGING_TASKS = 16

#: Links that a task gathers, at least, before it reduces them.
GATHERED = 50_000


def _root(parent: dict[str, str], symbol: str) -> str:
    """The symbol that stands for the group of ``symbol``."""
    while parent.setdefault(symbol, symbol) != symbol:
        parent[symbol] = parent[parent[symbol]]
        symbol = parent[symbol]
    return symbol


def spanning_forest(links: pd.DataFrame) -> pd.DataFrame:
    """The links that first connect two groups of symbols, taken from the strongest on."""
    links = links.sort_values(["strength", "symbol_a", "symbol_b"], ascending=[False, True, True])
    parent: dict[str, str] = {}
    joins = []
    for a, b in zip(links["symbol_a"], links["symbol_b"]):
        a, b = _root(parent, a), _root(parent, b)
        joins.append(a != b)
        parent[a] = b
    return links[pd.Series(joins, index=links.index, dtype=bool)]


class _Groups:
    """The groups of symbols that a forest connects, each with its weakest link."""

    def __init__(self, forest: pd.DataFrame):
        parent: dict[str, str] = {}
        for a, b in zip(forest["symbol_a"], forest["symbol_b"]):
            parent[_root(parent, a)] = _root(parent, b)
        self.symbols = pd.Index(list(parent), dtype=object)
        self.group, roots = pd.factorize(np.array([_root(parent, s) for s in self.symbols], dtype=object))
        self.weakest = np.full(len(roots), np.inf)
        np.minimum.at(self.weakest, self.group[self.symbols.get_indexer(forest["symbol_a"])], forest["strength"])

    def open_links(self, links: pd.DataFrame) -> pd.DataFrame:
        """``links`` without those inside a group that are weaker than all of the group's own: each closes a cycle."""
        a, b = self.symbols.get_indexer(links["symbol_a"]), self.symbols.get_indexer(links["symbol_b"])
        inside = (a >= 0) & (b >= 0) & (self.group[a] == self.group[b])
        return links[~(inside & (links["strength"].to_numpy() < self.weakest[self.group[a]]))]


def _reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The forest of a task's links, which are reduced as they come in."""
    held: list[pd.DataFrame] = []
    groups = None
    for batch in batches:
        held.append(batch if groups is None else groups.open_links(batch))
        if sum(map(len, held)) > max(GATHERED, 2 * len(held[0])):
            held = [spanning_forest(pd.concat(held, ignore_index=True))]
            groups = _Groups(held[0])
    if held:
        yield spanning_forest(pd.concat(held, ignore_index=True))


def correlation_tree(pairs: DataFrame, min_obs: int = MIN_OBS) -> DataFrame:
    """Links of the forest, from pairs (symbol_a, symbol_b, n_obs, corr).

    Pairs without a correlation or with under ``min_obs`` observations take no
    part. Correlations are compared with nine decimals; of equal ones the pair
    with the smaller symbols comes first, so the result is unique. Symbols
    without a usable pair have no row.
    """
    links = pairs.filter(F.col("corr").isNotNull() & (F.col("n_obs") >= min_obs))
    links = links.select("symbol_a", "symbol_b", "n_obs", "corr", F.round("corr", 9).alias("strength"))
    forest = links.mapInPandas(_reduce, links.schema)
    for tasks in (MERGING_TASKS, 1):
        forest = forest.repartition(tasks).mapInPandas(_reduce, links.schema)
    return forest.drop("strength")
