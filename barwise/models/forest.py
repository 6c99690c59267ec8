"""A small random forest classifier for one group's rows, in NumPy.

Breiman's random forest (2001): each tree grows on a bootstrap sample,
splits on the Gini impurity, and considers a random subset of
``floor(sqrt(n_features))`` features at every node (drawing further
features only when none of the drawn ones can split). Trees grow until
their leaves are pure or cannot be split. A leaf predicts the class shares
of its training rows and the forest averages the shares of its trees.

It is meant for the many small, independent fits of a grouped map: one
forest per symbol or per target, trained inside the task that holds the
group's rows.
"""

from __future__ import annotations

import math

import numpy as np


class Forest:
    """A fitted forest: ``predict_proba`` gives class shares in ``classes`` order."""

    def __init__(self, trees: list[tuple[np.ndarray, ...]], classes: np.ndarray):
        self.trees = trees
        self.classes = classes

    def predict_proba(self, x: np.ndarray) -> np.ndarray:
        x = np.asarray(x, dtype=float)
        # All trees are walked side by side, as one list of nodes.
        first = np.cumsum([0, *(len(tree[0]) for tree in self.trees[:-1])])
        feature, threshold, left, right, value = (np.concatenate(part) for part in zip(*self.trees))
        start = np.repeat(first, [len(tree[0]) for tree in self.trees])
        left, right = left + start, right + start
        node = np.tile(first, (x.shape[0], 1))
        row, tree = np.nonzero(feature[node] >= 0)
        while row.size:
            at = node[row, tree]
            at = np.where(x[row, feature[at]] <= threshold[at], left[at], right[at])
            node[row, tree] = at
            inner = feature[at] >= 0
            row, tree = row[inner], tree[inner]
        total = np.zeros((x.shape[0], len(self.classes)))
        for leaves in node.T:
            total += value[leaves]
        return total / len(self.trees)

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The class of highest mean share; ties go to the first class."""
        return self.classes[np.argmax(self.predict_proba(x), axis=1)]


def _best_split(
    rows: list[int], weight: list[int], y: list[int], ranks: list[list[int]], columns: list[int], counts: list[int]
) -> tuple[int, int, int] | None:
    """Best Gini split of a node over the given feature columns.

    ``counts`` has the weight of each class in the node. Minimising the
    weighted Gini impurity of the two sides is the same as maximising
    ``sum(left_counts^2) / n_left + sum(right_counts^2) / n_right``; both sums
    are kept up to date from row to row. Of equal splits the one with the
    smaller left side comes first. Returns (column, last rank on the left,
    first rank on the right) or None when no column can split.
    """
    size = sum(counts)
    best, best_left, found = -1.0, 0, None
    for column in columns:
        rank = ranks[column]
        left, right = [0] * len(counts), counts.copy()
        n_left = left_squares = 0
        right_squares = sum(c * c for c in counts)
        last = None
        for row in sorted(rows, key=rank.__getitem__):
            r = rank[row]
            if r != last:
                if n_left:
                    score = left_squares / n_left + right_squares / (size - n_left)
                    if score > best or (score == best and n_left < best_left):
                        best, best_left, found = score, n_left, (column, last, r)
                last = r
            w, c = weight[row], y[row]
            left_squares += w * (2 * left[c] + w)
            right_squares -= w * (2 * right[c] - w)
            left[c] += w
            right[c] -= w
            n_left += w
    return found


def _grow_tree(
    values: list[np.ndarray], ranks: list[list[int]], y: list[int], weight: list[int], n_classes: int,
    max_features: int, rng: np.random.Generator,
) -> tuple[np.ndarray, ...]:
    """One tree on the rows that have a ``weight``, the number of times they were drawn.

    ``ranks`` has each row's place among the distinct ``values`` of each feature.
    Nodes hold some ten rows, for which plain lists are faster than arrays.
    """
    n_features = len(values)
    feature, threshold, left, right, value = [], [], [], [], []

    def new_node(rows: list[int]) -> tuple[int, list[int], list[int]]:
        counts = [0] * n_classes
        for row in rows:
            counts[y[row]] += weight[row]
        size = sum(counts)
        feature.append(-1)
        threshold.append(0.0)
        left.append(-1)
        right.append(-1)
        value.append([c / size for c in counts])
        return len(feature) - 1, rows, counts

    stack = [new_node([row for row, w in enumerate(weight) if w])]
    while stack:
        node, rows, counts = stack.pop()
        if len(counts) - counts.count(0) <= 1:
            continue
        order = rng.permutation(n_features).tolist()
        split = None
        for start in range(0, n_features, max_features):
            split = _best_split(rows, weight, y, ranks, order[start : start + max_features], counts)
            if split is not None:
                break
        if split is None:
            continue
        f, low, high = split
        lo, hi = float(values[f][low]), float(values[f][high])
        middle = lo + (hi - lo) / 2.0
        rank = ranks[f]
        feature[node], threshold[node] = f, lo if middle >= hi else middle
        lower = new_node([row for row in rows if rank[row] <= low])
        upper = new_node([row for row in rows if rank[row] > low])
        left[node], right[node] = lower[0], upper[0]
        stack += [upper, lower]
    return (
        np.asarray(feature, dtype=np.int64),
        np.asarray(threshold, dtype=float),
        np.asarray(left, dtype=np.int64),
        np.asarray(right, dtype=np.int64),
        np.asarray(value, dtype=float),
    )


def fit_forest(
    x: np.ndarray, labels: np.ndarray, n_trees: int = 100, seed: int = 42, classes: np.ndarray | None = None
) -> Forest:
    """Fit ``n_trees`` bootstrap trees on rows ``x`` with class ``labels``."""
    x = np.asarray(x, dtype=float)
    labels = np.asarray(labels)
    if classes is None:
        classes = np.unique(labels)
    y = np.searchsorted(classes, labels).tolist()
    max_features = max(1, int(math.sqrt(x.shape[1])))
    rng = np.random.default_rng(seed)
    n = x.shape[0]
    distinct = [np.unique(column, return_inverse=True) for column in x.T]
    values, ranks = [v for v, _ in distinct], [r.tolist() for _, r in distinct]
    trees = []
    for _ in range(n_trees):
        drawn = np.bincount(rng.integers(0, n, n), minlength=n).tolist()
        trees.append(_grow_tree(values, ranks, y, drawn, len(classes), max_features, rng))
    return Forest(trees, classes)


def binned_tree(
    bins: np.ndarray, counts: np.ndarray, max_depth: int, max_features: int, rng: np.random.Generator
) -> np.ndarray:
    """Class shares that one bootstrap tree gives to each cell of a grid.

    ``bins`` (cells x features) has whole numbers from 0 on and ``counts``
    (cells x classes) the training rows of each cell. Drawing as many rows as there
    are, with replacement, is one multinomial draw of cell counts, so a tree
    costs the same however many rows the cells stand for. Cells without
    training rows get the shares of the leaf they fall into; without any
    training rows, shares are NaN.
    """
    n = int(counts.sum())
    shares = np.full(counts.shape, np.nan)
    if not n:
        return shares
    filled = np.flatnonzero(counts.ravel())
    drawn = np.zeros(counts.size)
    drawn[filled] = rng.multinomial(n, counts.ravel()[filled] / n)
    drawn = drawn.reshape(counts.shape)
    stack = [(np.arange(len(bins)), 0)]
    while stack:
        cells, depth = stack.pop()
        total = drawn[cells].sum(axis=0)
        shares[cells] = total / total.sum()
        if depth == max_depth or np.count_nonzero(total) < 2:
            continue
        order = rng.permutation(bins.shape[1])
        for start in range(0, len(order), max_features):
            best = (-np.inf, 0, 0)
            for column in order[start : start + max_features]:
                at = bins[cells, column]
                left = np.cumsum([np.bincount(at, drawn[cells, c]) for c in range(counts.shape[1])], axis=1)[:, :-1]
                right = total[:, None] - left
                n_left, n_right = left.sum(axis=0), right.sum(axis=0)
                with np.errstate(divide="ignore", invalid="ignore"):
                    score = (left**2).sum(axis=0) / n_left + (right**2).sum(axis=0) / n_right
                score[(n_left == 0) | (n_right == 0)] = -np.inf
                if len(score) and score.max() > best[0]:
                    best = (score.max(), column, int(score.argmax()))
            if best[0] > -np.inf:
                lower = bins[cells, best[1]] <= best[2]
                stack += [(cells[~lower], depth + 1), (cells[lower], depth + 1)]
                break
    return shares
