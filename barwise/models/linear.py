"""Linear support vector classification, one-vs-rest, from inner products of rows.

Each binary problem minimises ``0.5 * |w|^2 + C * sum(max(0, 1 - y w.x)^2)``
(squared hinge loss) over ``w`` and a bias that is regularised like a
weight, as for a constant feature of 1. The best ``w`` is a weighted sum of the
training rows, so inner products between rows are all that is needed, however
many features they have. The objective is strictly convex and piecewise
quadratic, so Newton steps on the active set with a backtracking line search
reach its unique minimum in a few iterations. Inputs are used unscaled.
"""

from __future__ import annotations

import numpy as np


def _fit_binary(products: np.ndarray, y: np.ndarray, c: float, max_iter: int = 100, tol: float = 1e-10) -> np.ndarray:
    """Weights of the training rows in the solution of one binary problem."""
    beta = np.zeros(len(y))

    def objective(b: np.ndarray) -> float:
        scores = products @ b
        return 0.5 * b @ scores + c * np.sum(np.maximum(0.0, 1.0 - y * scores) ** 2)

    f = objective(beta)
    for _ in range(max_iter):
        active = np.flatnonzero(1.0 - y * (products @ beta) > 0)
        best = np.zeros(len(y))
        inner = products[np.ix_(active, active)] + np.eye(len(active)) / (2.0 * c)
        best[active] = np.linalg.solve(inner, y[active])
        step, t = best - beta, 1.0
        while (fc := objective(beta + t * step)) > f and t > 1e-10:
            t *= 0.5
        if fc >= f:
            break
        beta, gain, f = beta + t * step, f - fc, fc
        if gain <= tol * max(1.0, abs(f)):
            break
    return beta


def linear_svc_predict(products: np.ndarray, labels: np.ndarray, new_products: np.ndarray, c: float = 1.0) -> np.ndarray:
    """Class of highest score for new rows; two classes need one model, more need one each.

    ``products`` holds the inner products between training rows,
    ``new_products`` those of each new row with every training row.
    """
    labels = np.asarray(labels)
    classes = np.unique(labels)
    if len(classes) < 2:
        raise ValueError("a linear classifier needs at least two classes")
    # The constant feature of the bias adds one to every product.
    products, new_products = np.asarray(products) + 1.0, np.asarray(new_products) + 1.0
    positives = classes[1:] if len(classes) == 2 else classes
    weights = np.stack([_fit_binary(products, np.where(labels == k, 1.0, -1.0), c) for k in positives])
    scores = new_products @ weights.T
    if len(classes) == 2:
        return classes[(scores[:, 0] > 0).astype(int)]
    return classes[np.argmax(scores, axis=1)]
