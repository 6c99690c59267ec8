"""Voting of the k nearest neighbours from given distances, in NumPy."""

from __future__ import annotations

import numpy as np

K = 5


def knn_predict(distances: np.ndarray, train_labels: np.ndarray, train_order: np.ndarray, k: int = K) -> np.ndarray:
    """Majority label of the ``k`` training rows with the smallest distance, for each row of ``distances``.

    Ties in distance go to the training row earliest in ``train_order``;
    a tie in votes goes to the alphabetically first label. With fewer than
    ``k`` training rows all of them vote.
    """
    classes, codes = np.unique(np.asarray(train_labels), return_inverse=True)
    rank = np.argsort(np.argsort(np.asarray(train_order), kind="stable"), kind="stable")
    out = np.empty(len(distances), dtype=object)
    for i, row in enumerate(distances):
        nearest = np.lexsort((rank, row))[:k]
        out[i] = classes[int(np.argmax(np.bincount(codes[nearest], minlength=len(classes))))]
    return out
