"""Union of linked items inside one task, with NumPy."""

from __future__ import annotations

import numpy as np


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give items ``a[i]`` and ``b[i]`` the same label, in place; a label is the group's smallest index.

    ``labels`` starts as ``arange(n)`` and stays flat (every label labels itself).
    """
    while len(a):
        la, lb = labels[a], labels[b]
        apart = la != lb
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(labels, np.maximum(la, lb), np.minimum(la, lb))
        while True:
            flat = labels[labels]
            if np.array_equal(flat, labels):
                break
            labels[:] = flat
