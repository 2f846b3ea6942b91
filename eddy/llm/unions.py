"""Union of links between array positions, vectorised."""

from __future__ import annotations

import numpy as np


def roots(labels: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    """Follow ``labels`` from ``nodes`` to the positions that label themselves."""
    found = labels[nodes]
    while True:
        further = labels[found]
        if np.array_equal(further, found):
            return found
        found = further


def unite(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Put the ends of each link ``(a, b)`` under one root, the smallest position of the component."""
    while len(a):
        up, down = roots(labels, a), roots(labels, b)
        open_ = up != down
        a, b, up, down = a[open_], b[open_], up[open_], down[open_]
        np.minimum.at(labels, np.maximum(up, down), np.minimum(up, down))
