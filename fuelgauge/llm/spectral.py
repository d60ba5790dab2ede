"""Eigenvectors of a small symmetric matrix by spectral divide and conquer over polar decompositions.

The polar factor of a shifted matrix is 1 on the eigenvectors above the shift and -1 on
those below it, so it gives the projector onto either side.  Each side is an invariant
subspace with a smaller matrix of its own, which is split in the same way.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def polar_factor(matrix: np.ndarray, steps: int = 40) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix by the QR-based dynamically weighted Halley iteration.

    A direction on which the matrix is 0, or too close to it, ends between -1 and 1.
    """
    n = len(matrix)
    x = matrix / max(np.linalg.norm(matrix), np.finfo(float).tiny)
    low = EPS  # a lower bound for the singular values that have to reach 1
    for _ in range(steps):
        square = low * low
        d = np.cbrt(4 * (1 - square) / (square * square))
        a = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * np.sqrt(1 + d))) / 2
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.concatenate([np.sqrt(c) * x, np.eye(n)]))[0]
        after = b / c * x + (a - b / c) / np.sqrt(c) * (q[:n] @ q[n:].T)
        after = (after + after.T) / 2
        moved, x = np.linalg.norm(after - x), after
        low = min(1.0, low * (a + b * square) / (1 + c * square))
        if moved < 10 * EPS * n and 1 - low < 10 * EPS:
            break
    return x


def _halves(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray] | None:
    """Orthonormal bases of the invariant subspaces above and below a shift; None if no shift separates any."""
    n, diagonal = len(matrix), np.sort(np.diag(matrix))
    reach = np.abs(matrix).sum(axis=1).max()
    middle = np.median(diagonal)
    rng = np.random.default_rng(n)
    # All eigenvalues lie on one side of some shifts, and a shift may hit an eigenvalue: then the next one is tried.
    spread = max(diagonal[-1] - diagonal[0], np.linalg.norm(matrix - np.diag(np.diag(matrix))), EPS * reach)
    for step in (0, 0.01, -0.013, 0.05, -0.07, 0.17, -0.19, 0.31, -0.37, 0.47, -0.49):
        factor = polar_factor(matrix - (middle + step * spread) * np.eye(n))
        projector = (factor + np.eye(n)) / 2
        rank = int(round(np.trace(projector)))
        if not 0 < rank < n or np.linalg.norm(projector @ projector - projector) > 1e-10 * n:
            continue
        basis = projector @ rng.normal(size=(n, rank))
        for _ in range(2):
            basis = projector @ np.linalg.qr(basis)[0]
        every = np.linalg.qr(basis, mode="complete")[0]
        return every[:, :rank], every[:, rank:]
    return None


def eigenvectors(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(values, vectors)`` of a symmetric matrix, largest value first; vectors are columns of unit length."""
    matrix = (matrix + matrix.T) / 2
    size = np.linalg.norm(matrix)
    stack, found = [(matrix, np.eye(len(matrix)))], []
    while stack:
        part, basis = stack.pop()
        apart = np.linalg.norm(part - np.diag(np.diag(part)))
        halves = _halves(part) if len(part) > 1 and apart > 4 * EPS * size else None
        if halves is None:  # one direction, or several that the matrix stretches alike
            found += [(part[i, i], basis[:, i]) for i in range(len(part))]
            continue
        for side in halves:
            inner = side.T @ part @ side
            stack.append(((inner + inner.T) / 2, basis @ side))
    vectors = np.linalg.qr(np.stack([v for _, v in found], axis=1))[0] if found else np.zeros((0, 0))
    values = np.einsum("ij,ij->j", vectors, matrix @ vectors)
    order = np.argsort(-values, kind="stable")
    return values[order], vectors[:, order]
