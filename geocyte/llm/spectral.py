"""Leading eigenvectors of a symmetric matrix by spectral divide and conquer.

The orthogonal polar factor of H - shift * I has the eigenvectors of H, with
eigenvalue 1 above the shift and -1 below it.  Half of it plus the identity is
therefore the projector on the upper invariant subspace.  H is split along it, and
the parts are split again until single components are left.  The polar factor comes
from the dynamically weighted Halley iteration (QDWH), which needs at most six or
seven steps and no eigenvalue solver.
"""

from __future__ import annotations

import numpy as np

_EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """The orthogonal polar factor of a square matrix; of a singular one, a part of it."""
    eye, x, low = np.eye(len(a)), a / np.linalg.norm(a), _EPS
    for _ in range(30):
        square = low * low
        d = (4 * (1 - square) / square**2) ** (1 / 3)
        root = np.sqrt(1 + d)
        f = root + np.sqrt(8 - 4 * d + 8 * (2 - square) / (square * root)) / 2
        g = (f - 1) ** 2 / 4
        h = f + g - 1
        if h > 100:  # far from orthogonal, a QR step is the stable one
            q = np.linalg.qr(np.vstack((np.sqrt(h) * x, eye)))[0]
            new = g / h * x + (f - g / h) / np.sqrt(h) * q[: len(a)] @ q[len(a):].T
        else:
            new = g / h * x + (f - g / h) * np.linalg.solve(eye + h * x.T @ x, x.T).T
        moved, x = np.linalg.norm(new - x), new
        low = min(1.0, low * (f + g * square) / (1 + h * square))
        if moved < _EPS ** (1 / 3) and 1 - low < 10 * _EPS:
            break
    return x


def _split(h: np.ndarray) -> tuple[np.ndarray, int] | None:
    """An orthogonal basis whose first columns span the upper invariant subspace, and their number."""
    diagonal, size = np.diag(h), len(h)
    spread = np.linalg.norm(h - np.eye(size) * diagonal.mean())
    if spread <= size * _EPS * np.linalg.norm(h):
        return None  # all eigenvalues are equal, and any basis will do
    # A shift that meets an eigenvalue leaves the factor singular, so the next one is tried.
    for shift in (np.median(diagonal), diagonal.mean(), *(diagonal.mean() + spread / size * np.array([0.37, -0.41, 0.11, -0.13]))):
        projector = (polar_factor(h - shift * np.eye(size)) + np.eye(size)) / 2
        above = round(float(np.trace(projector)))
        if 0 < above < size and np.linalg.norm(projector @ projector - projector) < 1e-8:
            basis = np.random.default_rng(0).standard_normal((size, above))
            for _ in range(3):
                basis = np.linalg.qr(projector @ basis[:, :above], mode="complete")[0]
            return basis, above
    return None


def leading_components(h: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` largest eigenvalues, falling, and their unit eigenvectors as columns."""
    h = (h + h.T) / 2
    wanted = min(wanted, len(h))
    found = _split(h) if len(h) > 1 and wanted else None
    if not found:
        order = np.argsort(-np.diag(h), kind="stable")[:wanted]
        return np.diag(h)[order], np.eye(len(h))[:, order]
    basis, above = found
    values, vectors = [], []
    for part in (basis[:, :above], basis[:, above:]):
        own, inner = leading_components(part.T @ h @ part, wanted)
        values.append(own)
        vectors.append(part @ inner)
        wanted -= len(own)
    return np.concatenate(values), np.hstack(vectors)
