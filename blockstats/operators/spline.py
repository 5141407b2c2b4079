"""Penalised cyclic cubic regression splines, fitted from grouped sufficient statistics.

The spline is parametrised by its values at ``J`` evenly spaced knots on one period (the
last knot identified with the first). Its second derivatives at the knots are
``delta = B^-1 D beta`` with the cyclic tridiagonal matrices of the cubic-spline continuity
equations, and the wiggliness penalty is ``integral f''^2 = beta' D' B^-1 D beta``. The basis
spans the constants, so there is no separate intercept.

Because every row at the same x has the same basis row, the fit needs only, per distinct x:
the row count, the sum of y and the sum of y^2. Spark reduces the data to those (one
partial aggregate per group and x); the solve below then works on at most one row per x.
Smoothness is chosen by generalised cross-validation, ``N * RSS / (N - edf)^2``, over a log
grid refined by golden-section search.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def cyclic_matrices(n_intervals: int, period: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(knots, B^-1 D, S) for ``n_intervals`` even intervals over ``[0, period]``."""
    j_count = n_intervals
    h = period / j_count
    B = np.zeros((j_count, j_count))
    D = np.zeros((j_count, j_count))
    for j in range(j_count):
        jm, jp = (j - 1) % j_count, (j + 1) % j_count
        B[j, jm] += h / 6.0
        B[j, j] += 2.0 * h / 3.0
        B[j, jp] += h / 6.0
        D[j, jm] += 1.0 / h
        D[j, j] += -2.0 / h
        D[j, jp] += 1.0 / h
    binv_d = np.linalg.solve(B, D)
    S = D.T @ binv_d
    S = (S + S.T) / 2.0
    knots = np.linspace(0.0, period, j_count + 1)
    return knots, binv_d, S


def cyclic_basis(x: np.ndarray, n_intervals: int, period: float) -> np.ndarray:
    """Basis rows (len(x) x n_intervals) of the cyclic cubic spline at ``x`` (taken modulo the period)."""
    knots, binv_d, _ = cyclic_matrices(n_intervals, period)
    h = period / n_intervals
    xm = np.mod(np.asarray(x, dtype=float), period)
    j = np.clip(np.floor(xm / h).astype(int), 0, n_intervals - 1)
    u = (xm - knots[j]) / h
    a = 1.0 - u
    jn = (j + 1) % n_intervals
    X = np.zeros((len(xm), n_intervals))
    rows = np.arange(len(xm))
    np.add.at(X, (rows, j), a)
    np.add.at(X, (rows, jn), u)
    cj = (h * h / 6.0) * (a ** 3 - a)
    cn = (h * h / 6.0) * (u ** 3 - u)
    X += cj[:, None] * binv_d[j, :] + cn[:, None] * binv_d[jn, :]
    return X


@dataclass
class CyclicFit:
    coefficients: np.ndarray
    lam: float
    edf: float
    rss: float
    gcv: float
    n: float
    sigma2: float
    cov_unscaled: np.ndarray
    n_intervals: int
    period: float

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(fitted value, standard error) at ``x``."""
        X = cyclic_basis(x, self.n_intervals, self.period)
        fit = X @ self.coefficients
        var = np.einsum("ij,jk,ik->i", X, self.cov_unscaled, X) * self.sigma2
        return fit, np.sqrt(np.clip(var, 0.0, None))


def _evaluate(G, g, yy, n, S, lam):
    A = G + lam * S
    A_inv = np.linalg.inv(A)
    beta = A_inv @ g
    rss = max(float(yy - 2.0 * beta @ g + beta @ G @ beta), 0.0)
    edf = float(np.trace(A_inv @ G))
    denom = n - edf
    gcv = n * rss / (denom * denom) if denom > 0 else np.inf
    return gcv, beta, rss, edf, A_inv


def fit_cyclic(x: np.ndarray, count: np.ndarray, sum_y: np.ndarray, sum_y2: np.ndarray,
               n_intervals: int = 10, period: float = 168.0, grid=(-12.0, 12.0, 97)) -> CyclicFit:
    """Penalised least-squares cyclic spline from per-x (count, sum y, sum y^2), lambda by GCV."""
    x = np.asarray(x, dtype=float)
    w = np.asarray(count, dtype=float)
    sy = np.asarray(sum_y, dtype=float)
    yy = float(np.sum(np.asarray(sum_y2, dtype=float)))
    n = float(w.sum())
    X = cyclic_basis(x, n_intervals, period)
    G = X.T @ (w[:, None] * X)
    g = X.T @ sy
    _, _, S = cyclic_matrices(n_intervals, period)
    scale = np.trace(G) / max(np.trace(S), 1e-300)
    scale = scale if scale > 0 else 1.0
    lo, hi, steps = grid
    logs = np.linspace(lo, hi, int(steps))
    scores = [_evaluate(G, g, yy, n, S, scale * 10.0 ** t)[0] for t in logs]
    best = int(np.nanargmin(scores))
    a = logs[max(best - 1, 0)]
    b = logs[min(best + 1, len(logs) - 1)]
    ratio = (np.sqrt(5.0) - 1.0) / 2.0
    c, d = b - ratio * (b - a), a + ratio * (b - a)
    fc = _evaluate(G, g, yy, n, S, scale * 10.0 ** c)[0]
    fd = _evaluate(G, g, yy, n, S, scale * 10.0 ** d)[0]
    for _ in range(60):
        if fc <= fd:
            b, d, fd = d, c, fc
            c = b - ratio * (b - a)
            fc = _evaluate(G, g, yy, n, S, scale * 10.0 ** c)[0]
        else:
            a, c, fc = c, d, fd
            d = a + ratio * (b - a)
            fd = _evaluate(G, g, yy, n, S, scale * 10.0 ** d)[0]
    t_best = (a + b) / 2.0
    if scores[best] < _evaluate(G, g, yy, n, S, scale * 10.0 ** t_best)[0]:
        t_best = logs[best]
    lam = scale * 10.0 ** t_best
    gcv, beta, rss, edf, A_inv = _evaluate(G, g, yy, n, S, lam)
    sigma2 = rss / (n - edf) if n > edf else 0.0
    return CyclicFit(beta, lam, edf, rss, gcv, n, sigma2, A_inv, n_intervals, period)
