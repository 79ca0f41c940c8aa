"""L2-regularised binary logistic regression on a sparse design, in numpy.

Minimises  sum_i ln(1 + exp(-y_i (w.x_i + b)))  +  0.5 |w|^2  (b unpenalised)
with a truncated Newton method: conjugate gradient on Hessian-vector
products, then a backtracking line search. The design matrix arrives as
coordinate triples, and products use ``np.bincount``, so memory is linear in
the non-zeros. Used per site inside ``applyInPandas``.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class SparseDesign:
    def __init__(self, rows: np.ndarray, cols: np.ndarray, vals: np.ndarray, n: int, d: int):
        self.rows, self.cols, self.vals, self.n, self.d = rows, cols, vals, n, d

    def dot(self, w: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights=self.vals * w[self.cols], minlength=self.n)

    def tdot(self, u: np.ndarray) -> np.ndarray:
        return np.bincount(self.cols, weights=self.vals * u[self.rows], minlength=self.d)


def _objective(X: SparseDesign, t: np.ndarray, w: np.ndarray, b: float):
    z = X.dot(w) + b
    loss = np.sum(np.logaddexp(0.0, z) - t * z) + 0.5 * w @ w
    p = 0.5 * (1.0 + np.tanh(0.5 * z))
    r = p - t
    grad = np.concatenate([X.tdot(r) + w, [r.sum()]])
    return loss, grad, p * (1.0 - p)


def fit(X: SparseDesign, t: np.ndarray, max_iter: int = 1000, tol: float | None = None):
    """Weights and intercept for 0/1 targets ``t``; stops when the gradient
    norm is below ``tol`` (default 1e-6 * n)."""
    tol = 1e-6 * max(X.n, 1) if tol is None else tol
    w, b = np.zeros(X.d), 0.0
    loss, g, h = _objective(X, t, w, b)
    for _ in range(max_iter):
        gnorm = np.linalg.norm(g)
        if gnorm <= tol:
            break

        def hess(v):
            u = X.dot(v[:-1]) + v[-1]
            du = h * u
            return np.concatenate([X.tdot(du) + v[:-1], [du.sum() + 1e-12 * v[-1]]])

        # conjugate gradient for H s = -g
        s = np.zeros_like(g)
        r = -g.copy()
        q = r.copy()
        rr = r @ r
        cg_tol = min(0.5, np.sqrt(gnorm)) * gnorm
        for _ in range(200):
            hq = hess(q)
            qhq = q @ hq
            if qhq <= 0:
                break
            alpha = rr / qhq
            s += alpha * q
            r -= alpha * hq
            rr_new = r @ r
            if np.sqrt(rr_new) <= cg_tol:
                break
            q = r + (rr_new / rr) * q
            rr = rr_new
        if not np.any(s):
            s = -g
        step = 1.0
        slope = g @ s
        while step > 1e-12:
            new_loss, new_g, new_h = _objective(X, t, w + step * s[:-1], b + step * s[-1])
            if new_loss <= loss + 1e-4 * step * slope:
                break
            step *= 0.5
        w, b = w + step * s[:-1], b + step * s[-1]
        loss, g, h = new_loss, new_g, new_h
    return w, b, float(np.linalg.norm(g))


def fit_site(examples: pd.DataFrame, max_iter: int = 1000) -> pd.DataFrame:
    """Fit one model per label that some but not all of a site's examples hold.

    Each row is an example: domain, topics (its labels), and its non-zero features as the lists
    terms (numbers from 1) and weights. All labels share one design matrix. Returns domain, label,
    term_no, weight rows, with term_no 0 holding the intercept."""
    n = len(examples)
    columns, terms = pd.factorize(np.concatenate([np.zeros(0, np.int32), *examples["terms"]]), sort=True)
    X = SparseDesign(np.repeat(np.arange(n), examples["terms"].str.len()), columns,
                     np.concatenate([np.zeros(0), *examples["weights"]]), n, len(terms))
    held = examples["topics"].reset_index(drop=True).explode().dropna()
    fitted = [pd.DataFrame({"label": [], "term_no": [], "weight": []})]
    for label, rows in held.groupby(held).groups.items():
        target = np.zeros(n)
        target[rows] = 1.0
        if not target.all():
            w, b, _ = fit(X, target, max_iter=max_iter)
            fitted.append(pd.DataFrame({"label": label, "term_no": np.append(terms, 0), "weight": np.append(w, b)}))
    rows = pd.concat(fitted).assign(domain=examples["domain"].iloc[0])[["domain", "label", "term_no", "weight"]]
    # Joined string columns lie in several chunks, which Spark can't take; plain objects don't.
    return rows.astype({"domain": object, "label": object, "term_no": "int32", "weight": float})
