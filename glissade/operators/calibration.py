"""Robust calibration of glider values against ship bottle samples."""

from __future__ import annotations

import numpy as np
import pandas as pd


def huber_objective(a: float, b: float, sigma: float, x, y, epsilon: float, alpha: float) -> float:
    """Huber loss with concomitant scale: sum(sigma + H(r / sigma) sigma) + alpha b^2."""
    r = np.asarray(y) - a - b * np.asarray(x)
    z = np.abs(r) / sigma
    h = np.where(z < epsilon, z**2, 2 * epsilon * z - epsilon**2)
    return float(np.sum(sigma + h * sigma) + alpha * b * b)


def huber_scale(residuals: np.ndarray, epsilon: float) -> float:
    """The scale minimising the Huber objective for fixed residuals.

    The objective is convex in the scale; with the k smallest residuals as inliers its
    minimum has a closed form, which holds for the k whose inliers it confirms.
    """
    r = np.sort(np.abs(residuals))
    n = len(r)
    k = np.arange(1, n + 1)
    weight = n - epsilon**2 * (n - k)
    scale = np.sqrt(np.cumsum(r**2) / np.where(weight > 0, weight, np.inf))
    beyond = np.append(r[1:], np.inf)
    fits = (weight > 0) & (r <= epsilon * scale) & (epsilon * scale <= beyond)
    # without such a k the minimum lies where a residual changes sides
    return max(float(scale[fits][0] if fits.any() else r[np.argmax(weight > 0)] / epsilon), 1e-12)


def huber_fit(x, y, epsilon: float = 1.5, alpha: float = 1e-4, iterations: int = 20_000, tol: float = 1e-9):
    """Intercept, slope and scale minimising the Huber loss with jointly estimated scale.

    Alternates a reweighted least-squares step for (intercept, slope) at fixed
    scale with the best scale for a fixed fit; the objective is jointly
    convex, so the alternation converges to its minimum.  A small ridge
    ``alpha`` on the slope keeps the fit defined for constant ``x``.  Raises an
    error if a step still moves a coefficient by over 1e-6 after ``iterations`` steps.
    """
    x = np.asarray(x, dtype=float)
    y = np.asarray(y, dtype=float)
    design = np.column_stack([np.ones(len(x)), x])
    fit = np.linalg.lstsq(design, y, rcond=None)[0]
    for _ in range(iterations):
        r = np.abs(y - design @ fit)
        sigma = huber_scale(r, epsilon)
        w = np.where(r < epsilon * sigma, 1.0, epsilon * sigma / np.maximum(r, 1e-300))
        wd = design * w[:, None]
        new = np.linalg.solve(design.T @ wd + np.diag([0.0, alpha * sigma]), wd.T @ y)
        moved = np.max(np.abs(new - fit) / np.maximum(1.0, np.abs(new)))
        fit = new
        if moved <= tol or sigma <= 1e-12:
            break
    if moved > 1e-6 and sigma > 1e-12:
        raise RuntimeError("the robust fit did not converge")
    return float(fit[0]), float(fit[1]), sigma


def fit_groups(pairs: pd.DataFrame, epsilon: float = 1.5, alpha: float = 1e-4, min_pairs: int = 3) -> pd.DataFrame:
    """Per-group fit for ``applyInPandas``: one row (deployment, intercept, slope, n_pairs).

    A fit that does not converge, or has no solution, gives no intercept and slope, and the other groups go on.
    """
    n = len(pairs)
    if n < min_pairs:
        # without a type pandas takes empty columns for numbers, which Arrow cannot turn into names
        none = pd.DataFrame({"deployment": [], "intercept": [], "slope": [], "n_pairs": []})
        return none.astype({"deployment": object, "n_pairs": int})
    try:
        a, b, _ = huber_fit(pairs["x"].to_numpy(), pairs["y"].to_numpy(), epsilon, alpha)
    except (RuntimeError, np.linalg.LinAlgError):
        a = b = None
    return pd.DataFrame(
        {"deployment": [pairs["deployment"].iloc[0]], "intercept": [a], "slope": [b], "n_pairs": [n]}
    ).astype({"intercept": float, "slope": float})
