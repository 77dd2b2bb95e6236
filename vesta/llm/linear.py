"""Small linear learners for bounded samples of fixed-size feature vectors."""

from __future__ import annotations

import numpy as np


def fit_svm(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, steps: int = 150) -> np.ndarray:
    """Weights and, last, the bias of a linear SVM (squared hinge); ``y`` is -1 or 1.

    Classes weigh the same whatever their size. Accelerated gradient descent with the step
    that the largest singular value allows.
    """
    x = np.hstack([x, np.ones((len(x), 1), np.float32)])
    y = y.astype(np.float32)
    weight = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())).astype(np.float32)
    probe = np.ones(x.shape[1], np.float32)
    for _ in range(20):
        probe = x.T @ (weight * (x @ probe))
        top = np.linalg.norm(probe)
        probe /= top or 1
    step = 1 / (2.2 * top + penalty)
    w = ahead = np.zeros(x.shape[1], np.float32)
    for t in range(1, steps + 1):
        short = np.maximum(0, 1 - y * (x @ ahead))
        new = (ahead - step * (penalty * ahead - 2 * x.T @ (weight * y * short))).astype(np.float32)
        w, ahead = new, new + np.float32((t - 1) / (t + 2)) * (new - w)
    return w


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float,
                            penalty: float = 1e-3, steps: int = 1500, rate: float = 0.05) -> np.ndarray:
    """Weights and, last, the bias that minimise the non-negative unbiased logistic risk.

    Risk of positives times ``prior``, plus the risk of unlabelled rows taken as negative
    less that of positives taken as negative. Where the last two fall below zero, the
    step goes the other way, so the estimate cannot go negative by overfitting. Adam steps.
    """
    p = np.hstack([positive, np.ones((len(positive), 1))])
    u = np.hstack([unlabelled, np.ones((len(unlabelled), 1))])
    w = np.zeros(p.shape[1])
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, steps + 1):
        at_p, at_u = (1 / (1 + np.exp(-np.clip(z @ w, -30, 30))) for z in (p, u))
        loss = (-np.log1p(-np.minimum(at_u, 1 - 1e-12)).mean()
                + prior * np.log1p(-np.minimum(at_p, 1 - 1e-12)).mean())
        negative = (u.T @ at_u) / len(u) - prior * (p.T @ at_p) / len(p)
        gradient = (-negative if loss < 0 else
                    negative - prior * (p.T @ (1 - at_p)) / len(p)) + penalty * np.r_[w[:-1], 0]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.999 * square + 0.001 * gradient**2
        w = w - rate * (mean / (1 - 0.9**t)) / (np.sqrt(square / (1 - 0.999**t)) + 1e-8)
    return w


def calibrate(margin: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and shift that turn margins into log-odds of label 1 (Platt's method).

    Leaves margins as they are when only one label occurs.
    """
    ones, zeros = (label == 1).sum(), (label == 0).sum()
    if not ones or not zeros:
        return 1.0, 0.0
    target = np.where(label == 1, (ones + 1) / (ones + 2), 1 / (zeros + 2))
    x, w = np.column_stack([margin, np.ones(len(margin))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (x * (p * (1 - p))[:, None]) + 1e-6 * np.eye(2)
        step = np.linalg.solve(slope, x.T @ (target - p))
        w = w + step / max(1, np.abs(step).max())
    return (float(w[0]), float(w[1])) if w[0] > 0 else (1.0, 0.0)
