"""Gradient boosted trees over counted feature cells, scored as a SQL expression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: A leaf is a number; a split is (feature, largest value that goes left, left, right).
Tree = float | tuple


def _leaf(gradient: float, hessian: float, shrink: float) -> float:
    return float(shrink * gradient / (hessian + 1.0))


def _grow(x: np.ndarray, g: np.ndarray, h: np.ndarray, depth: int, shrink: float) -> Tree:
    total_g, total_h = g.sum(), h.sum()
    best, gain = None, 1e-6 + total_g**2 / (total_h + 1)
    for f in range(x.shape[1] if depth else 0):
        values, at = np.unique(x[:, f], return_inverse=True)
        left_g, left_h = (np.cumsum(np.bincount(at, v))[:-1] for v in (g, h))
        if len(left_g):
            score = left_g**2 / (left_h + 1) + (total_g - left_g) ** 2 / (total_h - left_h + 1)
            i = int(score.argmax())
            if score[i] > gain:
                best, gain = (f, int(values[i])), score[i]
    if best is None:
        return _leaf(total_g, total_h, shrink)
    left = x[:, best[0]] <= best[1]
    return (*best, _grow(x[left], g[left], h[left], depth - 1, shrink), _grow(x[~left], g[~left], h[~left], depth - 1, shrink))


def predict(tree: Tree, x: np.ndarray) -> np.ndarray:
    if not isinstance(tree, tuple):
        return np.full(len(x), tree)
    feature, limit, left, right = tree
    return np.where(x[:, feature] <= limit, predict(left, x), predict(right, x))


def boost(x: np.ndarray, positive: np.ndarray, total: np.ndarray, rounds: int = 25, depth: int = 3, shrink: float = 0.4) -> list[Tree]:
    """Fit log odds to cells ``x`` with ``positive`` of ``total`` cases each; the
    first tree is the base rate."""
    start = float(np.log((positive.sum() + 0.5) / (total.sum() - positive.sum() + 0.5)))
    trees, odds = [start], np.full(len(x), start)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-odds))
        tree = _grow(x, positive - total * p, total * p * (1 - p), depth, shrink)
        odds += predict(tree, x)
        trees.append(tree)
    return trees


def _expression(tree: Tree, features: list[Column]) -> Column:
    if not isinstance(tree, tuple):
        return F.lit(tree)
    feature, limit, left, right = tree
    return F.when(features[feature] <= limit, _expression(left, features)).otherwise(_expression(right, features))


def log_odds(trees: list[Tree], features: list[Column]) -> Column:
    total = _expression(trees[0], features)
    for tree in trees[1:]:
        total = total + _expression(tree, features)
    return total


def threshold(odds: np.ndarray, positive: np.ndarray, total: np.ndarray, precision: float) -> float:
    """Lowest log odds from which on at least ``precision`` of the given (unseen)
    cases are positive; infinite if there is none."""
    order = np.argsort(-odds, kind="stable")
    share = np.cumsum(positive[order]) / np.maximum(np.cumsum(total[order]), 1)
    last = np.append(odds[order][1:] < odds[order][:-1], True)[: len(odds)]  # equal odds pass or fail together
    good = np.flatnonzero((share >= precision) & last)
    return float(odds[order][good[-1]]) if len(good) else float("inf")
