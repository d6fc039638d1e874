"""Scoring and tuning of any estimator on each symbol's history.

An estimator is a function ``fit(x, y, **settings)`` that returns ``predict(x)``.  It runs on
the executors, in one task for each symbol, whose rows are at most one for each day.  So its
module must be installed there, unless the function is defined in the main script or in another function.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd

from bunna.operators.enet import enet_solve, propose_next, stable_seed
from bunna.operators.models import MIN_TRAIN_ROWS, N_FOLDS, TEST_SIZE

Fit = Callable[..., Callable[[np.ndarray], np.ndarray]]
#: Name, fit function and candidate settings of an estimator.
Estimator = tuple[str, Fit, list[dict[str, float]]]


def elastic_net(x: np.ndarray, y: np.ndarray, alpha: float, l1_ratio: float, fit_intercept: str = "yes"):
    """Linear model with both penalties; without an intercept it passes through the origin."""
    mean_x, mean_y = (x.mean(0), y.mean()) if fit_intercept == "yes" else (np.zeros(x.shape[1]), 0.0)
    centred = x - mean_x
    b = enet_solve(centred.T @ centred / len(x), centred.T @ (y - mean_y) / len(x), alpha, l1_ratio)
    return lambda rows: mean_y + (rows - mean_x) @ b


def nearest_days(x: np.ndarray, y: np.ndarray, neighbours: float):
    """Mean price of the training days with the nearest features; of equally near days the earlier count."""
    def predict(rows):
        return np.array([y[np.argsort(((x - row) ** 2).sum(1), kind="stable")[: int(neighbours)]].mean() for row in rows])

    return predict


def last_price(x: np.ndarray, y: np.ndarray):
    """The last earlier price, which is the first feature."""
    return lambda rows: rows[:, 0]


def history(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Features and prices of one symbol's training matrix, in the order of the days."""
    rows = rows.sort_values("trade_date")
    return np.array(rows["features"].tolist(), dtype=float), rows["label"].to_numpy(dtype=float)


def fold_error(x: np.ndarray, y: np.ndarray, fit: Fit, settings: dict) -> float:
    """Mean over the time-series folds of the squared error on days after the training days."""
    errors = []
    for cut in range(len(y) - N_FOLDS * TEST_SIZE, len(y), TEST_SIZE):
        test = slice(cut, cut + TEST_SIZE)
        errors.append(np.mean((fit(x[:cut], y[:cut], **settings)(x[test]) - y[test]) ** 2))
    return float(np.mean(errors))


COMPARISON = "symbol string, estimator string, candidate int, names array<string>, numbers array<double>, cv_mse double, is_best boolean"


def comparison_task(estimators: list[Estimator]):
    """Task: the fold error of every candidate of every estimator for one symbol."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        x, y = history(rows)
        out = []
        if len(y) > MIN_TRAIN_ROWS:
            for name, fit, candidates in estimators:
                for i, settings in enumerate(candidates):
                    out.append((rows["symbol"].iloc[0], name, i, list(settings), [float(v) for v in settings.values()], fold_error(x, y, fit, settings), False))
        frame = pd.DataFrame(out, columns=["symbol", "estimator", "candidate", "names", "numbers", "cv_mse", "is_best"])
        if out:
            frame.loc[int(frame["cv_mse"].argmin()), "is_best"] = True
        return frame

    return run


# ---------------------------------------------------------------------------
# Search over real, integer and categorical settings
# ---------------------------------------------------------------------------


def _widths(space: list[dict]) -> list[int]:
    return [len(d["choices"]) if d["kind"] == "categorical" else 1 for d in space]


def settings_at(space: list[dict], point: np.ndarray) -> dict:
    """The settings at a point of the unit cube; a category has a side of its own, and the highest wins."""
    out, at = {}, 0
    for dim, width in zip(space, _widths(space)):
        part = point[at : at + width]
        at += width
        if dim["kind"] == "categorical":
            out[dim["param"]] = dim["choices"][int(np.argmax(part))]
        elif dim["kind"] == "integer":
            low, high = math.ceil(dim["low"]), math.floor(dim["high"])
            out[dim["param"]] = min(low + int(part[0] * (high - low + 1)), high)
        else:
            out[dim["param"]] = float(min(max(dim["low"] + part[0] * (dim["high"] - dim["low"]), dim["low"]), dim["high"]))
    return out


def point_of(space: list[dict], settings: dict) -> np.ndarray:
    """The point that stands for settings; the search learns from it, not from the one that was drawn."""
    out: list[float] = []
    for dim in space:
        value = settings[dim["param"]]
        if dim["kind"] == "categorical":
            out += [float(value == c) for c in dim["choices"]]
        else:
            out.append((value - dim["low"]) / ((dim["high"] - dim["low"]) or 1.0))
    return np.array(out)


def search(space: list[dict], error: Callable[[dict], float], trials: int, first: int, rng: np.random.Generator) -> Iterator[tuple[dict, float]]:
    """Settings and their errors: ``first`` random ones, then those of most expected improvement."""
    points, losses = [], []
    for trial in range(trials):
        point = rng.random(sum(_widths(space))) if trial < first else propose_next(np.array(points), np.array(losses), rng)
        settings = settings_at(space, point)
        found = error(settings)
        points.append(point_of(space, settings))
        losses.append(math.log(max(found, 1e-300)))
        yield settings, found


def search_task(space: list[dict], fit: Fit, trials: int = 50, first: int = 10, seed: int = 0):
    """Task: search the settings of an estimator for one symbol; a symbol's trials depend on nothing else."""
    names = [d["param"] for d in space]

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        x, y = history(rows)
        columns = ["symbol", "trial", *names, "mse", "is_best"]
        if len(y) <= MIN_TRAIN_ROWS:
            return pd.DataFrame(columns=columns)
        symbol = rows["symbol"].iloc[0]
        rng = np.random.default_rng(stable_seed("search", seed, symbol))
        found = list(search(space, lambda s: fold_error(x, y, fit, s), trials, first, rng))
        best = min(range(trials), key=lambda i: (found[i][1], i))
        return pd.DataFrame([(symbol, i, *(s[n] for n in names), e, i == best) for i, (s, e) in enumerate(found)], columns=columns)

    return run


def _ship_by_value() -> None:
    """Send these functions to Python workers by value, so that they need only NumPy and pandas."""
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
