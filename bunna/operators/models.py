"""Per-symbol price models: design matrix, time-series folds, statistics and fitting.

Spark does the data work.  It filters labelled feature rows, numbers them, assigns
fold roles, and reduces every (symbol, fold, role) block to sufficient statistics:
the count, the sums of the features and the label, their products and the label's
square.  Those are built-in aggregates, so they combine map-side.  The Python
tasks then see only a few small statistics rows per symbol and solve the
elastic-net problems there.  Values are shifted by the symbol's first training
row before they are summed, which keeps the sums of products well conditioned.
"""

from __future__ import annotations

import datetime as dt
import math
import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bunna.operators.enet import (
    covariance_form,
    cv_mse,
    enet_solve,
    propose_next,
    shifted_intercept,
    stable_seed,
    unpack_stats,
)
from bunna.operators.timeseries import FEATURE_NAMES, all_features_present

#: Closed training date range of the models.
TRAIN_START = dt.date(2012, 4, 1)
TRAIN_END = dt.date(2018, 3, 31)
#: Expanding-window folds: the last N_FOLDS * TEST_SIZE rows are tested, TEST_SIZE per fold.
N_FOLDS = 3
TEST_SIZE = 100
MIN_TRAIN_ROWS = N_FOLDS * TEST_SIZE
#: Fold id of the block holding all training rows (used for final fits).
ALL_ROWS = -1

P = len(FEATURE_NAMES)

# ---------------------------------------------------------------------------
# Spark: rows, folds and statistics
# ---------------------------------------------------------------------------


def labelled_rows(features: DataFrame, modelled: DataFrame, end: dt.date = TRAIN_END) -> DataFrame:
    """Feature rows of modelled symbols with a label from ``TRAIN_START`` to ``end``, both included.

    Adds ``complete``: all twenty features present.
    """
    f = features.join(modelled.select("symbol").distinct(), "symbol", "left_semi")
    in_range = (F.col("trade_date") >= F.lit(TRAIN_START)) & (F.col("trade_date") <= F.lit(end))
    return f.filter(F.col("mid_price").isNotNull() & in_range).withColumn(
        "complete", all_features_present()
    )


def design_matrix(labelled: DataFrame) -> DataFrame:
    """Complete rows as (symbol, trade_date, position, features, label, n)."""
    rows = labelled.filter(F.col("complete"))
    w = Window.partitionBy("symbol").orderBy("trade_date")
    return rows.select(
        "symbol",
        "trade_date",
        (F.row_number().over(w) - 1).cast("int").alias("position"),
        F.array(*[F.col(c).cast("double") for c in FEATURE_NAMES]).alias("features"),
        F.col("mid_price").alias("label"),
        F.count(F.lit(1)).over(Window.partitionBy("symbol")).alias("n"),
    )


def eligibility(labelled: DataFrame, modelled: DataFrame) -> DataFrame:
    """Per modelled symbol: labelled rows, dropped incomplete rows, rows left, eligible."""
    counts = labelled.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_labelled"),
        F.count(F.when(~F.col("complete"), 1)).alias("n_dropped"),
    )
    j = modelled.select("symbol").distinct().join(counts, "symbol", "left")
    n_lab = F.coalesce(F.col("n_labelled"), F.lit(0)).cast("bigint")
    n_drop = F.coalesce(F.col("n_dropped"), F.lit(0)).cast("bigint")
    return j.select(
        "symbol",
        n_lab.alias("n_labelled"),
        n_drop.alias("n_dropped"),
        (n_lab - n_drop).alias("n_train"),
        ((n_lab - n_drop) > MIN_TRAIN_ROWS).alias("eligible"),
    )


def fold_roles(matrix: DataFrame) -> DataFrame:
    """(symbol, fold, position, trade_date, role) for symbols with more than 300 rows.

    Fold k tests positions n - (3 - k) * 100 .. + 99 and trains on all earlier ones.
    """
    m = matrix.filter(F.col("n") > MIN_TRAIN_ROWS)
    with_fold = m.withColumn("fold", F.explode(F.sequence(F.lit(0), F.lit(N_FOLDS - 1))))
    start = F.col("n") - (F.lit(N_FOLDS) - F.col("fold")) * F.lit(TEST_SIZE)
    role = F.when(F.col("position") < start, "train").when(
        F.col("position") < start + F.lit(TEST_SIZE), "test"
    )
    return with_fold.withColumn("role", role).filter(F.col("role").isNotNull())


def _shifted(matrix: DataFrame) -> DataFrame:
    w = Window.partitionBy("symbol").orderBy("position")
    x0 = F.first("features").over(w)
    y0 = F.first("label").over(w)
    return matrix.withColumns({"x0": x0, "y0": y0}).withColumns(
        {
            "xs": F.zip_with("features", "x0", lambda a, b: a - b),
            "ys": F.col("label") - F.col("y0"),
        }
    )


def block_statistics(blocks: DataFrame) -> DataFrame:
    """Sufficient statistics per (symbol, fold, role) of shifted rows ``xs``, ``ys``."""
    xs = [F.col("xs")[i] for i in range(P)]
    ys = F.col("ys")
    aggs = [
        F.count(F.lit(1)).alias("n"),
        F.sum(ys).alias("sy"),
        F.sum(ys * ys).alias("syy"),
        *[F.sum(xs[i]).alias(f"_sx{i}") for i in range(P)],
        *[F.sum(xs[i] * ys).alias(f"_sxy{i}") for i in range(P)],
        *[F.sum(xs[i] * xs[j]).alias(f"_sxx{i}_{j}") for i in range(P) for j in range(i, P)],
        F.first("x0").alias("x0"),
        F.first("y0").alias("y0"),
    ]
    g = blocks.groupBy("symbol", "fold", "role").agg(*aggs)
    return g.select(
        "symbol",
        F.col("fold").cast("int").alias("fold"),
        "role",
        "n",
        "sy",
        "syy",
        F.array(*[F.col(f"_sx{i}") for i in range(P)]).alias("sx"),
        F.array(*[F.col(f"_sxy{i}") for i in range(P)]).alias("sxy"),
        F.array(*[F.col(f"_sxx{i}_{j}") for i in range(P) for j in range(i, P)]).alias("sxx"),
        "x0",
        "y0",
    )


def training_statistics(matrix: DataFrame, with_folds: bool = True) -> DataFrame:
    """Statistics of every symbol's whole matrix (fold -1) and, if asked, of its folds."""
    shifted = _shifted(matrix)
    whole = shifted.withColumns({"fold": F.lit(ALL_ROWS), "role": F.lit("all")})
    cols = ["symbol", "fold", "role", "xs", "ys", "x0", "y0"]
    blocks = whole.select(*cols)
    if with_folds:
        blocks = blocks.unionByName(fold_roles(shifted).select(*cols))
    return block_statistics(blocks)


# ---------------------------------------------------------------------------
# Search candidates
# ---------------------------------------------------------------------------


def uniform_unit(seed: int, *parts: Column) -> Column:
    """A reproducible uniform number in [0, 1] from a hash of the seed and key parts."""
    h = F.xxhash64(F.lit(int(seed)), *parts)
    mask = (1 << 53) - 1
    return h.bitwiseAND(F.lit(mask)).cast("double") / F.lit(float(mask))


def space_rows(space: DataFrame) -> list[dict]:
    """The search dimensions as plain parameters (a fixed catalogue of a few rows)."""
    return [r.asDict() for r in space.orderBy("param").collect()]


def numbers_if_all(choices: list[str]) -> list[float] | list[str]:
    """The choices of a categorical dimension as numbers, or as text if any is not a number."""
    try:
        return [float(c) for c in choices]
    except ValueError:
        return list(choices)


def draw_value(dim: dict, u: Column) -> Column:
    """Map a unit draw onto one search dimension."""
    kind = dim["kind"]
    low, high = dim.get("low"), dim.get("high")
    if kind == "real":
        return F.lit(float(low)) + u * F.lit(float(high) - float(low))
    if kind == "integer":
        span = math.floor(float(high)) - math.ceil(float(low)) + 1
        v = F.lit(float(math.ceil(float(low)))) + F.floor(u * F.lit(float(span)))
        return F.least(v, F.lit(float(math.floor(float(high)))))
    if kind == "categorical":
        choices = numbers_if_all(dim.get("choices") or [])
        idx = F.least(F.floor(u * F.lit(len(choices))).cast("int"), F.lit(len(choices) - 1))
        return F.element_at(F.array(*[F.lit(c) for c in choices]), idx + 1)
    raise ValueError(f"unknown search dimension kind {kind!r}")


def candidates_by_symbol(cands: DataFrame) -> DataFrame:
    """One row per symbol with its candidates as an array (a few per symbol)."""
    return cands.groupBy("symbol").agg(
        F.collect_list(F.struct("candidate_id", "alpha", "l1_ratio")).alias("candidates")
    )


def search_candidates_frame(
    symbols: DataFrame, dims: list[dict], n: int = 10, seed: int = 0
) -> DataFrame:
    """``n`` candidates per symbol; each value depends only on (seed, symbol, id, param)."""
    ids = symbols.select("symbol", F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("candidate_id"))
    cols = [
        draw_value(d, uniform_unit(seed, F.col("symbol"), F.col("candidate_id"), F.lit(d["param"]))).alias(
            d["param"]
        )
        for d in dims
    ]
    return ids.select("symbol", F.col("candidate_id").cast("int").alias("candidate_id"), *cols)


# ---------------------------------------------------------------------------
# Python tasks over one symbol's statistics
# ---------------------------------------------------------------------------


def _blocks(pdf: pd.DataFrame):
    """{(fold, role): stats} and the shift of one symbol's statistics rows."""
    blocks = {}
    x0 = y0 = None
    for _, row in pdf.iterrows():
        blocks[(int(row["fold"]), row["role"])] = unpack_stats(row, P)
        x0 = np.asarray(row["x0"], dtype=float)
        y0 = float(row["y0"])
    return blocks, x0, y0


def _fit_block(st, x0, y0, alpha: float, l1_ratio: float):
    G, c, mx, my = covariance_form(st)
    b = enet_solve(G, c, alpha, l1_ratio)
    intercept = y0 - float(x0 @ b) + shifted_intercept(b, mx, my)
    return b, intercept


def fixed_fit_task(alpha: float, l1_ratio: float, min_rows: int = 2):
    """Task: fit the whole-matrix block of each symbol with fixed penalties."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        blocks, x0, y0 = _blocks(pdf)
        st = blocks.get((ALL_ROWS, "all"))
        if st is None or st["n"] < min_rows:
            return pd.DataFrame(columns=["symbol", "intercept", "coefficients", "n_train"])
        b, intercept = _fit_block(st, x0, y0, alpha, l1_ratio)
        return pd.DataFrame(
            {
                "symbol": [pdf["symbol"].iloc[0]],
                "intercept": [intercept],
                "coefficients": [b.tolist()],
                "n_train": [int(st["n"])],
            }
        )

    return run


FIXED_FIT_SCHEMA = "symbol string, intercept double, coefficients array<double>, n_train bigint"


def _folds(blocks):
    return [(blocks[(k, "train")], blocks[(k, "test")]) for k in range(N_FOLDS)]


def grid_task(grid: list[tuple[float, float]]):
    """Task: cross-validated MSE of each (alpha, l1_ratio) in ``grid``."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        blocks, _, _ = _blocks(pdf)
        if not all((k, r) in blocks for k in range(N_FOLDS) for r in ("train", "test")):
            return pd.DataFrame(columns=GRID_COLUMNS)
        folds = _folds(blocks)
        out = []
        for alpha, l1_ratio in grid:
            scores, mean = cv_mse(folds, alpha, l1_ratio)
            out.append((pdf["symbol"].iloc[0], alpha, l1_ratio, *scores, mean))
        return pd.DataFrame(out, columns=GRID_COLUMNS)

    return run


GRID_COLUMNS = ["symbol", "alpha", "l1_ratio", "mse_fold0", "mse_fold1", "mse_fold2", "cv_mse"]
GRID_SCHEMA = (
    "symbol string, alpha double, l1_ratio double, mse_fold0 double, mse_fold1 double, "
    "mse_fold2 double, cv_mse double"
)

TRIAL_COLUMNS = [
    "symbol",
    "trial",
    "alpha",
    "l1_ratio",
    "mse_fold0",
    "mse_fold1",
    "mse_fold2",
    "mse",
    "is_best",
]
TRIAL_SCHEMA = (
    "symbol string, trial int, alpha double, l1_ratio double, mse_fold0 double, "
    "mse_fold1 double, mse_fold2 double, mse double, is_best boolean"
)


WALK_COLUMNS = ["symbol", "month", "n_train", "n_test", "alpha", "l1_ratio", "model_mse", "baseline_mse"]
WALK_SCHEMA = (
    "symbol string, month date, n_train bigint, n_test bigint, alpha double, l1_ratio double, "
    "model_mse double, baseline_mse double"
)


def walk_forward_task(grid: list[tuple[float, float]]):
    """Task: predict each month of one symbol with a model chosen and fitted on earlier rows.

    The task's rows are the symbol's training matrix, at most one row a calendar
    day.  Months with up to ``MIN_TRAIN_ROWS`` earlier rows are left out.  The first
    feature, the last earlier price, is the baseline.
    """

    def fits(x: np.ndarray, y: np.ndarray, penalties: list[tuple[float, float]]):
        mean_x, mean_y = x.mean(0), y.mean()
        xc, yc = x - mean_x, y - mean_y
        g, c = xc.T @ xc / len(x), xc.T @ yc / len(x)
        for alpha, l1_ratio in penalties:
            b = enet_solve(g, c, alpha, l1_ratio)
            yield lambda rows, b=b: mean_y + (rows - mean_x) @ b

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("trade_date")
        x, y = np.array(pdf["features"].tolist(), dtype=float), pdf["label"].to_numpy(dtype=float)
        months = pd.to_datetime(pdf["trade_date"]).to_numpy().astype("datetime64[M]")
        first = np.flatnonzero(np.append(True, months[1:] != months[:-1]))
        out = []
        for start, end in zip(first, np.append(first[1:], len(y))):
            if start <= MIN_TRAIN_ROWS:
                continue
            scores = np.zeros(len(grid))
            for cut in range(start - N_FOLDS * TEST_SIZE, start, TEST_SIZE):
                test = slice(cut, cut + TEST_SIZE)
                scores += [np.mean((predict(x[test]) - y[test]) ** 2) for predict in fits(x[:cut], y[:cut], grid)]
            _, chosen = min(zip(scores, grid))
            predict = next(fits(x[:start], y[:start], [chosen]))
            month = slice(start, end)
            out.append((pdf["symbol"].iloc[0], months[start].astype(dt.date), start, end - start, *chosen,
                        np.mean((predict(x[month]) - y[month]) ** 2), np.mean((x[month, 0] - y[month]) ** 2)))
        return pd.DataFrame(out, columns=WALK_COLUMNS)

    return run


def _to_unit(value: float, dim: dict) -> float:
    lo, hi = float(dim["low"]), float(dim["high"])
    return 0.0 if hi == lo else (value - lo) / (hi - lo)


def _from_unit(z: float, dim: dict) -> float:
    lo, hi = float(dim["low"]), float(dim["high"])
    v = lo + min(max(z, 0.0), 1.0) * (hi - lo)
    if dim["kind"] == "integer":
        v = float(min(max(round(v), math.ceil(lo)), math.floor(hi)))
    return v


def tune_task(dims: list[dict], n_trials: int = 50, seed: int = 0):
    """Task: Bayesian search of the penalties of one symbol.

    The task's rows are the symbol's fold statistics, each carrying the symbol's
    drawn candidates in ``candidates`` (an array of (candidate_id, alpha,
    l1_ratio)).  Trials 0..k-1 are those candidates; every later trial maximises
    Gaussian-process expected improvement of log cross-validated MSE given all
    earlier trials.  Proposals are seeded by (seed, symbol), so a symbol's trials
    never depend on partitioning or on other symbols.
    """
    by_name = {d["param"]: d for d in dims}

    def run(stats: pd.DataFrame) -> pd.DataFrame:
        blocks, _, _ = _blocks(stats)
        if not all((k, r) in blocks for k in range(N_FOLDS) for r in ("train", "test")):
            return pd.DataFrame(columns=TRIAL_COLUMNS)
        symbol = stats["symbol"].iloc[0]
        folds = _folds(blocks)
        drawn = sorted(
            (int(c["candidate_id"]), float(c["alpha"]), float(c["l1_ratio"]))
            for c in stats["candidates"].iloc[0]
        )
        points = [(a, r) for _, a, r in drawn]
        rng = np.random.default_rng(stable_seed("tune", seed, symbol))
        rows, unit, losses = [], [], []
        for trial in range(n_trials):
            if trial < len(points):
                alpha, l1_ratio = points[trial]
            else:
                z = propose_next(np.array(unit), np.array(losses), rng)
                alpha = _from_unit(float(z[0]), by_name["alpha"])
                l1_ratio = _from_unit(float(z[1]), by_name["l1_ratio"])
            scores, mean = cv_mse(folds, alpha, l1_ratio)
            rows.append([symbol, trial, alpha, l1_ratio, *scores, mean, False])
            unit.append([_to_unit(alpha, by_name["alpha"]), _to_unit(l1_ratio, by_name["l1_ratio"])])
            losses.append(math.log(max(mean, 1e-300)))
        out = pd.DataFrame(rows, columns=TRIAL_COLUMNS)
        out.loc[int(np.argmin(out["mse"].to_numpy())), "is_best"] = True
        return out

    return run


def final_fit_task():
    """Task: refit one symbol on all its rows with the chosen penalties.

    The task's row is the symbol's whole-matrix statistics joined with its best
    trial (``alpha``, ``l1_ratio``, ``mse``).
    """

    def run(stats: pd.DataFrame) -> pd.DataFrame:
        blocks, x0, y0 = _blocks(stats)
        st = blocks.get((ALL_ROWS, "all"))
        if st is None:
            return pd.DataFrame(columns=FINAL_FIT_COLUMNS)
        row = stats.iloc[0]
        b, intercept = _fit_block(st, x0, y0, float(row["alpha"]), float(row["l1_ratio"]))
        return pd.DataFrame(
            {
                "symbol": [row["symbol"]],
                "alpha": [float(row["alpha"])],
                "l1_ratio": [float(row["l1_ratio"])],
                "cv_mse": [float(row["mse"])],
                "intercept": [intercept],
                "coefficients": [b.tolist()],
                "n_train": [int(st["n"])],
            }
        )

    return run


FINAL_FIT_COLUMNS = ["symbol", "alpha", "l1_ratio", "cv_mse", "intercept", "coefficients", "n_train"]
FINAL_FIT_SCHEMA = (
    "symbol string, alpha double, l1_ratio double, cv_mse double, intercept double, "
    "coefficients array<double>, n_train bigint"
)


def predict_column(coefficients: Column, intercept: Column, features: Column) -> Column:
    """intercept + coefficients . features, as a JVM-side array aggregate."""
    products = F.zip_with(coefficients, features, lambda a, b: a * b)
    return intercept + F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _ship_by_value() -> None:
    """Send this module's and the solver's task functions to Python workers by value."""
    from pyspark import cloudpickle

    from bunna.operators import enet

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    cloudpickle.register_pickle_by_value(enet)


_ship_by_value()
