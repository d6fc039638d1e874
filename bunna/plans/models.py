"""Model jobs: training matrix, folds, fixed and tuned elastic-net fits, and backtests.

The feature work for models is restricted to modelled symbols before it starts
(a semi join on silver), so unmodelled symbols cost nothing here.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bunna.operators.estimators import COMPARISON, Estimator, Fit, comparison_task, elastic_net, last_price, nearest_days, search_task
from bunna.operators.models import (
    ALL_ROWS,
    FEATURE_NAMES,
    FINAL_FIT_SCHEMA,
    FIXED_FIT_SCHEMA,
    GRID_SCHEMA,
    MIN_TRAIN_ROWS,
    TRIAL_SCHEMA,
    WALK_SCHEMA,
    block_statistics,
    candidates_by_symbol,
    design_matrix,
    eligibility,
    final_fit_task,
    fixed_fit_task,
    fold_roles,
    grid_task,
    labelled_rows,
    predict_column,
    search_candidates_frame,
    space_rows,
    training_statistics,
    tune_task,
    walk_forward_task,
)
from bunna.operators.timeseries import all_features_present
from bunna.plans.common import silver
from bunna.plans.features import features_from_silver, modelled_symbols
from bunna.session import ensure_checkpoint_dir, path_exists, store_for
from bunna.sources import tables

#: Fixed penalties of the baseline elastic-net fit.
FIXED_ALPHA = 1.0
FIXED_L1_RATIO = 0.5
#: The fixed 3 x 3 penalty grid.
GRID_ALPHAS = [0.01, 1.0, 100.0]
GRID_L1_RATIOS = [0.1, 0.5, 0.9]
PENALTY_GRID = [(a, r) for a in GRID_ALPHAS for r in GRID_L1_RATIOS]
#: Search budget: initial random candidates, then Bayesian trials up to N_TRIALS.
N_INITIAL = 10
N_TRIALS = 50
SEARCH_SEED = 0
#: Symbols trained between two saves; a stop costs at most the work on so many.
SYMBOLS_PER_SAVE = 2000
#: Last day of the month-by-month backtest.
BACKTEST_END = dt.date(2018, 5, 10)


def modelled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature store rows of the modelled symbols only."""
    s = silver(spark, data_dir).join(modelled_symbols(spark, data_dir), "symbol", "left_semi")
    return features_from_silver(s)


def shared_modelled_features(spark: SparkSession, data_dir: str, features: DataFrame | None = None) -> DataFrame:
    """Modelled symbols' rows of stored ``features``, or computed once and checkpointed for reuse.

    Jobs that both fit models and look up features use this, so the feature pipeline runs
    at most once per job.
    """
    if features is not None:
        return features.join(modelled_symbols(spark, data_dir), "symbol", "left_semi")
    ensure_checkpoint_dir(spark)
    return modelled_features(spark, data_dir).checkpoint()


def _labelled(spark: SparkSession, data_dir: str, features: DataFrame | None = None) -> DataFrame:
    features = features if features is not None else modelled_features(spark, data_dir)
    return labelled_rows(features, modelled_symbols(spark, data_dir))


def _matrix(spark: SparkSession, data_dir: str, features: DataFrame | None = None) -> DataFrame:
    return design_matrix(_labelled(spark, data_dir, features))


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each modelled symbol's complete labelled rows in the training range, as arrays."""
    return _matrix(spark, data_dir).select("symbol", "trade_date", "position", "features", "label")


def training_eligibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled, dropped and remaining rows per modelled symbol, and whether it can be tuned."""
    return eligibility(_labelled(spark, data_dir), modelled_symbols(spark, data_dir))


def cv_fold_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train or test role of each training row in the three expanding-window folds."""
    return fold_roles(_matrix(spark, data_dir)).select(
        "symbol", F.col("fold").cast("int").alias("fold"), "position", "trade_date", "role"
    )


def _statistics(
    spark: SparkSession, data_dir: str, with_folds: bool, features: DataFrame | None = None
) -> DataFrame:
    return training_statistics(_matrix(spark, data_dir, features), with_folds=with_folds)


def fit_fixed(stats: DataFrame, alpha: float = FIXED_ALPHA, l1_ratio: float = FIXED_L1_RATIO) -> DataFrame:
    return spread_by_symbol(stats).groupBy("symbol").applyInPandas(
        fixed_fit_task(alpha, l1_ratio), FIXED_FIT_SCHEMA
    )


def elastic_net_fixed_params(
    spark: SparkSession, data_dir: str, features: DataFrame | None = None
) -> DataFrame:
    """One elastic-net model per modelled symbol with alpha 1 and l1_ratio 0.5.

    ``features`` may pass already computed feature rows of the modelled symbols.
    """
    return fit_fixed(_statistics(spark, data_dir, with_folds=False, features=features))


def one_feature_closed_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic-net fit of mid price on the last earlier price alone, in closed form.

    With one feature a single coordinate update is exact:
    b = soft(cov(x, y), alpha * rho) / (var(x) + alpha * (1 - rho)).
    """
    m = _matrix(spark, data_dir)
    x = F.col("features")[0]
    g = m.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.var_pop(x).alias("G"),
        F.covar_pop(x, F.col("label")).alias("c"),
        F.avg(x).alias("mx"),
        F.avg("label").alias("my"),
    )
    l1 = FIXED_ALPHA * FIXED_L1_RATIO
    l2 = FIXED_ALPHA * (1.0 - FIXED_L1_RATIO)
    soft = F.signum("c") * F.greatest(F.abs("c") - F.lit(l1), F.lit(0.0))
    denom = F.col("G") + F.lit(l2)
    coef = F.when(denom != 0.0, soft / denom).otherwise(F.lit(0.0))
    return (
        g.filter(F.col("n") >= 2)
        .withColumn("coefficient", coef)
        .select("symbol", "n", "coefficient", (F.col("my") - F.col("mx") * F.col("coefficient")).alias("intercept"))
    )


def cv_mse_fixed_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validated MSE of the 3 x 3 penalty grid for every eligible modelled symbol."""
    stats = _statistics(spark, data_dir, with_folds=True).filter(F.col("fold") >= 0)
    return spread_by_symbol(stats).groupBy("symbol").applyInPandas(grid_task(PENALTY_GRID), GRID_SCHEMA)


def search_candidates(
    spark: SparkSession, data_dir: str, n: int = N_INITIAL, seed: int = SEARCH_SEED
) -> DataFrame:
    """Reproducible initial penalty candidates per modelled symbol from the search space."""
    dims = space_rows(tables.tuning_space(spark, data_dir))
    return search_candidates_frame(modelled_symbols(spark, data_dir), dims, n, seed)


def trials_frame(spark: SparkSession, data_dir: str, symbols: DataFrame | None = None) -> DataFrame:
    """All search trials of eligible modelled symbols (with per-fold scores)."""
    dims = space_rows(tables.tuning_space(spark, data_dir))
    stats = _statistics(spark, data_dir, with_folds=True).filter(F.col("fold") >= 0)
    modelled = modelled_symbols(spark, data_dir)
    if symbols is not None:
        stats = stats.join(symbols, "symbol", "left_semi")
        modelled = modelled.join(symbols, "symbol", "left_semi")
    return run_search(stats, modelled, dims)


def spread_by_symbol(df: DataFrame) -> DataFrame:
    """Hash-partition small, compute-heavy per-symbol input over all task slots.

    Statistics rows are tiny, so adaptive execution would pack them into a few
    partitions; an explicit repartition keeps one Python task per slot busy.
    """
    spark = df.sparkSession
    return df.repartition(max(1, spark.sparkContext.defaultParallelism), "symbol")


def run_search(fold_stats: DataFrame, symbols: DataFrame, dims: list[dict]) -> DataFrame:
    """Trials of every symbol with fold statistics: candidates first, then GP proposals."""
    cands = candidates_by_symbol(search_candidates_frame(symbols, dims, N_INITIAL, SEARCH_SEED))
    return (
        spread_by_symbol(fold_stats.join(cands, "symbol"))
        .groupBy("symbol")
        .applyInPandas(tune_task(dims, N_TRIALS, SEARCH_SEED), TRIAL_SCHEMA)
    )


def tune_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fifty penalty trials per eligible modelled symbol, chosen by Bayesian optimisation."""
    t = trials_frame(spark, data_dir)
    return t.select("symbol", "trial", "alpha", "l1_ratio", "mse", "is_best")


#: A search space that also holds a choice.
MIXED_SPACE = [
    {"param": "alpha", "kind": "real", "low": 1e-6, "high": 500.0},
    {"param": "l1_ratio", "kind": "real", "low": 0.0, "high": 1.0},
    {"param": "fit_intercept", "kind": "categorical", "choices": ["yes", "no"]},
]


def tune_mixed_space(spark: SparkSession, data_dir: str, space: list[dict] | None = None, fit: Fit = elastic_net) -> DataFrame:
    """Fifty trials per eligible modelled symbol over real, integer and categorical settings of any estimator.

    Each dimension of ``space`` is named after a setting of ``fit``.
    """
    space = space or MIXED_SPACE
    kinds = {"real": "double", "integer": "long", "categorical": "string"}
    settings = [f"`{d['param']}` {kinds[d['kind']]}" for d in space]
    schema = ", ".join(["symbol string, trial int", *settings, "mse double, is_best boolean"])
    return spread_by_symbol(_matrix(spark, data_dir)).groupBy("symbol").applyInPandas(search_task(space, fit, N_TRIALS, N_INITIAL, SEARCH_SEED), schema)


#: Kinds of model that are compared by default, with their candidate settings.
ESTIMATORS: list[Estimator] = [
    ("elastic_net", elastic_net, [{"alpha": a, "l1_ratio": r} for a, r in PENALTY_GRID]),
    ("nearest_days", nearest_days, [{"neighbours": n} for n in (5, 10, 20, 40)]),
    ("last_price", last_price, [{}]),
]


def compare_estimators(spark: SparkSession, data_dir: str, estimators: list[Estimator] | None = None) -> DataFrame:
    """Cross-validated error of each kind of model and setting for every eligible modelled symbol."""
    scored = spread_by_symbol(_matrix(spark, data_dir)).groupBy("symbol").applyInPandas(comparison_task(estimators or ESTIMATORS), COMPARISON)
    return scored.select("symbol", "estimator", "candidate", F.map_from_arrays("names", "numbers").alias("settings"), "cv_mse", "is_best")


def fit_market(matrix: DataFrame, alpha: float = FIXED_ALPHA, l1_ratio: float = FIXED_L1_RATIO) -> DataFrame:
    """One model over the rows of all symbols: ``intercept``, ``coefficients``, ``feature_names``, ``n_train``.

    Only sums reach the solver, so the rows stay where they are.  They are taken around the
    means, which keeps their digits.
    """
    centre = matrix.agg(F.avg("label"), *(F.avg(F.col("features")[i]) for i in range(len(FEATURE_NAMES)))).first()
    mean_y, *mean_x = (float(v or 0.0) for v in centre)
    x0 = F.array(*map(F.lit, mean_x))
    shifted = matrix.select(
        F.lit("market").alias("symbol"), F.lit(ALL_ROWS).alias("fold"), F.lit("all").alias("role"), x0.alias("x0"), F.lit(mean_y).alias("y0"),
        F.zip_with("features", x0, lambda a, b: a - b).alias("xs"), (F.col("label") - F.lit(mean_y)).alias("ys"))
    fitted = block_statistics(shifted).groupBy("symbol").applyInPandas(fixed_fit_task(alpha, l1_ratio), FIXED_FIT_SCHEMA)
    return fitted.select("intercept", "coefficients", F.array(*map(F.lit, FEATURE_NAMES)).alias("feature_names"), "n_train")


def train_market_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit and save one model over all symbols, and predict every April 2018 day that has all features.

    ``own_rows`` is how much of the training history is the symbol's own.
    """
    ensure_checkpoint_dir(spark)
    out_dir = out_dir or f"{store_for(spark, data_dir)}/market_model"
    features = features_from_silver(silver(spark, data_dir)).checkpoint()
    matrix = design_matrix(labelled_rows(features, features))
    fit_market(matrix).write.mode("overwrite").parquet(out_dir)
    model = spark.read.parquet(out_dir).first()
    days = features.where(all_features_present() & F.col("trade_date").between(dt.date(2018, 4, 1), dt.date(2018, 4, 30)))
    own = matrix.groupBy("symbol").agg(F.count("*").alias("own_rows"))
    if model is None:
        return days.limit(0).select("symbol", "trade_date", "mid_price", F.lit(0).cast("long").alias("own_rows"), F.lit(0.0).alias("prediction"))
    predicted = predict_column(F.array(*map(F.lit, model.coefficients)), F.lit(model.intercept), F.array(*FEATURE_NAMES))
    return days.join(own, "symbol", "left").select(
        "symbol", "trade_date", "mid_price", F.coalesce("own_rows", F.lit(0)).alias("own_rows"), predicted.alias("prediction"))


MODEL_COLUMNS = [
    "symbol",
    "status",
    "alpha",
    "l1_ratio",
    "intercept",
    "coefficients",
    "feature_names",
    "cv_mse",
    "n_train",
    "n_dropped",
]


MODEL_TABLE_SCHEMA = (
    "status string, alpha double, l1_ratio double, intercept double, coefficients array<double>, "
    "feature_names array<string>, cv_mse double, n_train bigint, n_dropped bigint, fingerprint string, symbol string"
)


def train_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, trials_dir: str | None = None, features: DataFrame | None = None
) -> DataFrame:
    """Tune, refit and save one model per modelled symbol; return the models table.

    ``features`` may pass the stored feature rows; else they are computed from the report lines.

    A saved model carries a fingerprint of the labelled rows and search space it was
    trained on.  Symbols whose model has the present fingerprint are skipped, so a rerun
    after a stop only trains the rest, and a changed history is trained again.  Models
    are saved after every ``SYMBOLS_PER_SAVE`` symbols or so.  The labelled rows and
    the per-block statistics are checkpointed to the shared checkpoint folder, and
    trials are written before the refit reads them, so neither the feature pipeline
    nor the search runs twice.
    """
    root = store_for(spark, data_dir)
    out_dir = out_dir or f"{root}/models"
    trials_dir = trials_dir or f"{root}/model_trials"
    current = modelled_symbols(spark, data_dir)
    ensure_checkpoint_dir(spark)
    labelled = labelled_rows(modelled_features(spark, data_dir) if features is None else features, current).checkpoint()
    return train_labelled(labelled, current, tables.tuning_space(spark, data_dir), out_dir, trials_dir)


def train_labelled(labelled: DataFrame, symbols: DataFrame, space: DataFrame, out_dir: str, trials_dir: str) -> DataFrame:
    """The models of ``symbols`` over their labelled rows; those not saved yet are trained and saved."""
    spark = labelled.sparkSession
    current = fingerprints(labelled, symbols, space).checkpoint()
    todo = current
    if path_exists(spark, out_dir):
        todo = todo.join(saved_models(spark, out_dir), ["symbol", "fingerprint"], "left_anti")
    todo = todo.select("symbol").checkpoint()
    saves = math.ceil(todo.count() / SYMBOLS_PER_SAVE)
    for i in range(saves):
        part = todo.where(F.pmod(F.xxhash64("symbol"), F.lit(saves)) == i)
        _train_and_save(labelled.join(part, "symbol", "left_semi"), current.join(part, "symbol", "left_semi"), space, out_dir, trials_dir)
    if not path_exists(spark, out_dir):
        return spark.createDataFrame([], MODEL_TABLE_SCHEMA).select(*MODEL_COLUMNS)
    return saved_models(spark, out_dir).join(current, ["symbol", "fingerprint"], "left_semi").select(*MODEL_COLUMNS)


def _train_and_save(labelled: DataFrame, todo: DataFrame, space: DataFrame, out_dir: str, trials_dir: str) -> None:
    """Train the symbols of ``todo`` (symbol, fingerprint); replace their saved trials, then their models."""
    spark = todo.sparkSession
    elig = eligibility(labelled, todo)
    stats = training_statistics(design_matrix(labelled), with_folds=True).checkpoint()
    fold_stats = stats.filter(F.col("fold") >= 0)
    dims = space_rows(space)
    trials = run_search(fold_stats, todo, dims)
    # Trials are keyed by symbol: a rerun replaces the trials of the symbols it
    # retrains and leaves those of finished symbols alone.  A row without a trial
    # replaces those of a symbol whose history has become too short.
    trials = trials.unionByName(elig.where(~F.col("eligible")).select("symbol"), allowMissingColumns=True)
    trials.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "symbol"
    ).parquet(trials_dir)
    saved_trials = spark.read.schema(TRIAL_SCHEMA).parquet(trials_dir).join(todo, "symbol", "left_semi")
    best = saved_trials.filter(F.col("is_best"))
    fits = (
        stats.filter(F.col("fold") < 0)
        .join(best.select("symbol", "alpha", "l1_ratio", "mse"), "symbol")
        .groupBy("symbol")
        .applyInPandas(final_fit_task(), FINAL_FIT_SCHEMA)
    )
    names = F.array(*[F.lit(n) for n in FEATURE_NAMES])
    models = elig.join(fits.drop("n_train"), "symbol", "left").select(
        "symbol",
        F.when(F.col("eligible") & F.col("intercept").isNotNull(), "ok")
        .otherwise("insufficient_history")
        .alias("status"),
        "alpha",
        "l1_ratio",
        "intercept",
        "coefficients",
        F.when(F.col("intercept").isNotNull(), names).alias("feature_names"),
        "cv_mse",
        "n_train",
        "n_dropped",
    )
    models.join(todo, "symbol").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "symbol"
    ).parquet(out_dir)


def fingerprints(labelled: DataFrame, symbols: DataFrame, space: DataFrame) -> DataFrame:
    """(symbol, fingerprint) for each symbol: a digest of its labelled rows and of the search space."""
    rows_hash = lambda df: F.sum(F.xxhash64(*[F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in df.columns]).cast("decimal(38,0)"))
    space_hash = str(space.agg(rows_hash(space)).first()[0])
    history = labelled.groupBy("symbol").agg(F.concat_ws("/", F.count(F.lit(1)), rows_hash(labelled)).alias("history"))
    return symbols.join(history, "symbol", "left").select(
        "symbol", F.concat_ws("/", F.lit("space"), F.lit(space_hash), "history").alias("fingerprint")
    )


def saved_models(spark: SparkSession, path: str) -> DataFrame:
    """The stored models; symbols are read as text, never type-inferred."""
    return spark.read.schema(MODEL_TABLE_SCHEMA).parquet(path)


def model_backtest_april(spark: SparkSession, data_dir: str, features: DataFrame | None = None) -> DataFrame:
    """Error of each tuned model on April 2018 days, next to the last-price baseline; ``features`` may be stored rows."""
    features = shared_modelled_features(spark, data_dir, features)
    models = train_models(spark, data_dir, features=features).filter(F.col("status") == "ok")
    f = features.filter(
        (F.col("trade_date") >= F.lit(dt.date(2018, 4, 1)))
        & (F.col("trade_date") <= F.lit(dt.date(2018, 4, 30)))
        & F.col("mid_price").isNotNull()
    )
    f = f.filter(all_features_present())
    feats = F.array(*[F.col(c).cast("double") for c in FEATURE_NAMES])
    j = f.join(models.select("symbol", "intercept", "coefficients"), "symbol")
    pred = predict_column(F.col("coefficients"), F.col("intercept"), feats)
    err = pred - F.col("mid_price")
    base = F.col("lag_price") - F.col("mid_price")
    return j.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(err * err).alias("model_mse"),
        F.avg(base * base).alias("baseline_mse"),
    )



def walk_forward_backtest(spark: SparkSession, data_dir: str, end: dt.date = BACKTEST_END) -> DataFrame:
    """Error of each symbol's model month by month, chosen and fitted on earlier days only.

    ``baseline_mse`` is the error of predicting the last earlier price.
    """
    rows = design_matrix(labelled_rows(modelled_features(spark, data_dir), modelled_symbols(spark, data_dir), end))
    return walk_forward(rows.where(F.col("n") > MIN_TRAIN_ROWS))


def walk_forward(matrix: DataFrame) -> DataFrame:
    """The backtest over (symbol, trade_date, features, label) rows."""
    rows = spread_by_symbol(matrix.select("symbol", "trade_date", "features", "label"))
    return rows.groupBy("symbol").applyInPandas(walk_forward_task(PENALTY_GRID), WALK_SCHEMA)


def model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tuned models' coefficients in long form, ranked by size within each model.

    One row per symbol with status ok and feature: the coefficient, and its rank
    by absolute value (1 = largest); zero coefficients are kept, as the L1 penalty
    switching a feature off is itself informative.
    """
    m = train_models(spark, data_dir).filter(F.col("status") == "ok")
    pairs = m.select(
        "symbol",
        F.posexplode(F.arrays_zip("feature_names", "coefficients")).alias("position", "pair"),
    )
    w = Window.partitionBy("symbol").orderBy(F.abs(F.col("coefficient")).desc(), "position")
    return pairs.select(
        "symbol",
        F.col("position").cast("int").alias("position"),
        F.col("pair.feature_names").alias("feature"),
        F.col("pair.coefficients").alias("coefficient"),
    ).withColumn("rank", F.row_number().over(w).cast("int"))
