"""Batch prediction: validate requests, look up their features, score with saved models.

The service answers (symbol, date) requests one by one; here a whole request table
is answered in one job.  Validation is column logic, the feature lookup is a left
join on (symbol, trade_date), and models are joined once per run by symbol.  Each
request yields exactly one output row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bunna.functions.parsing import parse_request_date
from bunna.operators.asof import asof_join
from bunna.operators.models import predict_column
from bunna.operators.timeseries import FEATURE_NAMES, all_features_present, coming_day_features
from bunna.plans.common import silver
from bunna.plans.features import HISTORY_END, features_from_silver, modelled_symbols, restrict_history
from bunna.plans.models import (
    elastic_net_fixed_params,
    shared_modelled_features,
    train_models,
)
from bunna.sources import tables

#: Dates the service answers for: April 2018, both ends included.
SERVICE_FROM = dt.date(2018, 4, 1)
SERVICE_TO = dt.date(2018, 4, 30)


def validate_requests(requests: DataFrame, supported: DataFrame) -> DataFrame:
    """Add ``status`` (unknown_symbol, bad_date, out_of_range or valid) and ``target_day``.

    Checks run in order: the symbol must equal a supported symbol exactly, the
    date must read as YYYY-M-D of a real day, and the day must be in the service
    range.  ``target_day`` is set once the date check has passed.
    """
    sup = supported.select(F.col("symbol").alias("_supported")).distinct()
    j = requests.join(sup, requests["symbol"] == sup["_supported"], "left")
    day = parse_request_date(F.col("target_date"))
    in_range = (day >= F.lit(SERVICE_FROM)) & (day <= F.lit(SERVICE_TO))
    status = (
        F.when(F.col("_supported").isNull(), "unknown_symbol")
        .when(day.isNull(), "bad_date")
        .when(~in_range, "out_of_range")
        .otherwise("valid")
    )
    return j.withColumn("status", status).withColumn(
        "target_day", F.when(F.col("status").isin("out_of_range", "valid"), day)
    ).drop("_supported")


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status and parsed day of every prediction request."""
    v = validate_requests(
        tables.prediction_requests(spark, data_dir), modelled_symbols(spark, data_dir)
    )
    return v.select("request_id", "status", "target_day")


def request_features_asof(spark: SparkSession, data_dir: str, features: DataFrame | None = None) -> DataFrame:
    """The newest features of each request's symbol on or before the requested day, however old they are.

    ``features`` may pass stored feature rows; else they are computed from the report lines.
    """
    requests = tables.prediction_requests(spark, data_dir).select("request_id", "symbol", parse_request_date("target_date").alias("target_day"))
    if features is None:
        features = features_from_silver(silver(spark, data_dir), asked=requests.select("symbol", F.col("target_day").alias("day")))
    found = asof_join(requests, features, "symbol", "target_day", "trade_date", "row")
    values = F.create_map(*(x for c in FEATURE_NAMES for x in (F.lit(c), F.col(f"row.{c}"))))
    return found.select(
        "request_id", "target_day", F.col("row.trade_date").alias("feature_day"),
        F.datediff("target_day", "row.trade_date").alias("age_days"), F.when(F.col("row").isNotNull(), values).alias("features"))


def _feature_lookup(validated: DataFrame, features: DataFrame) -> DataFrame:
    """Left join of valid requests to their feature rows; adds ``has_row`` and ``complete``."""
    f = features.select(
        "symbol",
        F.col("trade_date").alias("target_day"),
        F.lit(True).alias("has_row"),
        all_features_present().alias("complete"),
        F.array(*[F.col(c).cast("double") for c in FEATURE_NAMES]).alias("feature_values"),
    )
    j = validated.join(f, ["symbol", "target_day"], "left")
    return j.withColumns(
        {
            "has_row": F.coalesce(F.col("has_row"), F.lit(False)),
            "complete": F.coalesce(F.col("complete"), F.lit(False)),
        }
    )


def rounded_prediction(coefficients: Column, intercept: Column, features: Column) -> Column:
    """Prediction times 100, rounded half to even, divided by 100."""
    return F.rint(predict_column(coefficients, intercept, features) * F.lit(100.0)) / F.lit(100.0)


def score_with_models(validated: DataFrame, features: DataFrame, models: DataFrame) -> DataFrame:
    """(request_id, status, value) of validated requests, given feature rows and models.

    ``models`` has one row per symbol with ``intercept`` and ``coefficients``.  A
    valid request becomes no_features without a complete feature row, no_model
    without a model, else ok with its rounded prediction.
    """
    looked = _feature_lookup(validated, features)
    m = models.select("symbol", F.col("intercept").alias("_b0"), F.col("coefficients").alias("_b"))
    j = looked.join(m, "symbol", "left")
    status = (
        F.when(F.col("status") != "valid", F.col("status"))
        .when(~F.col("complete"), "no_features")
        .when(F.col("_b0").isNull(), "no_model")
        .otherwise("ok")
    )
    out = j.withColumn("status", status)
    value = F.when(
        F.col("status") == "ok", rounded_prediction(F.col("_b"), F.col("_b0"), F.col("feature_values"))
    )
    return out.select("request_id", "status", value.alias("value"))


def score_requests_fixed_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded mid-price prediction of each valid request with the fixed-penalty models."""
    validated = validate_requests(
        tables.prediction_requests(spark, data_dir), modelled_symbols(spark, data_dir)
    )
    features = shared_modelled_features(spark, data_dir)
    return score_with_models(
        validated, features, elastic_net_fixed_params(spark, data_dir, features)
    )


def predict_mid_price(spark: SparkSession, data_dir: str, features: DataFrame | None = None) -> DataFrame:
    """Status, stored features and the tuned model's rounded prediction for each request.

    ``features`` may pass the stored feature rows; else they are computed from the report lines, once.
    """
    features = shared_modelled_features(spark, data_dir, features)
    validated = validate_requests(
        tables.prediction_requests(spark, data_dir), modelled_symbols(spark, data_dir)
    )
    looked = _feature_lookup(validated, features)
    models = train_models(spark, data_dir, features=features).select(
        "symbol",
        F.col("status").alias("_model_status"),
        F.col("intercept").alias("_b0"),
        F.col("coefficients").alias("_b"),
    )
    j = looked.join(models, "symbol", "left")
    status = (
        F.when(F.col("status") != "valid", F.col("status"))
        .when(~F.col("complete"), "no_features")
        .when(F.coalesce(F.col("_model_status"), F.lit("")) != "ok", "no_features")
        .otherwise("ok")
    )
    out = j.withColumn("status", status)
    feature_map = F.when(
        (F.col("status") == "ok") | ((F.col("status") == "no_features") & F.col("has_row")),
        F.map_from_arrays(F.array(*[F.lit(n) for n in FEATURE_NAMES]), F.col("feature_values")),
    )
    value = F.when(
        F.col("status") == "ok", rounded_prediction(F.col("_b"), F.col("_b0"), F.col("feature_values"))
    )
    return out.select(
        "request_id",
        "symbol",
        "target_date",
        "status",
        value.alias("value"),
        feature_map.alias("features"),
    )


def forecast_next_day(
    spark: SparkSession, data_dir: str, day: dt.date = HISTORY_END, models: DataFrame | None = None,
    silver_df: DataFrame | None = None,
) -> DataFrame:
    """Predicted mid price of every modelled symbol on ``day``, which has no report yet.

    ``models`` and ``silver_df`` may pass stored tables; by default silver comes from
    the report lines, and saved models are used as far as they are current.
    """
    modelled = modelled_symbols(spark, data_dir)
    trades = restrict_history(silver_df if silver_df is not None else silver(spark, data_dir), end=day)
    f = coming_day_features(trades.join(modelled, "symbol", "left_semi"), day)
    models = models if models is not None else train_models(spark, data_dir)
    saved = models.where(F.col("status") == "ok").select("symbol", "intercept", "coefficients")
    j = modelled.join(f, "symbol", "left").join(saved, "symbol", "left")
    values = F.array(*[F.col(c) for c in FEATURE_NAMES])
    status = (
        F.when(F.col("intercept").isNull(), "no_model")
        .when(F.col("last_trade").isNull() | ~all_features_present(), "no_features")
        .otherwise("ok")
    )
    return j.withColumn("status", status).select(
        "symbol",
        "last_trade",
        "status",
        F.when(F.col("status") == "ok", rounded_prediction(F.col("coefficients"), F.col("intercept"), values)).alias("value"),
        F.when(F.col("last_trade").isNotNull(), F.map_from_arrays(F.array(*[F.lit(n) for n in FEATURE_NAMES]), values)).alias("features"),
    )


def payload_json(value: Column, feature_values: Column) -> Column:
    """The service payload: {"value": v, "features": [{name: x}, ...]} in feature order."""
    pairs = F.array(
        *[F.create_map(F.lit(n), feature_values[i]) for i, n in enumerate(FEATURE_NAMES)]
    )
    return F.to_json(F.struct(value.alias("value"), pairs.alias("features")))


def prediction_payload_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """JSON payload of every successful fixed-penalty prediction."""
    validated = validate_requests(
        tables.prediction_requests(spark, data_dir), modelled_symbols(spark, data_dir)
    )
    features = shared_modelled_features(spark, data_dir)
    looked = _feature_lookup(validated, features)
    models = elastic_net_fixed_params(spark, data_dir, features).select(
        "symbol", F.col("intercept").alias("_b0"), F.col("coefficients").alias("_b")
    )
    ok = looked.filter((F.col("status") == "valid") & F.col("complete")).join(models, "symbol")
    value = rounded_prediction(F.col("_b"), F.col("_b0"), F.col("feature_values"))
    return ok.select("request_id", payload_json(value, F.col("feature_values")).alias("payload"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over views named like the input tables)
# ---------------------------------------------------------------------------

REQUEST_VALIDATION_SQL = r"""
WITH supported AS (SELECT DISTINCT symbol FROM instruments WHERE modelled),
parsed AS (
  SELECT r.request_id, r.symbol, s.symbol IS NOT NULL AS known,
         CASE WHEN regexp_full_match(r.target_date, '\d{4}-\d{1,2}-\d{1,2}')
              THEN TRY(make_date(CAST(split_part(r.target_date, '-', 1) AS BIGINT),
                                 CAST(split_part(r.target_date, '-', 2) AS BIGINT),
                                 CAST(split_part(r.target_date, '-', 3) AS BIGINT))) END AS day
  FROM prediction_requests r LEFT JOIN supported s ON r.symbol = s.symbol),
checked AS (
  SELECT request_id, day,
         CASE WHEN NOT known THEN 'unknown_symbol'
              WHEN day IS NULL THEN 'bad_date'
              WHEN day < DATE '2018-04-01' OR day > DATE '2018-04-30' THEN 'out_of_range'
              ELSE 'valid' END AS status
  FROM parsed)
SELECT request_id, status, CASE WHEN status IN ('out_of_range', 'valid') THEN day END AS target_day
FROM checked
"""
