"""Demand jobs: intake, features, training, forecasting and the model registry."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadtime.functions.rounding import r2, r4
from leadtime.operators import features, forecast, outlook
from leadtime.sources.schemas import DEMAND_COLUMNS
from leadtime.plans.kept import CODE_DIGEST, kept
from leadtime.session import shared_dir
from leadtime.sources.tables import (
    fingerprint,
    read_input,
    read_snapshot,
    replace_by_key,
    table_path,
    write_snapshot,
)


def demand(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted demand records of a source folder."""
    return features.accept_demand(read_input(spark, source_dir, "demand_records"))


def demand_intake(spark: SparkSession, source_dir: str) -> DataFrame:
    return demand(spark, source_dir).select(*DEMAND_COLUMNS)


def featured(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accepted records with position, series length, the twelve features and the split.

    Computed once per input and kept (see ``leadtime.plans.kept``).
    """
    return kept(
        spark,
        "demand_features",
        source_dir,
        ["demand_records"],
        lambda: features.with_split(features.with_features(demand(spark, source_dir))),
    )


def calendar_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return featured(spark, source_dir).select(
        "record_id", "product_id", "day_of_week", "month", "day_of_month", "quarter", "is_weekend", "days_since_start"
    )


def lag_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return featured(spark, source_dir).select("record_id", "product_id", "lag_1", "lag_7", "lag_30")


def rolling_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return featured(spark, source_dir).select(
        "record_id", "product_id", "rolling_mean_7", "rolling_mean_30", "rolling_std_7"
    )


def training_split(spark: SparkSession, source_dir: str) -> DataFrame:
    return featured(spark, source_dir).select(
        "record_id", "product_id", F.col("position").cast("int").alias("position"), "split"
    )


def training_eligibility(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.eligibility(demand(spark, source_dir))


def history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per trainable product: base_date, last_date and the last 30 demand values."""
    return features.model_history(featured(spark, source_dir))


def next_step_features(spark: SparkSession, source_dir: str) -> DataFrame:
    return features.next_step(history(spark, source_dir))


def recent_demand(spark: SparkSession, source_dir: str, limit: int = 100) -> DataFrame:
    return features.recent(demand(spark, source_dir), limit).select(
        "product_id",
        F.col("rank").cast("int").alias("rank"),
        "record_id",
        "product_name",
        "category",
        "record_date",
        "quantity_sold",
        "revenue",
        "inventory_level",
        "created_at",
    )


# --- the stand-in model -----------------------------------------------------
# The stand-in predicts a row's own lag_7 feature.  Its results follow from the
# data alone, so the recursive forecast, the bands, the totals, the metrics
# and the stored predictions can be checked exactly.


def standin_models(spark: SparkSession, source_dir: str, horizon: int = 30, version: str = "standin") -> DataFrame:
    return history(spark, source_dir).select(
        "product_id",
        F.lit("lag_7").alias("estimator"),
        "base_date",
        "last_date",
        "demand_tail",
        F.lit(horizon).alias("horizon_days"),
        F.lit(version).alias("model_version"),
    )


def forecast_bands(spark: SparkSession, source_dir: str, horizon: int = 30) -> DataFrame:
    """Recursive forecast with bands for every trainable product under the stand-in model."""
    return forecast.forecast(standin_models(spark, source_dir, horizon)).select(
        "product_id", "forecast_date", "predicted_demand", "confidence_lower", "confidence_upper"
    )


def forecast_totals(spark: SparkSession, source_dir: str, horizon: int = 30) -> DataFrame:
    rows = forecast.forecast(standin_models(spark, source_dir, horizon))
    return rows.groupBy("product_id").agg(
        F.lit(horizon).cast("int").alias("horizon_days"),
        F.count(F.lit(1)).alias("days"),
        r2(F.sum("predicted_demand")).alias("total_predicted_demand"),
    )


def forecast_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """MAE, RMSE and MAPE of the stand-in prediction over each product's evaluation rows."""
    rows = features.evaluation_rows(featured(spark, source_dir))
    return rows.groupBy("product_id").agg(
        F.first("eval_set").alias("eval_set"), F.count(F.lit(1)).alias("eval_rows"),
        *[c.alias(n) for n, c in forecast.errors("lag_7").items()])


def forecast_accuracy_backtest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each trained model against the stand-in on the same past rows, to tell whether the model earns its cost.

    Every row is predicted one step ahead, from the records before it.
    """
    every = featured(spark, source_dir)
    rows = features.as_forecast(features.evaluation_rows(every), every)
    models = stored_registry(spark, source_dir).where(F.col("status") == "trained")
    judged = forecast.backtest(models, rows).groupBy("product_id").agg(
        F.first("eval_set").alias("eval_set"), F.count(F.lit(1)).alias("eval_rows"),
        *[c.alias(f"{who}_{n}") for who, column in (("model", "predicted"), ("standin", "lag_7")) for n, c in forecast.errors(column).items()])
    return judged.join(models.select("product_id", "estimator"), "product_id").select(
        "product_id", "estimator", "eval_set", "eval_rows", *[f"{who}_{n}" for who in ("model", "standin") for n in ("mae", "rmse", "mape")],
        (F.col("model_mae") < F.col("standin_mae")).alias("model_better"))


def stored_predictions(spark: SparkSession, source_dir: str, limit: int = 365) -> DataFrame:
    """Stand-in predictions read back earliest first, with band and model version."""
    rows = forecast.forecast(standin_models(spark, source_dir, 30))
    w = Window.partitionBy("product_id").orderBy("forecast_date")
    return (
        rows.withColumn("_n", F.row_number().over(w))
        .where(F.col("_n") <= limit)
        .select(
            "product_id",
            F.date_format("forecast_date", "yyyy-MM-dd").alias("forecast_date"),
            "predicted_demand",
            "confidence_lower",
            "confidence_upper",
            "model_version",
        )
    )


# --- trained models -----------------------------------------------------------


def histories(spark: SparkSession, source_dir: str, products: DataFrame | None = None) -> DataFrame:
    """The records that models are trained from, of every product or only of ``products``."""
    rows = featured(spark, source_dir)
    if products is None:
        return rows
    return rows.join(products.select("product_id").distinct(), "product_id", "left_semi")


def registry(spark: SparkSession, source_dir: str, trained_at: _dt.datetime | None = None,
             products: DataFrame | None = None, **params) -> DataFrame:
    """Registry rows for every product with demand history (or only ``products``)."""
    at = trained_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    rows = histories(spark, source_dir, products)
    short = rows.where(F.col("split") == "insufficient")
    return forecast.train_models(rows, short, at, **params)


def registry_home(spark: SparkSession, source_dir: str) -> str:
    """Where the registry trained from this demand input is kept, in the shared folder.

    The folder name carries a digest of the demand files, so new or changed
    input gets a registry of its own.
    """
    digest = fingerprint(spark, table_path(spark, source_dir, "demand_records"))
    return f"{shared_dir(spark)}/registry-{CODE_DIGEST}-{digest}"


def train_and_store(spark: SparkSession, source_dir: str, trained_at: _dt.datetime | None = None,
                    products: DataFrame | None = None, **params) -> DataFrame:
    """Train, write the registry as its next version (replacing the retrained
    products' earlier models) and return the rows as written."""
    home = registry_home(spark, source_dir)
    fresh = registry(spark, source_dir, trained_at, products, **params)
    # Every product with a history gets a row, so no model has to be trained to know which ones are replaced.
    current = replace_by_key(read_snapshot(spark, home), fresh, "product_id", histories(spark, source_dir, products))
    version = write_snapshot(current, home, group_rows=forecast.MODELS_AT_ONCE)
    written = spark.read.parquet(f"{home}/v={version}")
    if products is not None:
        written = written.join(F.broadcast(products.select("product_id").distinct()), "product_id", "left_semi")
    return written


def stored_registry(spark: SparkSession, source_dir: str) -> DataFrame:
    """The kept registry for this demand input, after training every product that it lacks."""
    kept = read_snapshot(spark, registry_home(spark, source_dir))
    if kept is None:
        return train_and_store(spark, source_dir)
    products = featured(spark, source_dir).where("product_id is not null").select("product_id").distinct()
    missing = products.join(kept, "product_id", "left_anti")
    if missing.isEmpty():
        return kept
    train_and_store(spark, source_dir, products=missing)
    return read_snapshot(spark, registry_home(spark, source_dir))


def model_training(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train every product, write the registry, and return its rows."""
    return train_and_store(spark, source_dir).select(
        "product_id",
        "status",
        "estimator",
        "train_rows",
        "test_rows",
        "training_records",
        "base_date",
        "last_date",
        "demand_tail",
        "mae",
        "rmse",
        "mape",
        "trained_at",
    )


def feature_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each trained model's importances, rank 1 for the largest, ties in feature order."""
    trained = stored_registry(spark, source_dir).where(F.col("status") == "trained")
    names = F.array(*[F.lit(f) for f in features.FEATURES])
    pairs = trained.select(
        "product_id",
        F.inline(
            F.arrays_zip(
                names.alias("feature"),
                F.col("importances").alias("importance"),
                F.sequence(F.lit(0), F.lit(len(features.FEATURES) - 1)).alias("idx"),
            )
        ),
    )
    w = Window.partitionBy("product_id").orderBy(r4("importance").desc(), "idx")
    return pairs.select(
        "product_id",
        "feature",
        r4("importance").alias("importance"),
        F.row_number().over(w).cast("int").alias("rank"),
    )


def trained_forecast(models: DataFrame, horizon: int | None = None) -> DataFrame:
    """Forecast rows of trained registry rows; ``horizon`` overrides a horizon_days column."""
    trained = models.where(F.col("status") == "trained")
    if horizon is not None:
        trained = trained.withColumn("horizon_days", F.lit(horizon))
    trained = trained.withColumn("model_version", forecast.version_text("trained_at"))
    return forecast.forecast(trained)


PREDICTION_COLUMNS = [
    "product_id",
    "forecast_date",
    "predicted_demand",
    "confidence_lower",
    "confidence_upper",
    "model_version",
    "horizon_days",
]


def demand_forecast(spark: SparkSession, source_dir: str, horizon: int = 30) -> DataFrame:
    if not 1 <= horizon <= 365:
        raise ValueError("horizon must be between 1 and 365 days")
    return trained_forecast(stored_registry(spark, source_dir), horizon).select(*PREDICTION_COLUMNS)


def model_catalog(spark: SparkSession, source_dir: str, models: DataFrame | None = None) -> DataFrame:
    """Every product with demand history, trained or not, with counts and metrics."""
    reg = models if models is not None else stored_registry(spark, source_dir)
    products = demand(spark, source_dir).select("product_id").distinct()
    trained = reg.where(F.col("status") == "trained")
    joined = products.join(trained, "product_id", "left")
    ok = F.col("status").isNotNull()
    return joined.select(
        "product_id",
        F.when(ok, F.lit("trained")).otherwise(F.lit("not_trained")).alias("status"),
        "estimator",
        "trained_at",
        F.col("training_records").cast("long").alias("training_records"),
        F.col("train_rows").cast("long").alias("train_rows"),
        "mae",
        "rmse",
        "mape",
    )


def latest_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """One forecast request per product: the latest requested_at, then the highest request_id."""
    req = read_input(spark, source_dir, "forecast_requests")
    best = req.groupBy("product_id").agg(
        F.max_by(F.struct("request_id", "horizon_days"), F.struct("requested_at", "request_id")).alias("_r")
    )
    return best.select("product_id", F.coalesce(F.col("_r.horizon_days"), F.lit(30)).alias("horizon_days"))


def checked_forecast_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """``product_id``, ``horizon_days`` and ``status`` of each product's latest request."""
    counts = demand(spark, source_dir).groupBy("product_id").agg(F.count(F.lit(1)).alias("_records"))
    return latest_requests(spark, source_dir).join(counts, "product_id", "left").select(
        "product_id",
        "horizon_days",
        F.when(~F.col("horizon_days").between(1, 365), F.lit("invalid_horizon"))
        .when(F.col("_records").isNull(), F.lit("unknown_product"))
        .when(F.col("_records") <= features.WARMUP_ROWS, F.lit("insufficient_history"))
        .otherwise(F.lit("forecast"))
        .alias("status"),
    )


def store_predictions(spark: SparkSession, source_dir: str, rows: DataFrame, models: DataFrame) -> DataFrame:
    """Write the prediction table's next version, with all rows of the products in ``rows`` replaced.

    ``models`` are those that made the rows; they tell the products without a second forecast.
    """
    digest = fingerprint(spark, table_path(spark, source_dir, "demand_records"))
    home = f"{shared_dir(spark)}/predictions-{CODE_DIGEST}-{digest}"
    version = write_snapshot(replace_by_key(read_snapshot(spark, home), rows.select(*PREDICTION_COLUMNS), "product_id",
                                            models.where("status = 'trained'")), home)
    return spark.read.parquet(f"{home}/v={version}")


def forecast_run(spark: SparkSession, source_dir: str, trained_at: _dt.datetime | None = None) -> DataFrame:
    """Serve forecast requests: check, train the requested products, store their forecasts and total them."""
    at = trained_at or _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
    checked = checked_forecast_requests(spark, source_dir)
    wanted = checked.where(F.col("status") == "forecast").select("product_id", "horizon_days")
    # A model takes over a megabyte, so the few bytes of each request go to the models.
    models = train_and_store(spark, source_dir, at, products=wanted).join(F.broadcast(wanted), "product_id")
    written = store_predictions(spark, source_dir, trained_forecast(models), models)
    totals = written.join(wanted, "product_id", "left_semi").groupBy("product_id").agg(
        F.count(F.lit(1)).alias("days"),
        r2(F.sum("predicted_demand")).alias("total_predicted_demand"),
        F.first("model_version").alias("model_version"),
    )
    out = checked.join(totals, "product_id", "left")
    is_forecast = F.col("status") == "forecast"
    return out.select(
        "product_id",
        "status",
        F.col("horizon_days").cast("int").alias("horizon_days"),
        F.when(is_forecast, F.coalesce(F.col("days"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias("days"),
        F.when(is_forecast, F.col("total_predicted_demand")).alias("total_predicted_demand"),
        F.when(is_forecast, F.col("model_version")).alias("model_version"),
    )


def prediction_store_update(spark: SparkSession, source_dir: str) -> DataFrame:
    """The prediction table after a 30-day forecast of every product and then the requested horizons.

    Rejected requests change nothing; ``forecast_run`` reports them.
    """
    store_predictions(spark, source_dir, demand_forecast(spark, source_dir), stored_registry(spark, source_dir))
    wanted = checked_forecast_requests(spark, source_dir).where("status = 'forecast'").select("product_id", "horizon_days")
    models = stored_registry(spark, source_dir).join(F.broadcast(wanted), "product_id")
    return store_predictions(spark, source_dir, trained_forecast(models), models)


# --- planning -------------------------------------------------------------------


def product_demand_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return outlook.demand_profile(demand(spark, source_dir))


def stock_cover_outlook(spark: SparkSession, source_dir: str) -> DataFrame:
    return outlook.stock_cover(demand_forecast(spark, source_dir), demand(spark, source_dir))


def forecast_vs_actual(spark: SparkSession, source_dir: str, horizon: int = 90) -> DataFrame:
    """The model's and the stand-in's errors against the demand that landed after the history closed."""
    realised = features.accept_demand(read_input(spark, source_dir, "later_demand"))
    return outlook.forecast_errors(
        demand_forecast(spark, source_dir, horizon), forecast_bands(spark, source_dir, horizon), realised
    )


def model_retirement(spark: SparkSession, source_dir: str, models: DataFrame | None = None,
                     predictions: DataFrame | None = None) -> DataFrame:
    """Retire requested models and, only where a model existed, their stored predictions.

    ``models`` defaults to the registry trained from the demand history and
    ``predictions`` to the stand-in forecast over 30 days.
    """
    req = read_input(spark, source_dir, "removal_requests")
    wanted = req.where((F.col("kind") == "model") & F.col("product_id").isNotNull()).select("product_id").distinct()
    reg = models if models is not None else stored_registry(spark, source_dir)
    preds = predictions if predictions is not None else forecast.forecast(
        standin_models(spark, source_dir).join(wanted, "product_id", "left_semi"))
    had = reg.where(F.col("status") == "trained").select("product_id").distinct().withColumn("had_model", F.lit(True))
    stored = preds.groupBy("product_id").agg(F.count(F.lit(1)).alias("_stored"))
    out = wanted.join(had, "product_id", "left").join(stored, "product_id", "left")
    had_model = F.coalesce(F.col("had_model"), F.lit(False))
    return out.select(
        "product_id",
        had_model.alias("had_model"),
        F.when(had_model, F.coalesce(F.col("_stored"), F.lit(0))).otherwise(F.lit(0)).cast("long").alias(
            "predictions_removed"
        ),
    )
