"""Queries that train, evaluate and apply models."""

from collections.abc import Callable
from datetime import datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from meterflow.functions.blends import weighted_sum
from meterflow.models import anomalies, blend_weights, clusters, forecasts, source_trust
from meterflow.operators import capped, history
from meterflow.plans.common import AS_OF, load_readings, month_starts, output_folder
from meterflow.rules import BLEND_WEIGHTS
from meterflow.runlog import LOG
from meterflow.sources.scratch import materialize
from meterflow.sources.tables import Table

WEIGHTS_TABLE = "blend_weights"

_HORIZON = timedelta(days=history.FORECAST_DAYS)


def backtest_blend(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF, months: int = 11
) -> DataFrame:
    """Backtest each window average and the blend as forecasts of the next 30 days."""
    return forecasts.backtest(_build_examples(spark, data_dir, as_of, months))


def fit_blend_weights(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
    months: int = 11,
) -> DataFrame:
    """Fit and publish the window weights that best forecast the next 30 days."""
    table = Table(spark, f"{output_folder(spark, output_dir)}/{WEIGHTS_TABLE}")
    table.replace(
        blend_weights.fit_weights(_build_examples(spark, data_dir, as_of, months))
    )
    return table.read()


def fitted_blend_report(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the capped usage report using the saved blend weights, fitting them if missing.

    The weights are applied as a plain weighted sum, as in fitting, so idle windows count as 0.
    """
    output_dir = output_folder(spark, output_dir)
    weights_table = Table(spark, f"{output_dir}/{WEIGHTS_TABLE}")
    if not weights_table.exists():
        fit_blend_weights(spark, data_dir, as_of, output_dir)
    weights = blend_weights.load_weights(weights_table) or BLEND_WEIGHTS
    usage = capped.usage_report(load_readings(spark, data_dir), as_of)
    report_table = Table(spark, f"{output_dir}/fitted_usage")
    report_table.replace(usage.withColumn("weighted_avg_usage", weighted_sum(weights)))
    return report_table.read()


def forecast_usage(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
    months: int = 11,
) -> DataFrame:
    """Train a usage model and test it on the latest month start with a complete 30-day outcome."""
    train_df, test_df = _train_test_split(spark, data_dir, as_of, months)
    model_path = _train(
        forecasts.train_usage_model, train_df, output_dir, "usage_models"
    )
    return forecasts.predict_usage(test_df, model_path).select(
        "asset_id",
        "predicted_daily",
        col("weighted_avg_usage").alias("baseline_daily"),
        col("outcome").alias("actual_daily"),
    )


def predict_idle_assets(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
    months: int = 11,
) -> DataFrame:
    """Train a classifier for 30 days without usage and test it on the usage model's holdout set."""
    train_df, test_df = _train_test_split(spark, data_dir, as_of, months)
    model_path = _train(forecasts.train_idle_model, train_df, output_dir, "idle_models")
    return forecasts.predict_idle(test_df, model_path).select(
        "asset_id",
        "idle_probability",
        forecasts.idle_base_rate(train_df).alias("base_rate"),
        forecasts.was_idle().alias("was_idle"),
    )


def usage_outlook(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict each active asset's usage and idle probability for the next 30 days.

    Both models are trained on every month start whose outcome is known, then applied to the
    report as of midnight at the start of the ``as_of`` date.
    """
    today = as_of.date()
    readings = load_readings(spark, data_dir)
    dates = [*history.reportable_months(readings, today - _HORIZON), today]
    reports = materialize(history.history_with_outcomes(readings, dates))
    train_df = reports.where(col("as_of") < today)
    usage_model_path = _train(
        forecasts.train_usage_model, train_df, output_dir, "usage_models"
    )
    idle_model_path = _train(
        forecasts.train_idle_model, train_df, output_dir, "idle_models"
    )
    predictions = forecasts.predict_usage(
        reports.where(col("as_of") == today), usage_model_path
    )
    return forecasts.predict_idle(predictions, idle_model_path).select(
        "asset_id", "weighted_avg_usage", "predicted_daily", "idle_probability"
    )


def cluster_usage_patterns(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Cluster active assets into four usage classes by their five window averages."""
    return clusters.cluster_by_usage(
        capped.usage_report(load_readings(spark, data_dir), as_of)
    )


def reconcile_sources_by_trust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a consensus meter per asset and day, weighting sources by learned reliability."""
    return source_trust.reconcile(load_readings(spark, data_dir))


def score_reading_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each plausible meter increase is for its asset's usage pattern."""
    return anomalies.score_readings(load_readings(spark, data_dir))


def _build_examples(
    spark: SparkSession, data_dir: str, as_of: datetime, months: int
) -> DataFrame:
    """Build labeled examples for the latest month starts whose outcome is complete at ``as_of``."""
    dates = month_starts(as_of - _HORIZON, months)
    return history.history_with_outcomes(load_readings(spark, data_dir), dates)


def _train_test_split(
    spark: SparkSession, data_dir: str, as_of: datetime, months: int
) -> tuple[DataFrame, DataFrame]:
    """Hold out the latest date. To avoid leakage, train only on outcomes complete by then."""
    examples = materialize(_build_examples(spark, data_dir, as_of, months))
    (test_date,) = month_starts(as_of - _HORIZON, 1)
    train_df = examples.where(col("as_of") <= test_date - _HORIZON)
    return train_df, examples.where(col("as_of") == test_date)


def _train(
    trainer: Callable[[DataFrame, str], bool],
    train_df: DataFrame,
    output_dir: str | None,
    kind: str,
) -> str | None:
    """Train and save a new model version. Return its path, or None if there are no examples."""
    base_dir = output_folder(train_df.sparkSession, output_dir)
    path = f"{base_dir}/{kind}/{datetime.now():%Y%m%dT%H%M%S}-{uuid4().hex[:8]}"
    if not trainer(train_df, path):
        LOG.warning("no training examples; falling back to the baseline")
        return None
    LOG.info("model saved to %s", path)
    return path
