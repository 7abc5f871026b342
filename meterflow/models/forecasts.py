"""Train, apply and backtest forecasts for the days following a report.

Training examples are rows from :func:`meterflow.operators.history.history_with_outcomes`.
"""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, log1p, sqrt, when

from meterflow.functions.blends import average_name
from meterflow.functions.numbers import clamp
from meterflow.functions.times import days_between
from meterflow.operators.history import FORECAST_DAYS
from meterflow.rules import HOURS_PER_DAY, WINDOW_DAYS

# Just enough regularization to keep the fits well defined under collinearity or perfect separation.
_USAGE_PENALTY = 1e-6
_IDLE_PENALTY = 1e-3


def backtest(examples: DataFrame) -> DataFrame:
    """Compute the forecast MAE and RMSE of each window average and the blend, per report date."""
    predictors = [*map(average_name, WINDOW_DAYS), "weighted_avg_usage"]
    error = col("forecast") - col("outcome")
    return (
        examples.unpivot(["as_of", "outcome"], predictors, "predictor", "forecast")
        .groupBy("as_of", "predictor")
        .agg(
            count("*").alias("n_assets"),
            avg(F.abs(error)).alias("mae"),
            sqrt(avg(error * error)).alias("rmse"),
        )
    )


def train_usage_model(examples: DataFrame, path: str) -> bool:
    """Regress usage on the window averages and save the model. Return False on empty input."""
    if examples.isEmpty():
        return False
    regression = LinearRegression(
        labelCol="outcome", solver="normal", regParam=_USAGE_PENALTY
    )
    regression.fit(examples.select(_usage_features(), "outcome")).save(path)
    return True


def predict_usage(report: DataFrame, path: str | None) -> DataFrame:
    """Add ``predicted_daily`` from the saved model, or from the fixed blend if ``path`` is None."""
    if path is None:
        return report.withColumn("predicted_daily", col("weighted_avg_usage"))
    scored = LinearRegressionModel.load(path).transform(
        report.select("*", _usage_features())
    )
    forecast = clamp(col("prediction"), 0.0, HOURS_PER_DAY)
    return scored.select(*report.columns, forecast.alias("predicted_daily"))


def was_idle() -> Column:
    """Return whether an example had zero usage over the forecast horizon."""
    return col("outcome") == 0


def idle_base_rate(examples: DataFrame) -> Column:
    """Return the baseline idle rate, conditioned on whether the row's recent usage is zero."""
    recently_idle = col(average_name(FORECAST_DAYS)) == 0
    idle_rates = dict(
        examples.groupBy(recently_idle).agg(avg(was_idle().cast("double"))).collect()
    )
    return when(recently_idle, idle_rates.get(True, 0.0)).otherwise(
        idle_rates.get(False, 0.0)
    )


def train_idle_model(examples: DataFrame, path: str) -> bool:
    """Fit and save a model of the probability of zero usage. Return False on empty input."""
    if examples.isEmpty():
        return False
    regression = LogisticRegression(family="binomial", regParam=_IDLE_PENALTY, tol=1e-4)
    labelled = examples.select(
        _idle_features(), was_idle().cast("double").alias("label")
    )
    regression.fit(labelled).save(path)
    return True


def predict_idle(report: DataFrame, path: str | None) -> DataFrame:
    """Add ``idle_probability`` from the saved model, or 0 if ``path`` is None."""
    if path is None:
        return report.withColumn("idle_probability", lit(0.0))
    scored = LogisticRegressionModel.load(path).transform(
        report.select("*", _idle_features())
    )
    probability = vector_to_array(col("probability"))[1]
    return scored.select(*report.columns, probability.alias("idle_probability"))


def _usage_features() -> Column:
    return array_to_vector(array(*map(average_name, WINDOW_DAYS))).alias("features")


def _idle_features() -> Column:
    """Build the feature vector for the idle model.

    Usage is only observed between two readings, so the age of the last one is a strong signal.
    """
    averages = [col(average_name(days)) for days in WINDOW_DAYS]
    days_since_reading = days_between(
        col("read_ts"), col("as_of").cast("timestamp_ntz")
    )
    idle_flags = [(average == 0).cast("double") for average in averages[:-1]]
    features = array(*idle_flags, *map(log1p, averages), log1p(days_since_reading))
    return array_to_vector(features).alias("features")
