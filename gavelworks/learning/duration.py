"""Run duration prediction for capacity planning."""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from gavelworks.domain import LANE_KEY, SUCCESSFUL_RUN_STATUSES
from gavelworks.functions.dates import SECOND, timestamp_literal, micros_between
from gavelworks.operators.runs import COUNTERS
from gavelworks.operators.skew import salted_join

# Number of runs at which a lane's own duration ratio has the same weight as the global prior.
_PRIOR_RUNS = 2
_OUTLIER_FACTOR = 4


def predict_run_durations(runs: DataFrame, train_before: datetime) -> DataFrame:
    """Return actual and predicted seconds for successful runs started at or after `train_before`.

    A regression over all lanes estimates the time per item type, excluding abnormally slow or fast
    runs. Predictions are then scaled by each lane's median actual-to-expected ratio, shrunk toward 1
    for lanes with few runs. Only runs started before `train_before` are used for training.
    """
    actual = col("actual_seconds")
    seconds = micros_between(col("start_time"), col("end_time")) / SECOND
    valid_runs = (
        runs.filter(
            col("status").isin(SUCCESSFUL_RUN_STATUSES)
            & (col("end_time") > col("start_time"))
        )
        .dropna(subset=COUNTERS)
        .withColumn("actual_seconds", seconds)
    )
    is_training = col("start_time") < timestamp_literal(train_before)
    training = valid_runs.filter(is_training)
    expected = _fit_workload_model(_drop_outliers(training))

    lane_weight = count("*") / (count("*") + _PRIOR_RUNS)
    median_ratio = percentile_approx(actual / expected, 0.5)
    lane_factors = training.groupBy(LANE_KEY).agg(
        F.pow(median_ratio, lane_weight).alias("pace")
    )
    predicted = expected * coalesce("pace", lit(1.0))
    to_score = salted_join(
        valid_runs.filter(~is_training), lane_factors, LANE_KEY, spread_by=["id"]
    )
    return to_score.select("id", "actual_seconds", predicted.alias("predicted_seconds"))


def _drop_outliers(runs: DataFrame) -> DataFrame:
    """Keep runs within a factor of `_OUTLIER_FACTOR` of a robust, median-based duration estimate."""
    actual = col("actual_seconds")
    n_items = col("items_processed").cast("long") + col("items_failed")
    overhead_seconds, seconds_per_item = runs.agg(
        percentile_approx(when(n_items == 0, actual), 0.5),
        percentile_approx(when(n_items > 0, try_divide(actual, n_items)), 0.5),
    ).first()
    estimate = (overhead_seconds or 0.0) + (seconds_per_item or 0.0) * n_items
    return runs.filter(
        actual.between(estimate / _OUTLIER_FACTOR, estimate * _OUTLIER_FACTOR)
    )


def _fit_workload_model(runs: DataFrame) -> Column:
    """Fit seconds as a linear function of the counters and return the clamped prediction column.

    Large runs have higher variance, so they are down-weighted to keep small runs accurate too.
    """
    max_seconds = runs.agg(F.max("actual_seconds")).first()[0]
    if max_seconds is None:
        return lit(1.0)
    counts = [greatest(name, lit(0)).cast("double") for name in COUNTERS]
    examples = runs.select(
        array_to_vector(array(counts)).alias("features"),
        col("actual_seconds").alias("label"),
        F.pow(1 + sum(counts[1:]), -2).alias("weight"),
    )
    model = LinearRegression(weightCol="weight", solver="normal", regParam=1e-6).fit(
        examples
    )
    terms = (
        float(coef) * n for coef, n in zip(model.coefficients, counts, strict=True)
    )
    seconds = least(sum(terms, model.intercept), lit(max_seconds * _OUTLIER_FACTOR))
    return greatest(seconds, lit(1.0))
