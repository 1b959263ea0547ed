"""A one-week-ahead forecast of district incidence."""

import datetime as dt
from collections.abc import Mapping

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count_if,
    date_add,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    sort_array,
    sqrt,
    try_divide,
)

from epimart.functions.measures import (
    null_to_zero,
    per_100k,
    per_capita,
    running_sum,
    time_series_window,
)
from epimart.models.trained import WEIGHT_DECIMALS, WEIGHTS_SCHEMA, TrainedModel
from epimart.operators.panel import Panel
from epimart.runtime import create_local_df, materialize_with_metrics

FEATURES = (
    "own_level",
    "own_trend",
    "steady_level",
    "steady_trend",
    "country_level",
    "country_trend",
    "covered_level",
)


def forecast_incidence(panel: Panel, test_weeks: int = 26) -> TrainedModel:
    """Fit a single linear model, holding out the last ``test_weeks`` Sundays for evaluation.

    Reports the mean squared error of the model and of a naive baseline that repeats the previous
    week's incidence.
    """
    last_day = panel.last_day or dt.date.max
    last_sunday = last_day - dt.timedelta(last_day.isoweekday() % 7)
    is_test = col("date") > last_sunday - dt.timedelta(weeks=test_weeks)
    examples, metrics = materialize_with_metrics(
        build_weekly_features(panel), training=count_if(~is_test)
    )

    weights = (
        _fit_weights(examples.filter(~is_test))
        if metrics["training"]
        else {"own_level": 1.0}
    )
    scored = examples.filter(is_test).select(
        "date",
        "district_id",
        "actual_incidence",
        "baseline_incidence",
        predicted(weights).alias("predicted_incidence"),
    )
    predictions, errors = materialize_with_metrics(
        scored,
        model_mse=expr("avg(pow(predicted_incidence - actual_incidence, 2))"),
        baseline_mse=expr("avg(pow(baseline_incidence - actual_incidence, 2))"),
    )
    weights_df = create_local_df(scored.sparkSession, weights.items(), WEIGHTS_SCHEMA)
    return TrainedModel(weights_df, predictions, errors)


def predicted(weights: Mapping[str, float]) -> Column:
    """Return the linear prediction from the feature columns, floored at zero."""
    terms = (col(name) * weight for name, weight in weights.items() if name in FEATURES)
    return greatest(sum(terms, lit(weights.get("intercept", 0.0))), lit(0.0))


def build_weekly_features(panel: Panel) -> DataFrame:
    """Return incidence per district and Sunday, with features as of the previous Sunday.

    There are three level features: the district's latest week, its three-week rolling median
    (robust to reporting backlogs), and the national level scaled by the district's long-run share
    (low noise). Each also has a trend variant multiplied by national growth. Growth is computed
    from square roots, so that one district's backlog is not mistaken for a wave.
    """
    weekly = panel.periods("week").select(
        date_add("date", 6).alias("date"),
        "district_id",
        per_100k("num_cases").alias("incidence"),
        greatest(per_100k("num_cases"), lit(0.0)).alias("own_level"),
        least(greatest(per_capita("closing_doses"), lit(0.0)), lit(1.0)).alias(
            "coverage"
        ),
    )
    # A fixed summation order makes the mean, and therefore the forecast, bitwise reproducible.
    ordered_window = Window.partitionBy("date").orderBy("district_id")
    week_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weekly_levels = weekly.filter(col("date") <= panel.last()).withColumn(
        "country", avg(sqrt("own_level")).over(week_window) ** 2
    )

    district_window = time_series_window("district_id")
    level = col("own_level")
    national_level = col("country")
    growth = coalesce(
        (national_level + 1) / (lag(national_level).over(district_window) + 1), lit(1.0)
    )
    recent_levels = array(
        level, *(coalesce(lag(level, n).over(district_window), level) for n in (1, 2))
    )
    median_level = sort_array(recent_levels)[1]
    share = null_to_zero(
        try_divide(
            running_sum(level, district_window),
            running_sum(national_level, district_window),
        )
    )
    return weekly_levels.select(
        date_add("date", 7).alias("date"),
        "district_id",
        lead("incidence").over(district_window).alias("actual_incidence"),
        col("incidence").alias("baseline_incidence"),
        level,
        (level * growth).alias("own_trend"),
        median_level.alias("steady_level"),
        (median_level * growth).alias("steady_trend"),
        (share * national_level).alias("country_level"),
        (share * national_level * growth).alias("country_trend"),
        (median_level * col("coverage")).alias("covered_level"),
    ).dropna(subset="actual_incidence")


def _fit_weights(training: DataFrame) -> dict[str, float]:
    examples = training.withColumn("features", array_to_vector(array(*FEATURES)))
    model = LinearRegression(
        labelCol="actual_incidence", solver="normal", regParam=0.01
    ).fit(examples)
    weights = dict(
        zip(FEATURES, model.coefficients.toArray().tolist()), intercept=model.intercept
    )
    return {name: round(weight, WEIGHT_DECIMALS) for name, weight in weights.items()}
