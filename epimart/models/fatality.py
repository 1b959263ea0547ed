"""Fatality risk model for case records by age group, sex and report month."""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    col,
    concat_ws,
    count,
    count_if,
    dayofmonth,
    exp,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    trunc,
)

from epimart.functions.frames import explode_alternatives
from epimart.functions.measures import total
from epimart.models.trained import WEIGHT_DECIMALS, WEIGHTS_SCHEMA, TrainedModel
from epimart.operators.records import filter_valid, with_case_keys
from epimart.runtime import create_local_df, materialize_with_metrics

# Inverse prior variance: adjustments are expected to be about 0.15 on the logit scale.
_PRIOR_PRECISION = 45
_MAX_VOCAB_SIZE = 2**31 - 1
_MAX_LOGIT = 30.0


def train_fatality_model(records: DataFrame) -> TrainedModel:
    """Train a logistic model and evaluate it on a holdout of every fifth day of the month.

    The baseline is each age group's smoothed share of fatal records. Adjustments for sex, year,
    quarter and month are regularized toward zero, so rare or unseen values fall back to the
    baseline. The model is fitted on record counts pre-aggregated by feature combination.
    The reported errors are the log losses of the model and of the age-only baseline.
    """
    eligible_records = records.filter(
        (col("anzahlfall") > 0) & isnotnull("anzahltodesfall")
    )
    is_fatal = col("anzahltodesfall") > 0
    counts = (
        filter_valid(with_case_keys(eligible_records))
        .dropna(subset="date")
        .groupBy(
            (dayofmonth("date") % 5 == 0).alias("held_out"),
            trunc("date", "month").alias("month"),
            col("altersgruppe").alias("age_group"),
            col("geschlecht").alias("sex"),
        )
        .agg(count("*").alias("n_rows"), count_if(is_fatal).alias("n_fatal"))
    )
    is_test = col("held_out")
    metric_exprs = {name: total(name, where=~is_test) for name in ("n_rows", "n_fatal")}
    counts, metrics = materialize_with_metrics(counts, **metric_exprs)

    weights = _fit_weights(counts.filter(~is_test), **metrics)
    scored = with_predicted_risk(counts.filter(is_test).drop("held_out"), weights)
    predictions, errors = materialize_with_metrics(
        scored,
        model_log_loss=_log_loss("risk"),
        baseline_log_loss=_log_loss("age_risk"),
    )
    return TrainedModel(weights, predictions.drop("age_risk"), errors)


def with_predicted_risk(df: DataFrame, weights: DataFrame) -> DataFrame:
    """Use stored weights to score distinct rows containing ``month``, ``age_group`` and ``sex``."""
    terms = df.withColumn(
        "term", explode(array_append(_adjustment_terms(), _age_term()))
    )
    weight = col("weight").cast(f"decimal(12,{WEIGHT_DECIMALS})")
    return (
        terms.join(weights, "term", "left")
        .groupBy(df.columns)
        .agg(
            _sigmoid(total(weight)).alias("risk"),
            _sigmoid(total(weight, where=col("term") == _age_term())).alias("age_risk"),
        )
    )


def _fit_weights(training: DataFrame, n_rows: int, n_fatal: int) -> DataFrame:
    fatal_count = F.sum("n_fatal")
    row_count = F.sum("n_rows")
    log_odds = F.round(
        log((fatal_count + 1) / (row_count - fatal_count + 1)), WEIGHT_DECIMALS
    )
    age_weights = training.groupBy(_age_term().alias("term")).agg(
        log_odds.alias("weight")
    )
    if not n_fatal:
        return age_weights

    outcomes = explode_alternatives(
        {"label": lit(1), "n": col("n_fatal")},
        {"label": lit(0), "n": col("n_rows") - col("n_fatal")},
    )
    counts = training.withColumn("term", _age_term()).join(age_weights, "term")
    examples = counts.select(outcomes, "weight", _adjustment_terms().alias("terms"))
    # The solver ignores constant features. These two all-zero rows give such features nonzero
    # variance without contributing to the gradient.
    dummy_rows = training.sparkSession.range(2, numPartitions=1).selectExpr(
        "int(id) AS label", "1L AS n", "0D AS weight", "array() AS terms"
    )
    encoder = CountVectorizer(
        inputCol="terms", outputCol="marks", vocabSize=_MAX_VOCAB_SIZE
    )
    encoder = encoder.fit(training.select(_adjustment_terms().alias("terms")))
    examples = VectorAssembler(
        inputCols=["marks", "weight"], outputCol="features"
    ).transform(
        encoder.transform(examples.filter(col("n") > 0).unionByName(dummy_rows))
    )

    def build_bounds(limit: float) -> DenseMatrix:
        """Build bounds that fix the last coefficient at 1, making the age log odds an offset."""
        return DenseMatrix(1, len(terms) + 1, [limit] * len(terms) + [1.0])

    terms = encoder.vocabulary
    regression = LogisticRegression(
        weightCol="n",
        fitIntercept=False,
        standardization=False,
        regParam=_PRIOR_PRECISION / n_rows,
        lowerBoundsOnCoefficients=build_bounds(-math.inf),
        upperBoundsOnCoefficients=build_bounds(math.inf),
    )
    model = regression.fit(examples)
    adjustments = zip(terms, model.coefficients.toArray().round(WEIGHT_DECIMALS))
    return age_weights.union(
        create_local_df(training.sparkSession, adjustments, WEIGHTS_SCHEMA)
    )


def _format_term(name: str, value: Column | str) -> Column:
    """Return ``name=value``, or just ``name`` for null, so that null is its own category."""
    return concat_ws("=", lit(name), value)


def _age_term() -> Column:
    return _format_term("age_group", "age_group")


def _adjustment_terms() -> Column:
    units = ("year", "quarter", "month")
    period_terms = (
        _format_term(unit, trunc("month", unit).cast("string")) for unit in units
    )
    return array(_format_term("sex", "sex"), *period_terms)


def _sigmoid(logit: Column) -> Column:
    """Apply the sigmoid, clipping the logit to keep the result strictly between 0 and 1."""
    clipped = least(greatest(logit.cast("double"), lit(-_MAX_LOGIT)), lit(_MAX_LOGIT))
    return 1 / (1 + exp(-clipped))


def _log_loss(risk_col: str) -> Column:
    log_likelihood = (
        f"n_fatal * ln({risk_col}) + (n_rows - n_fatal) * ln(1 - {risk_col})"
    )
    return expr(f"-sum({log_likelihood}) / sum(n_rows)")
