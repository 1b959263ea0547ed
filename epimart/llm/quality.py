"""Text quality classifier: logistic regression on hashed word n-grams, trained with FTRL.

In each epoch, every shard of the training data runs online updates independently, and the optimizer
states are then averaged. Only these fixed-size states are collected to the driver. Scoring is one
sparse dot product per text and runs in the scan stage, without a shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, xxhash64

from epimart.llm.frames import as_bytes, limit_arrow_batch_size, broadcast_if_small
from epimart.llm.tasks.ftrl import (
    Ftrl,
    WordNgramHasher,
    train_partition,
    predict_probabilities,
)
from epimart.runtime import materialize

THRESHOLD = 0.3

# Limit the shard count: averaging small shards underfits, and each sends a full state to the driver.
_EXAMPLES_PER_SHARD = 2000
_MAX_SHARDS = 32


@dataclass(frozen=True)
class QualityModel:
    """A linear model with one weight per hashed n-gram, followed by the intercept."""

    grams: WordNgramHasher
    weights: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_examples: int = 24_000,
    epochs: int = 3,
    hasher: WordNgramHasher = WordNgramHasher(),
    ftrl: Ftrl = Ftrl(),
) -> QualityModel:
    """Train a model to predict the 0/1 ``label`` column from ``text``, joining on ``doc_id``.

    Up to ``max_examples`` labelled ids are sampled by hash. Null ids and labels are ignored. Rows
    with the same id form one example, using the mean label and the maximum text. With no training
    examples, the model scores every text 0.5.
    """
    limit_arrow_batch_size(docs.sparkSession)
    sampled_labels = broadcast_if_small(
        labels.select("doc_id", col(label).cast("double").alias("label"))
        .dropna()
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
    )
    n_shards = min(
        max(1, math.ceil(sampled_labels.count() / _EXAMPLES_PER_SHARD)), _MAX_SHARDS
    )
    # Partitioning and sort order depend only on the data, so training is deterministic.
    examples = materialize(
        docs.select("doc_id", as_bytes(col("text")).alias("text"))
        .join(sampled_labels, "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .repartition(n_shards, "doc_id")
        .sortWithinPartitions(xxhash64("doc_id", "text"))
    ).coalesce(n_shards)

    state = np.zeros((2, hasher.n_weights))
    for _ in range(epochs):
        state = _train_epoch(examples, hasher, ftrl, state)
    return QualityModel(hasher, ftrl.weights(state))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` (probability of label 1) and ``predicted`` (1 if ``score >= threshold``, else 0).

    Only ``text`` is read. Null or blank texts are scored using only the intercept. Long texts are
    not truncated, and duplicate rows get the same score. Existing ``score`` and ``predicted``
    columns are overwritten. Empty input returns no rows.
    """
    score = _predict_score(docs, model)
    return docs.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    )


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep documents that score at least ``threshold``, with columns unchanged."""
    return docs.filter(_predict_score(docs, model) >= threshold)


def _train_epoch(
    examples: DataFrame, hasher: WordNgramHasher, ftrl: Ftrl, state: np.ndarray
) -> np.ndarray:
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)
    shard_results = examples.mapInArrow(
        lambda batches: train_partition(batches, hasher, ftrl, broadcast_state.value),
        "n long, state binary",
    ).collect()
    broadcast_state.unpersist()
    if not shard_results:
        return state
    weighted_sum = sum(
        n * np.frombuffer(shard_state, "<f4").astype(float)
        for n, shard_state in sorted(shard_results)
    )
    return weighted_sum.reshape(state.shape) / sum(shard.n for shard in shard_results)


def _predict_score(docs: DataFrame, model: QualityModel) -> Column:
    limit_arrow_batch_size(docs.sparkSession)
    hasher = model.grams
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    score_udf = arrow_udf(
        lambda texts: predict_probabilities(texts, hasher, broadcast_weights.value),
        "double",
    )
    return score_udf(as_bytes(col("text")))
