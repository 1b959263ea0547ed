"""Test the quality classifier against its mathematical definition and held-out labels."""

import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from epimart.llm import queries
from epimart.llm.quality import fit_quality_model, filter_by_quality, score_quality
from epimart.llm.tasks.ftrl import Ftrl, WordNgramHasher
from tests import plain
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, random_text, random_words

LABELS_SCHEMA = "doc_id long, quality int"


def make_corrupted_text(seed: int) -> str:
    """Generate low-quality text made of uppercased or repeated words."""
    corrupt = (
        (lambda word: f"{word.upper()}!!")
        if seed % 4
        else (lambda word: f"{word} " * 9)
    )
    return " ".join(map(corrupt, random_words(seed, 30)))


def make_labelled_examples(n: int) -> tuple[list[tuple], list[tuple]]:
    docs = [
        (k, random_text(k, 30) if k % 2 else make_corrupted_text(k)) for k in range(n)
    ]
    return docs, [(k, k % 2) for k in range(n)]


def test_ftrl_weights_minimise_cumulative_regularised_loss():
    ftrl = Ftrl(alpha=0.5, l1=0.2, l2=0.3)
    state = np.zeros((2, 1))
    history = []
    candidates = np.linspace(-2, 2, 40_001)
    for value, label in [(1.0, 1), (0.5, 0), (2.0, 1), (1.0, 1), (3.0, 0)]:
        (weight,) = ftrl.weights(state)
        history.append((weight, (1 / (1 + math.exp(-weight * value)) - label) * value))
        state = ftrl.step(state, np.array([value]), label)
        loss = (
            ftrl.l1 * abs(candidates)
            + (ftrl.l2 + ftrl.beta / ftrl.alpha) / 2 * candidates**2
        )
        sigmas = (
            np.diff(np.sqrt(np.cumsum([0, *(g**2 for _, g in history)]))) / ftrl.alpha
        )
        for (past_weight, gradient), sigma in zip(history, sigmas):
            loss += gradient * candidates + sigma / 2 * (candidates - past_weight) ** 2
        assert ftrl.weights(state)[0] == pytest.approx(
            candidates[loss.argmin()], abs=1e-4
        )


def test_feature_vectors_have_unit_norm_and_are_batch_independent():
    texts = [(text or "").encode() for text in EDGE_CASE_TEXTS] + [b"a a", b"a a"]
    rows, features, values = WordNgramHasher(3).vectors(pa.array(texts))
    for row, text in enumerate(texts):
        _, row_features, row_values = WordNgramHasher(3).vectors(pa.array([text]))
        assert features[rows == row].tolist() == row_features.tolist()
        assert values[rows == row] @ row_values == pytest.approx(
            bool(text.split()) * 1.0
        )


def test_sharded_training_is_deterministic_and_generalises(spark):
    docs, labels = make_labelled_examples(4500)
    models = [
        fit_quality_model(
            create_df(spark, rows), create_df(spark, labels, LABELS_SCHEMA), epochs=1
        )
        for rows in (docs, docs[::-1] + docs[:50])
    ]
    assert np.array_equal(models[0].weights, models[1].weights)
    unseen = [
        (0, make_corrupted_text(-4)),
        (0, make_corrupted_text(-5)),
        (1, random_text(0, 30, "qrstuvwxyz")),
    ]
    scored = score_quality(create_df(spark, unseen), models[0]).collect()
    assert all(row.predicted == row.doc_id for row in scored)


def test_handles_edge_case_rows(spark):
    docs, labels = make_labelled_examples(40)
    labels += [(None, 0), (1, None), (1, 1), (999, 0), (41, 0), (41, 1)]
    docs += [(None, random_text(7)), (41, None)]
    model = fit_quality_model(
        create_df(spark, docs), create_df(spark, labels, LABELS_SCHEMA)
    )
    rows = [
        (1, None),
        (2, ""),
        (None, random_text(1, 50) + f" {make_corrupted_text(1)}" * 5000),
        *[(4, random_text(77))] * 2,
    ]
    name_collision_df = create_df(spark, rows).selectExpr("*", "'mine' AS score")
    scores = {
        row.doc_id: row.score
        for row in score_quality(name_collision_df, model).collect()
    }
    assert (
        scores[1] == scores[2] == pytest.approx(1 / (1 + math.exp(-model.weights[-1])))
    )
    assert scores[None] < 0.3 < scores[4]
    filtered_df = filter_by_quality(name_collision_df, model, threshold=scores[4])
    assert_rows(filtered_df, [(*row, "mine") for row in rows[3:]])


def test_model_trained_without_labels_returns_neutral_score(spark):
    model = fit_quality_model(create_df(spark, []), create_df(spark, [], LABELS_SCHEMA))
    assert_rows(
        score_quality(create_df(spark, [(1, "word")]), model), [(1, "word", 0.5, 1)]
    )
    assert score_quality(create_df(spark, []), model).isEmpty()


def test_predicts_held_out_labels(spark, medium_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in plain.table(medium_dir, "labels")
    }
    rows = queries.quality_scores(spark, medium_dir).collect()
    assert len(rows) == len(plain.table(medium_dir, "documents"))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert (
        confusion[0, 0] > 9 * confusion[0, 1] and confusion[1, 1] > 49 * confusion[1, 0]
    )
