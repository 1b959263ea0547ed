"""Tests for language identification against its mathematical definition and held-out documents."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from epimart.llm import queries
from epimart.llm.language_id import (
    fit_language_model,
    identify_language,
    filter_by_language,
)
from epimart.llm.tasks.string_kernel import CharNgramHasher, unpack_unit_columns
from tests import plain
from tests.compare import assert_rows
from tests.llm.corpus import create_df, get_physical_plan, random_text

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Synthetic languages with partially overlapping alphabets.
ALPHABETS = {"aa": "abcdef", "bb": "efghij", "cc": "ijαβγд"}
TRAINING_ROWS = [
    (n, random_text(n, 30, alphabet), lang)
    for lang, alphabet in ALPHABETS.items()
    for n in range(6)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "aa"), (1, "123", "digits"), (2, "unlabelled", None)]
    return fit_language_model(
        create_df(spark, TRAINING_ROWS * 2 + invalid_rows, LABELLED_SCHEMA)
    )


def compute_unit_vectors(texts: list[str], hasher: CharNgramHasher) -> np.ndarray:
    return unpack_unit_columns(
        hasher.packed(pa.array(map(str.encode, texts))).to_pylist()
    )


def test_kernel_counts_shared_ngrams_of_all_lengths():
    left_ngrams, right_ngrams = (
        {
            text[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) - n + 1)
        }
        for text in (" banana bär ", " bandana ")
    )
    vectors = compute_unit_vectors(["Banana,BÄR", "bandana"], CharNgramHasher(3, 20))
    expected = len(left_ngrams & right_ngrams) / math.sqrt(
        len(left_ngrams) * len(right_ngrams)
    )
    assert vectors[:, 0] @ vectors[:, 1] == pytest.approx(expected)


def test_fit_matches_exact_kernel_ridge_regression_when_all_texts_are_landmarks(model):
    vectors = compute_unit_vectors(
        [text for _, text, _ in TRAINING_ROWS], model.spectrum
    ).astype(float)
    targets = np.array(
        [[lang == name for name in ALPHABETS] for *_, lang in TRAINING_ROWS]
    )
    dual_coefs = np.linalg.solve(
        vectors.T @ vectors + 0.01 * np.eye(len(TRAINING_ROWS)), targets
    )
    assert model.languages == list(ALPHABETS)
    np.testing.assert_allclose(model.weights, vectors @ dual_coefs, atol=1e-5)


def test_handles_edge_case_rows(spark, model):
    padded_text = "1 " * 500_000 + random_text(99, 20, ALPHABETS["cc"])
    rows = [
        (1, None, "aa"),
        (2, "", None),
        (3, "12 + 3 🙂", "aa"),
        (None, padded_text, "aa"),
    ]
    rows += [(5, random_text(98, 9, ALPHABETS["bb"]).upper(), "aa")] * 2
    docs_df = create_df(spark, rows, LABELLED_SCHEMA).selectExpr("*", "'mine' AS score")
    result_df = identify_language(docs_df, model)
    assert result_df.columns == [*docs_df.columns, "lang_pred"]
    assert_rows(
        result_df.selectExpr("doc_id", "lang_pred", "round(score)"),
        [(n, "und", 0.0) for n in (1, 2, 3)]
        + [(None, "cc", 1.0)]
        + [(5, "bb", 1.0)] * 2,
    )
    assert_rows(
        filter_by_language(docs_df, model), [(*row, "mine") for row in rows[3:]]
    )


def test_filter_drops_text_without_dominant_language(spark, model):
    mixed_text = " ".join(
        random_text(50, 40, alphabet) for alphabet in ALPHABETS.values()
    )
    assert filter_by_language(create_df(spark, [(1, mixed_text)]), model).isEmpty()


def test_filter_keeps_bilingual_and_very_short_texts(spark, model):
    texts = [random_text(50, 40, alphabet) for alphabet in ALPHABETS.values()]
    rows = [(1, " ".join(texts[1:])), (2, " ".join(text[:20] for text in texts))]
    docs_df = create_df(spark, rows)
    assert identify_language(docs_df, model).filter("score >= 0.7").isEmpty()
    filtered_df = filter_by_language(docs_df, model, min_score=0.7)
    assert get_physical_plan(filtered_df).count("<lambda>") == 1
    assert_rows(filtered_df, rows)


def test_identifies_text_with_more_ngrams_than_hash_buckets(spark):
    alphabets = {"aa": "abcdefghijklmnopqrstuvwx", "bb": "αβγδεζηθικλμνξοπρστυφχψω"}
    rows = [
        (n, random_text(n, 200, alphabet), lang)
        for lang, alphabet in alphabets.items()
        for n in range(6)
    ]
    model = fit_language_model(create_df(spark, rows, LABELLED_SCHEMA))
    long_docs = [
        (0, random_text(9, 200_000, alphabet), lang)
        for lang, alphabet in alphabets.items()
    ]
    assert all(
        model.spectrum.presence([text.encode()]).mean() > 0.99
        for _, text, _ in long_docs
    )
    result_df = identify_language(create_df(spark, long_docs, LABELLED_SCHEMA), model)
    assert_rows(
        result_df.selectExpr("lang_pred = lang", "score > 0.7"), [(True, True)] * 2
    )


def test_windows_do_not_split_multibyte_characters():
    texts = pa.array(
        [f"{'1' * n}語{'1' * (13 - n)}".encode() for n in range(14)] + [b""]
    )
    hasher = CharNgramHasher(hash_bits=8, window_bytes=8)
    assert (hasher.products(texts, np.ones((256, 1)))[1] > 0).tolist() == [
        True
    ] * 14 + [False]
    assert hasher.products(texts[:0], np.ones((256, 1)))[0].shape == (0, 1)


def test_predicts_undetermined_without_training_data(spark):
    empty_df = create_df(spark, [], LABELLED_SCHEMA)
    empty_model = fit_language_model(empty_df)
    docs_df = create_df(spark, [(1, "word"), (2, None)])
    assert_rows(
        identify_language(docs_df, empty_model).select("lang_pred", "score"),
        [("und", 0.0)] * 2,
    )
    assert_rows(filter_by_language(docs_df, empty_model), [(1, "word")])
    assert identify_language(empty_df, empty_model).isEmpty()


def test_avoids_shuffle_when_input_has_enough_partitions(spark, tmp_path):
    create_df(spark, TRAINING_ROWS, LABELLED_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for query in (queries.languages, queries.token_round_trip):
        assert "Exchange" not in get_physical_plan(query(spark, str(tmp_path)))


def test_identifies_language_of_held_out_documents(spark, medium_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in plain.table(medium_dir, "documents")
    }
    rows = queries.languages(spark, medium_dir).collect()
    assert len(rows) == len(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        > 0.98
    )
