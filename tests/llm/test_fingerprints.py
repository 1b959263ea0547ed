"""Tests that differences decoded from fingerprints match the paragraph set differences."""

import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, isnotnull, size, when

from epimart.llm.fingerprints import (
    compare_versions,
    fingerprint,
    fingerprint_difference,
    fingerprint_similarity,
)
from epimart.llm.tasks.iblt import reconcile
from tests.compare import assert_rows
from tests.llm.corpus import create_df

VERSIONS_SCHEMA = "n long, old string, new string"


def make_numbered_paragraphs(start: int, stop: int) -> str:
    return "\n".join(f"Paragraph {n}" for n in range(start, stop))


def test_reconcile_recovers_all_differences_by_retrying_with_more_cells():
    rng, digests = random.Random(1), range(-150, 150)
    sides = [
        [rng.sample(digests, rng.randrange(n + 1)) for n in range(300)] for _ in "ab"
    ]
    results = reconcile(
        *(pa.array(side, pa.list_(pa.int64())) for side in sides), 3
    ).to_pylist()
    for row, old, new in zip(results, *sides):
        assert (row["removed"], row["added"]) == (
            sorted({*old} - {*new}),
            sorted({*new} - {*old}),
        )
    assert len({row["n_cells"] for row in results}) > 5


def test_handles_edge_case_rows(spark):
    cases = {
        (None, ""): (0, 0, 1.0),
        (" \n\n", "a"): (0, 1, 0.0),
        ("a\nb\na", " b\r\n\na"): (0, 0, 1.0),
        ("a\nb\nc", "a\nB\nc"): (1, 1, 0.5),
        (make_numbered_paragraphs(0, 300), make_numbered_paragraphs(100, 400)): (
            100,
            100,
            0.5,
        ),
        (make_numbered_paragraphs(0, 100_000), make_numbered_paragraphs(1, 100_000)): (
            1,
            0,
            0.99999,
        ),
    }
    versions_df = create_df(
        spark, [(n, *pair) for n, pair in enumerate(cases)] * 2, VERSIONS_SCHEMA
    )
    compared_df = compare_versions(
        versions_df.selectExpr("*", "1 AS change", "2 AS row"), "old", "new"
    )
    assert compared_df.columns == ["n", "old", "new", "row", "change"]
    result_df = compared_df.select("n", "change.*").selectExpr(
        "n",
        "size(removed)",
        "size(added)",
        "likeness",
        "old_fingerprint = new_fingerprint",
    )
    assert_rows(
        result_df,
        [(n, *expected, expected[2] == 1) for n, expected in enumerate(cases.values())]
        * 2,
    )
    assert compare_versions(
        create_df(spark, [], VERSIONS_SCHEMA), "old", "new"
    ).isEmpty()


def test_sentence_mode_scores_edits_within_paragraphs(spark):
    cases = {
        ("One. Two! Three? Four", "One. Two! Three? Five"): (1, 1, 3 / 7),
        ("一。二。\nSame", "一。三。\nSame"): (1, 1, 2 / 6),
        ("One. Two.", "Two. One."): (1, 1, 2 / 4),
        ("Version 1.5", "Version 1.6"): (1, 1, 0.0),
        (None, " "): (0, 0, 1.0),
    }
    versions_df = create_df(
        spark, [(n, *pair) for n, pair in enumerate(cases)], VERSIONS_SCHEMA
    )
    compared_df = compare_versions(versions_df, "old", "new", sentences=True).select(
        "n", "old", "change.*"
    )
    fingerprint_matches = col("old_fingerprint") == fingerprint(
        col("old"), sentences=True
    )
    result_df = compared_df.select(
        "n", size("removed"), size("added"), "likeness", fingerprint_matches
    )
    assert_rows(
        result_df, [(n, *expected, True) for n, expected in enumerate(cases.values())]
    )


def test_fingerprint_difference_returns_changed_paragraphs_or_null(spark):
    rows = [
        (1, make_numbered_paragraphs(0, 5000), make_numbered_paragraphs(1, 5001)),
        (2, make_numbered_paragraphs(0, 99), ""),
        (3, "a", None),
    ]
    fingerprints = [
        when(isnotnull(col_name), fingerprint(col(col_name)))
        for col_name in ("old", "new")
    ]
    result_df = create_df(spark, rows, VERSIONS_SCHEMA).select(
        "n", fingerprint_difference(*fingerprints)
    )
    removed_hash, added_hash = spark.sql(
        "SELECT xxhash64('Paragraph 0'), xxhash64('Paragraph 5000')"
    ).first()
    assert dict(result_df.collect()) == {
        1: ([removed_hash], [added_hash], 24),
        2: None,
        3: None,
    }


@pytest.mark.parametrize("n_cells, error", [(24, 0.25), (1536, 0.04)])
def test_fingerprint_similarity_is_available_when_peeling_fails(spark, n_cells, error):
    def make_shifted_pair(length: int, offset: int) -> tuple[str, str]:
        scale = n_cells // 24
        return make_numbered_paragraphs(0, scale * length), make_numbered_paragraphs(
            scale * offset, scale * (length + offset)
        )

    cases = {
        ("", ""): (1.0, True),
        ("a\nb\nc", "a\nB\nc"): (0.5, True),
        (make_numbered_paragraphs(0, 99), ""): (0.0, True),
        make_shifted_pair(950, offset=50): (pytest.approx(0.9, abs=error), False),
        make_shifted_pair(300, offset=100): (pytest.approx(0.5, abs=error), False),
        make_shifted_pair(300, offset=300): (pytest.approx(0.0, abs=error), False),
        ("a", None): None,
    }
    versions_df = create_df(
        spark, [(n, *pair) for n, pair in enumerate(cases)], VERSIONS_SCHEMA
    )
    fingerprints = [
        when(isnotnull(col_name), fingerprint(col(col_name), n_cells))
        for col_name in ("old", "new")
    ]
    result_df = versions_df.select("n", fingerprint_similarity(*fingerprints, n_cells))
    assert dict(result_df.collect()) == dict(enumerate(cases.values()))


def test_cell_count_must_be_multiple_of_three(spark):
    with pytest.raises(ValueError, match="multiple of 3"):
        fingerprint(col("text"), 25)
