"""Test that sequence packing is lossless and uses a near-minimal number of sequences."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from epimart.llm import queries
from epimart.llm.length_patterns import (
    fit_repeat_counts,
    enumerate_full_patterns,
    build_packing_plan,
)
from epimart.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from tests import plain
from tests.compare import assert_rows, to_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, random_text, get_tokenizer_path

PIECES_SCHEMA = "doc_id long, piece int, length long"


def expected_pieces(
    rows: list[tuple], tokenizer_name: str, capacity: int
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    pieces = []
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
    return pieces


def count_gapless_sequences(pieces: list, capacity: int) -> int:
    lengths = defaultdict(int)
    for row in sorted(pieces, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert max(lengths.values()) <= capacity and sorted(lengths) == list(
        range(len(lengths))
    )
    return len(lengths)


def test_repeat_counts_satisfy_nnls_optimality_conditions():
    histogram = np.random.default_rng(1).integers(0, 1000, 65) * (np.arange(65) > 12)
    patterns = enumerate_full_patterns(histogram)
    repeats = fit_repeat_counts(patterns, histogram)
    matrix = np.array(
        [np.bincount(pattern, minlength=65)[1:] for pattern in patterns]
    ).T
    gradient = matrix.T @ (histogram[1:] - matrix @ repeats)
    assert (patterns.sum(axis=1) == 64).all() and repeats.min() >= 0
    assert gradient.max() < 0.5 and abs(gradient[repeats > 0]).max() < 1e-6


def test_packing_plan_outperforms_best_fit_decreasing():
    """Best-fit decreasing pairs the length-4 pieces, using seven sequences where six suffice."""
    assert build_packing_plan(np.bincount([4, 3, 3] * 600, minlength=11)) == [
        ({4: 1, 3: 2}, 600)
    ]


@pytest.mark.parametrize("typical, scale", [(5, 1), (40, 1), (40, 10**9), (100, 10**9)])
def test_packing_plan_matches_length_histogram(typical, scale):
    lengths = np.random.default_rng(2).exponential(typical, 5000).astype(int) % 128 + 1
    plan = build_packing_plan(scale * np.bincount(lengths, minlength=129))
    planned_counts = Counter()
    for pattern, repeats in plan:
        assert sum(pattern.elements()) <= 128
        planned_counts.update({length: n * repeats for length, n in pattern.items()})
    assert planned_counts == {
        length: scale * n for length, n in Counter(lengths.tolist()).items()
    }
    assert sum(repeats for _, repeats in plan) <= 1.01 * scale * lengths.sum() / 128


@pytest.mark.parametrize("name", [queries.PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_edge_case_rows_round_trip_through_packing(spark, name):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, " the" * 15),
        (20, random_text(1, 5000)),
        *[(21, "twice")] * 2,
    ]
    docs_df = create_df(spark, rows).selectExpr("*", "1 AS piece", "2 AS length")
    packed_df = pack_pieces(
        tokenize_and_split(docs_df, get_tokenizer_path(name), 16, 2), 16
    )
    pieces = packed_df.collect()
    assert_rows([row[:5] for row in pieces], expected_pieces(rows, name, 16))
    count_gapless_sequences(pieces, 16)
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in pieces:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset :].startswith(row.ids)
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_packing_breaks_ties_independently_of_row_order(spark):
    rows = [(n, 0, [4999, 5000, 2500, 2499, 1, 1700][n % 6]) for n in range(300)]
    forward_df, reversed_df = (
        pack_pieces(
            create_df(spark, input_rows, PIECES_SCHEMA).selectExpr(
                "*", "0 AS size", "0 AS offset"
            ),
            5000,
        )
        for input_rows in (rows, rows[::-1])
    )
    assert to_sorted_rows(forward_df) == to_sorted_rows(reversed_df)
    assert count_gapless_sequences(forward_df.collect(), 5000) == 175


def test_accepts_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert queries.packing_manifest(create_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="2 pieces have no length from 1 to 8"):
        pack_pieces(create_df(spark, [(1, 0, 9), (2, 0, None)], PIECES_SCHEMA), 8)


def test_generated_documents_pack_near_lower_bound(spark, small_dir):
    rows = [(row["doc_id"], row["text"]) for row in plain.table(small_dir, "documents")]
    pieces = queries.packed_pieces(spark, small_dir).collect()
    expected = expected_pieces(rows, queries.PACKING_TOKENIZER, 1024)
    assert_rows(
        [row[:5] for row in pieces],
        [(*row[:4], zlib.crc32(row[4])) for row in expected],
    )
    lower_bound = math.ceil(sum(row.length for row in pieces) / 1024)
    assert count_gapless_sequences(pieces, 1024) <= 1.03 * lower_bound
