"""Test near-duplicate detection against a brute-force pairwise comparison."""

import random
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from epimart.llm.components import connected_components
from epimart.llm.near_dedup import (
    TilingConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from epimart.llm.tasks import arrays
from epimart.llm.tasks.superminhash import SimilarityConfig, shingle_sets, signatures
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, random_text, random_words


def make_shingles(text: str | None, n: int) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + n]) for i in range(max(len(words) - n + 1, bool(words)))
    }


def brute_force_duplicate_groups(
    rows: list[tuple], similarity: SimilarityConfig
) -> list[tuple]:
    shingles = {
        doc_id: make_shingles(text, similarity.shingle_words) for doc_id, text in rows
    }
    groups = {doc_id: {doc_id} for doc_id in shingles}
    for (left_id, a), (right_id, b) in combinations(shingles.items(), 2):
        if a and 100 * len(a & b) >= similarity.percent * len(a | b):
            merged = groups[left_id] | groups[right_id]
            groups.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    ]


def make_near_duplicate_corpus() -> list[tuple]:
    """Build a corpus with near-threshold edits, a transitive chain, boilerplate and exact duplicates."""
    rng = random.Random(5)
    texts = [*EDGE_CASE_TEXTS, "ONE", "two words", *[random_text(3)] * 30]
    for n in range(150):
        edited = random_words(n % 3, 120)
        for i in rng.sample(range(120), rng.randint(1, 4)):
            edited[i] = f"edit{n}"
        texts.append(" ".join(edited))
    texts += [" ".join(random_words(4, 400)[i : i + 100]) for i in range(0, 200, 7)]
    texts += [
        f"{random_text(5, 100)} {random_text(10 + n, 4 + n % 25)}" for n in range(100)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def reference_superminhash(elements: np.ndarray, n_ranks: int) -> list[int]:
    """Compute SuperMinHash naively, with a full permutation per element and no early stopping."""
    signature = [2**64 - 1] * n_ranks
    for element in elements:
        order = list(range(n_ranks))
        for rank, hash_value in enumerate(
            arrays.mix64(element ^ arrays.generate_salts(n_ranks)).tolist()
        ):
            swap_idx = rank + (hash_value >> 40) * (n_ranks - rank) // 2**24
            order[rank], order[swap_idx] = order[swap_idx], order[rank]
            signature[order[rank]] = min(
                signature[order[rank]], rank * 2**40 + hash_value % 2**40
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    offsets = arrays.sizes_to_offsets([1, 0, 3, 40, 900])
    elements = arrays.generate_salts(offsets[-1])
    expected = [
        reference_superminhash(segment, 64)
        for segment in np.split(elements, offsets[1:-1])
    ]
    assert signatures(elements, offsets, 64).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    elements = arrays.generate_salts(2000 * 40).reshape(2000, 40)
    offsets = 30 * np.arange(2001)
    overlapping = elements[:, :30], elements[:, 10:]
    left, right = (signatures(sets.ravel(), offsets, 64) for sets in overlapping)
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * (0.5 * 0.5 / 64)


@pytest.mark.parametrize("n_words", [1, 3, 5])
def test_shingle_set_sizes_match_reference(n_words):
    texts = [*EDGE_CASE_TEXTS, "a b A B a b a", "É é"]
    _, offsets = shingle_sets(
        pa.array([(text or "").encode() for text in texts]), n_words
    )
    assert np.diff(offsets).tolist() == [
        len(make_shingles(text, n_words)) for text in texts
    ]


@pytest.mark.parametrize(
    "similarity, tiling",
    [
        (SimilarityConfig(5, 80), TilingConfig()),
        (SimilarityConfig(3, 85), TilingConfig(signatures=8, texts=4, shingles=300)),
        (SimilarityConfig(3, 85), TilingConfig(signatures=16, texts=16, crowd=1)),
    ],
)
def test_groups_match_brute_force_regardless_of_tiling(spark, similarity, tiling):
    rows = make_near_duplicate_corpus()
    groups_df = near_duplicate_groups(create_df(spark, rows), similarity, tiling)
    assert_rows(groups_df, brute_force_duplicate_groups(rows, similarity))


def test_keeps_one_row_per_group_with_edge_case_rows(spark):
    base = random_words(1, 24)
    long_text = random_text(2, 200_000)
    at_threshold = " ".join(base[:20])
    below_threshold = " ".join(base[5:])
    expected = [
        (1, None),
        (1, None),
        (2, ""),
        (3, " ".join(base)),
        (3, below_threshold),
        (6, long_text),
        (None, "x"),
    ]
    duplicates = [
        (4, at_threshold),
        (None, at_threshold),
        (6, long_text),
        (7, f"{long_text} more"),
    ]
    docs_df = create_df(spark, expected + duplicates).selectExpr(
        "*", "1 AS doc", "2 AS row", "3 AS count"
    )
    assert_rows(drop_near_duplicates(docs_df), [(*row, 1, 2, 3) for row in expected])


def test_dedup_matches_brute_force_with_broadcast_disabled(spark):
    rows = make_near_duplicate_corpus()
    with mock.patch("epimart.llm.frames.BROADCAST_BYTES", -1):
        deduped_df = drop_near_duplicates(create_df(spark, rows))
    groups = brute_force_duplicate_groups(rows, SimilarityConfig())
    assert_rows(
        deduped_df, [row for row, (*_, is_kept) in zip(rows, groups) if is_kept]
    )


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_df(spark, [])).isEmpty()


def test_rejects_similarity_threshold_too_low_to_detect():
    with pytest.raises(ValueError, match="cannot find"):
        SimilarityConfig(percent=2)


def test_finds_connected_components_across_many_small_tasks(spark):
    path = random.Random(2).sample(range(120), 120)
    edges = [*zip(path, path[1:]), *((999, n) for n in range(500, 560)), (700, 700)]
    components_df = connected_components(
        create_df(spark, edges * 2, "node long, root long"), task_links=40
    )
    expected = [(n, 0) for n in range(1, 120)] + [
        (n, 500) for n in [*range(501, 560), 999]
    ]
    assert_rows(components_df, expected)
