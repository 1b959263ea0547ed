"""Tests for the cuckoo filter index and exact deduplication."""

import hashlib
import re
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from epimart.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    exact_duplicate_groups,
    mark_exact_duplicates,
)
from epimart.llm.tasks.cuckoo import Bucket, CuckooFilter
from tests.compare import assert_rows
from tests.faults import fail_first_attempt
from tests.llm.corpus import create_df, random_text

LONG_TEXT = random_text(1, 200_000)
ROWS = [
    (7, "a  b\n"),
    (3, "a\tb \r\x0b\x0c"),
    (None, "a b "),
    (4, "a b"),
    (5, "A b"),
    (6, "a\xa0b"),
    (9, None),
    (8, ""),
    (10, LONG_TEXT),
    (10, LONG_TEXT),
    (10, LONG_TEXT + "."),
]
EXPECTED_DEDUP_ROWS = [
    (7, 3, 3, False),
    (3, 3, 3, True),
    (None, 3, 3, False),
    *((n, n, 1, True) for n in (4, 5, 6)),
    (9, 8, 2, False),
    (8, 8, 2, True),
    (10, 10, 2, True),
    (10, 10, 2, False),
    (10, 10, 1, True),
]


def test_cuckoo_filter_membership_after_inserts_and_deletes():
    digests = np.arange(200_000)
    cuckoo_filter = CuckooFilter.of(digests[:60_000])
    assert cuckoo_filter.slots.size == 65_536
    cuckoo_filter.delete(digests[:30_000])
    assert np.count_nonzero(cuckoo_filter.slots) == 30_000
    maybe_present = cuckoo_filter.contains(digests)
    assert maybe_present[30_000:60_000].all() and maybe_present.sum() < 30_040


def test_bucket_matches_multiset_after_overflows_and_deletes():
    rng = np.random.default_rng(0)
    bucket = Bucket(pa.table({}))
    expected_counts = Counter()
    filter_sizes = set()
    for _ in range(60):
        digests = np.unique(rng.integers(-30_000, 30_000, 3000))
        deltas = np.array(
            [
                -1 if expected_counts[digest] and digest % 3 else 1
                for digest in digests.tolist()
            ]
        )
        bucket.change(digests, deltas)
        expected_counts.update(dict(zip(digests.tolist(), deltas.tolist())))
        filter_sizes.add(bucket.filter.slots.size)
    assert (
        dict(zip(bucket.digests.tolist(), bucket.copies.tolist())) == +expected_counts
    )
    assert bucket.filter.contains(bucket.digests).all()
    assert (
        np.count_nonzero(bucket.filter.slots) == len(+expected_counts)
        and len(filter_sizes) > 3
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_handles_edge_case_rows(spark, broadcast_bytes):
    docs_df = create_df(spark, ROWS).selectExpr(
        "*", "1 AS digest", "2 AS row", "3 AS Kept", "4 AS `a.b`"
    )
    with mock.patch("epimart.llm.frames.BROADCAST_BYTES", broadcast_bytes):
        marked_df = mark_exact_duplicates(docs_df)
        deduped_df = drop_exact_duplicates(docs_df)
    assert_rows(
        marked_df.select("doc_id", "keep_id", "group_size", "kept"), EXPECTED_DEDUP_ROWS
    )
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows(
        deduped_df,
        [
            (*row, 1, 2, 3, 4)
            for row, expected in zip(ROWS, EXPECTED_DEDUP_ROWS)
            if expected[-1]
        ],
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_duplicate_groups_replace_text_with_checksum(spark, broadcast_bytes):
    docs_df = create_df(spark, ROWS).selectExpr(
        "*", "1 AS digest", "2 AS content", "3 AS text_sha256"
    )
    with mock.patch("epimart.llm.frames.BROADCAST_BYTES", broadcast_bytes):
        groups_df = exact_duplicate_groups(docs_df)
    normalized_texts = (
        re.sub(rb"\s+", b" ", (text or "").encode()) for _, text in ROWS
    )
    checksums = (hashlib.sha256(text).hexdigest() for text in normalized_texts)
    assert_rows(
        groups_df,
        [
            (doc_id, checksum, *rest)
            for checksum, (doc_id, *rest) in zip(checksums, EXPECTED_DEDUP_ROWS)
        ],
    )


def test_hash_collisions_and_task_retries_do_not_merge_distinct_texts(spark):
    with mock.patch(
        "epimart.llm.exact_dedup.digest_of", lambda content: xxhash64(content) % 2
    ):
        assert_rows(
            mark_exact_duplicates(fail_first_attempt(create_df(spark, ROWS))).drop(
                "text"
            ),
            EXPECTED_DEDUP_ROWS,
        )


def test_empty_input_returns_no_rows(spark):
    assert mark_exact_duplicates(create_df(spark, [])).isEmpty()
    assert exact_duplicate_groups(create_df(spark, [])).isEmpty()


def test_reloaded_index_supports_inserts_and_deletes(spark, tmp_path):
    DigestIndex.of(create_df(spark, [(1, "a b"), (2, "a  b"), (3, "c")]), 2).save(
        f"{tmp_path}/index"
    )
    index = DigestIndex.load(spark, f"{tmp_path}/index")
    probes_df = create_df(spark, [(11, "a\nb"), (12, "c"), (13, "d")])
    assert_rows(index.lookup(probes_df), [(11, 1, 2), (12, 3, 1)])

    deletes_df = create_df(spark, [(1, None), (3, None), (3, None), (99, None)])
    index = index.insert(create_df(spark, [(4, "d")])).delete(deletes_df)
    assert_rows(index.lookup(probes_df), [(11, 2, 1), (13, 4, 1)])
    slots = b"".join(row.slots for row in index.buckets.collect())
    assert np.count_nonzero(np.frombuffer(slots, "<u2")) == 2
