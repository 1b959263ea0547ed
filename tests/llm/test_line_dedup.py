"""Tests for line deduplication against hand-computed results and a pure Python reference."""

import random
from collections import defaultdict
from unittest import mock

import pytest

from epimart.llm.line_dedup import drop_repeated_lines, build_keep_bitmaps
from tests.compare import assert_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, create_df, get_physical_plan

LINE = "é" * 30 + "Ten letter"


def reference_line_dedup(
    rows: list[tuple], min_chars: int, min_documents: int
) -> list[tuple]:
    def normalize(line: str) -> str:
        return line.encode().strip().lower().decode()

    doc_ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    keep_id_by_line = {
        line: max(doc_ids - {None})
        for line, doc_ids in doc_ids_by_line.items()
        if len(line) >= min_chars and len(doc_ids) >= min_documents
    }
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if keep_id_by_line.get(normalize(line), doc_id) == doc_id
        ]
        results.append(
            (doc_id, "\n".join(kept_lines), len(lines), len(lines) - len(kept_lines))
        )
    return results


def test_drops_long_lines_shared_by_five_documents_except_from_max_doc_id(spark):
    short_line = LINE[1:]
    rare_line = f"{LINE}!"
    case_variant = LINE.replace("é", "É")
    rows = [
        (
            n,
            f" {LINE[:30]}{LINE[30:].upper()}\r\n{short_line}\n{rare_line}\n{rare_line}",
        )
        for n in range(4)
    ]
    rows += [(4, f"{LINE}\n{short_line}\n{LINE}"), (5, case_variant)]
    expected = [(n, f"{short_line}\n{rare_line}\n{rare_line}", 4, 1) for n in range(4)]
    expected += [(*rows[4], 3, 0), (*rows[5], 1, 0)]
    assert_rows(drop_repeated_lines(create_df(spark, rows)), expected)


def test_keep_bitmaps_are_sparse_and_use_no_python_udfs(spark):
    lines = [LINE if n in (0, 191) else "" for n in range(300)]
    bitmaps_df = build_keep_bitmaps(
        create_df(spark, [(1, "\n".join(lines)), (2, LINE)]), min_documents=2
    )
    plan = get_physical_plan(bitmaps_df)
    assert (
        "rangepartitioning(high" in plan
        and "Python" not in plan
        and "Arrow" not in plan
    )
    (row,) = bitmaps_df.collect()
    assert (row.doc.doc_id, row.keep) == (1, {0: -2, 2: 2**63 - 1})


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
def test_matches_python_reference_on_edge_cases_and_skewed_lines(
    spark, broadcast_bytes
):
    rng = random.Random(1)
    line_pool = ["hot"] * 150 + [f"Line {n}" for n in range(300)] + ["", " ", "ab"]
    rows = [
        (rng.randrange(500), "\n".join(rng.choices(line_pool, k=3))) for _ in range(600)
    ]
    rows += [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "hot\nline 1"),
        *rows[:9],
        (7, "HOT\nmine\n" * 20_000),
    ]
    docs_df = create_df(spark, rows).selectExpr(
        "*", "1 AS keep", "2 AS n_lines", "3 AS lines"
    )
    with mock.patch("epimart.llm.frames.BROADCAST_BYTES", broadcast_bytes):
        result_df = drop_repeated_lines(docs_df, min_chars=3, min_documents=4)
    assert_rows(
        result_df,
        [(doc_id, 1, 3, *rest) for doc_id, *rest in reference_line_dedup(rows, 3, 4)],
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_repeated_lines(create_df(spark, [])).isEmpty()
