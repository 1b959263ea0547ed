"""Test that each corpus pipeline stage drops exactly the expected documents."""

from unittest import mock

import corpus_pipeline
from tests.compare import assert_rows, to_sorted_rows
from tests.llm.corpus import create_df, random_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, score string, kept string"


def write_corpus(
    spark, folder, texts: dict[int, str | None], labels: list[tuple]
) -> list[tuple]:
    rows = [
        (doc_id, text, "aa" if doc_id % 9 else None, None, "mine")
        for doc_id, text in texts.items()
    ]
    create_df(spark, rows + rows[:1], DOCUMENTS_SCHEMA).write.parquet(
        f"{folder}/documents.parquet"
    )
    create_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return rows


def test_stages_drop_expected_rows_and_rerun_resumes_from_checkpoints(spark, tmp_path):
    clean_texts = {n: random_text(n, 100) for n in range(20)} | {
        20: random_text(20, 50_000)
    }
    # Synthetic documents that each stage should drop.
    dropped_by_stage = {
        "language_id": {30: None, 31: "", 32: "404"},
        "quality": {
            n: random_text(n).upper().replace(" ", "!! ") for n in range(40, 50)
        },
        "exact_dedup": {50: clean_texts[1].replace(" ", "\n"), 51: clean_texts[2]},
        "near_dedup": {60: f"{clean_texts[3]} more", 61: f"other {clean_texts[3]}"},
    }
    texts = clean_texts | {
        n: text for docs in dropped_by_stage.values() for n, text in docs.items()
    }
    labels = [(n, 1) for n in range(15)] + [(n, 0) for n in range(40, 47)]
    remaining = write_corpus(spark, tmp_path, texts, labels)
    pieces_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work")

    for stage, dropped in dropped_by_stage.items():
        remaining = [row for row in remaining if row[0] not in dropped]
        duplicates = remaining[:1] if stage in ("language_id", "quality") else []
        assert_rows(
            spark.read.parquet(f"{tmp_path}/work/{stage}"), remaining + duplicates
        )
    assert_rows(pieces_df.filter("piece = 0").select("doc_id"), zip(clean_texts))

    uncallable_stages = [(name, None) for name, _ in corpus_pipeline.STAGES]
    with mock.patch.object(corpus_pipeline, "STAGES", uncallable_stages):
        resumed_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/work")
    assert to_sorted_rows(resumed_df) == to_sorted_rows(pieces_df)


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    write_corpus(spark, tmp_path, {}, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
