"""Tests for byte-pair encoding: parity with tiktoken and encode/decode round trips."""

import hashlib
import sys

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from epimart.llm import queries
from epimart.llm.bpe import BpeTokenizer, read_ranks
from epimart.llm.tasks.prefix_bpe import (
    PATTERN,
    PrefixTable,
    Vocabulary,
    decode,
    encoder,
    reencode,
)
from tests import plain
from tests.compare import assert_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    get_physical_plan,
    random_text,
    get_tokenizer_path,
)

RANKS = read_ranks(get_tokenizer_path(queries.MULTILINGUAL_RANKS))
TOKENS = pa.array(sorted(RANKS, key=RANKS.get))
TIKTOKEN = tiktoken.Encoding(
    "test", pat_str=PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
WORD_ENCODER = encoder(RANKS)
TEXT_STRATEGY = st.text(" \n\tstle'.1é語\xa0 \x85🙂", max_size=25)


def packed(text: str | None) -> bytes:
    return np.array(TIKTOKEN.encode_ordinary(text or ""), "<u4").tobytes()


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TEXT_STRATEGY | st.text(max_size=20), max_size=4))
def test_token_ids_match_tiktoken(texts):
    actual = WORD_ENCODER.encode(pa.array(map(str.encode, texts), pa.binary()))
    assert actual.to_pylist() == list(map(packed, texts))


def test_character_classes_match_tiktoken():
    code_points = [*range(0x3100), *range(0xE000, 0x34000, 13), sys.maxunicode]
    texts = [f"{chr(code_point)}'s \n{chr(code_point)}" for code_point in code_points]
    actual = WORD_ENCODER.encode(pa.array(map(str.encode, texts))).to_pylist()
    assert [
        ascii(text)
        for text, token_ids in zip(texts, actual)
        if token_ids != packed(text)
    ] == []


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", max_size=30),
)
def test_prefix_encodings_match_tiktoken_for_any_rank_order(tokens, text):
    tokens = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in tokens
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    reference = tiktoken.Encoding(
        "test", pat_str=".+", mergeable_ranks=ranks, special_tokens={}
    )
    table = PrefixTable(Vocabulary(ranks))
    for character in f"-{text}":
        table.append(character.encode())
    for length in range(len(text), -1, -1):
        table.truncate(length + 1)
        assert table.ids() == reference.encode_ordinary(f"-{text[:length]}")


@settings(deadline=None, database=None, max_examples=300)
@given(TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY, TEXT_STRATEGY)
def test_incremental_reencode_matches_full_encode(prefix, old, new, suffix):
    edited = pa.array([(prefix + new + suffix).encode()])
    actual = reencode(
        pa.array([packed(prefix + old + suffix)]), edited, WORD_ENCODER, TOKENS
    )
    assert actual.to_pylist() == [packed(prefix + new + suffix)]


def test_reencodes_only_edited_word():
    class SpyEncoder:
        def encode(self, texts):
            encoder_inputs.extend(texts.to_pylist())
            return WORD_ENCODER.encode(texts)

    encoder_inputs = []
    texts = [
        f"{random_text(1)} {word} {random_text(2)}" for word in ("before", "become")
    ]
    reencode(
        pa.array([packed(texts[0])]),
        pa.array([texts[1].encode()]),
        SpyEncoder(),
        TOKENS,
    )
    assert (
        encoder_inputs[0].startswith(b" become") and len(encoder_inputs[0].split()) <= 2
    )


def test_encode_append_and_decode_handle_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, "one", random_text(1, 30_000), "ab" * 20_000]
    tokenizer = BpeTokenizer(spark, RANKS)
    text_col = col("text")
    token_ids = tokenizer.encode(text_col)
    result_df = create_df(spark, enumerate(texts)).select(
        token_ids,
        tokenizer.decode(token_ids),
        tokenizer.append(token_ids, lit("s of")),
        tokenizer.reencode(lit(None), text_col),
    )
    texts = [text or "" for text in texts]
    expected = [
        (packed(text), text.encode(), packed(f"{text}s of"), packed(text))
        for text in texts
    ]
    assert_rows(result_df, expected)
    empty_df = spark.range(0).selectExpr("string(id) AS text").select(token_ids)
    assert empty_df.isEmpty() and "Exchange" not in get_physical_plan(empty_df)


def test_invalid_utf8_bytes_round_trip():
    raw = pa.array([b"caf\xe9 \xff\xfe ok\xc2", b"\xa0"])
    assert decode(WORD_ENCODER.encode(raw), TOKENS) == raw


def test_rejects_unknown_token_ids_and_incomplete_vocabularies(spark):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        decode(pa.array([len(RANKS).to_bytes(4, "little")]), TOKENS)
    with pytest.raises(ValueError, match="256 bytes"):
        BpeTokenizer(spark, {b"a": 0})


def test_generated_documents_round_trip(spark, small_dir):
    def sha256_hex(data: bytes) -> str:
        return hashlib.sha256(data).hexdigest()

    text_by_id = {
        row["doc_id"]: row["text"] for row in plain.table(small_dir, "documents")
    }
    expected = [
        (
            doc_id,
            len(packed(text)) // 4,
            sha256_hex(packed(text)),
            sha256_hex(text.encode()),
        )
        for doc_id, text in text_by_id.items()
    ]
    assert_rows(queries.token_round_trip(spark, small_dir), expected)
