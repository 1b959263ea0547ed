"""Tests for the flat-array helpers against pure Python equivalents."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from epimart.llm.tasks import arrays

TEXTS_STRATEGY = st.lists(
    st.text("ab \n\x00é", max_size=40).map(str.encode), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS_STRATEGY)
def test_word_hashes_match_iff_words_are_equal(texts):
    data, offsets = arrays.flatten_bytes(
        pa.array([b"skipped", *texts], pa.binary())[1:]
    )
    starts, ends, word_offsets = arrays.word_spans(data, offsets)
    words = [word for text in texts for word in text.split()]
    assert [data[start:end].tobytes() for start, end in zip(starts, ends)] == words
    assert np.diff(word_offsets).tolist() == [len(text.split()) for text in texts]
    hashes = arrays.hash_spans(data, starts, ends).tolist()
    assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_chunks_cover_all_rows_without_splitting_long_texts():
    texts = [b"ab", b"", b"x" * 100, b"cd", b"ef", b"gh"]
    chunks = [chunk.to_pylist() for chunk in arrays.iter_chunks(pa.array(texts), 4)]
    assert sum(chunks, []) == texts and len(chunks) == 3


def test_groups_can_span_batches():
    batch = pa.record_batch({"key": [1, 2, 2, 3]})
    groups = arrays.groups([batch[:2], batch[:0], batch[2:]], "key")
    assert [group["key"].to_pylist() for group in groups] == [[1], [2, 2], [3]]
