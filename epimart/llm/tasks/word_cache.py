"""Tokenize batches by encoding each distinct word once and caching the results across tasks."""

import string
from collections.abc import Callable
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, cloudpickle

from epimart.llm.tasks import arrays

TOKEN_ID_DTYPE = np.dtype("<u4")
# Large enough that most words in a chunk are duplicates.
CHUNK_BYTES = 2 << 20

_CACHE_BYTES = 24 << 20
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(string.punctuation.encode()))
# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]


class WorkerSingleton:
    """An object that is lazily built once per Python worker and reused across tasks.

    Workers cache the values of broadcast variables, so the instance is stored inside one.
    """

    def __init__(self, sc: SparkContext, factory: Callable[[], Any]) -> None:
        self._shared = sc.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get(self) -> Any:
        """Return this worker's instance, building it on first use."""
        state = self._shared.value
        if "built" not in state:
            state["built"] = cloudpickle.loads(state["recipe"])()
        return state["built"]


class WordCache:
    """An encoder with an LRU word cache, for byte-level tokenizers using the GPT-2 split pattern.

    ``encode_words`` maps a binary column of words to their packed token ids. It receives only the
    cache misses.
    """

    def __init__(self, encode_words: Callable[[pa.Array], pa.Array]) -> None:
        self._encode_words = encode_words
        self._words = self._ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's token ids, packed as little-endian unsigned 32-bit integers."""
        return arrays.map_chunks(self._encode_chunk, texts, CHUNK_BYTES).cast(
            pa.binary()
        )

    def _encode_chunk(self, texts: pa.Array) -> pa.Array:
        # Arrow would otherwise retain the previous chunk's buffers, several times the cache size.
        pa.default_memory_pool().release_unused()
        data, offsets = arrays.flatten_bytes(texts)
        boundaries = find_word_boundaries(data, offsets)
        words = arrays.binary_array(data, boundaries).dictionary_encode()
        ids, word_offsets = arrays.flatten_bytes(
            self._ids_of(words.dictionary).take(words.indices)
        )
        return arrays.binary_array(
            ids, word_offsets[np.searchsorted(boundaries, offsets)]
        )

    def _ids_of(self, words: pa.Array) -> pa.Array:
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        is_hit = input_indices >= 0
        is_miss = np.ones(len(words), bool)
        is_miss[input_indices[is_hit]] = False
        new_ids = self._encode_words(words.filter(is_miss)).cast(pa.large_binary())
        positions = np.concatenate([input_indices[is_hit], np.flatnonzero(is_miss)])
        ids = pa.concat_arrays([self._ids.filter(is_hit), new_ids]).take(
            np.argsort(positions)
        )

        self._words = pa.concat_arrays([words, self._words.filter(~is_hit)])
        self._ids = pa.concat_arrays([ids, self._ids.filter(~is_hit)])
        cumulative_bytes = (
            arrays.flatten_bytes(self._words)[1] + arrays.flatten_bytes(self._ids)[1]
        )
        n_cached = (
            np.searchsorted(
                cumulative_bytes + 16 * np.arange(len(cumulative_bytes)), _CACHE_BYTES
            )
            - 1
        )
        self._words, self._ids = self._words[:n_cached], self._ids[:n_cached]
        return ids


def find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return ``offsets`` plus positions where texts can be split without changing their token ids.

    No match of the GPT-2 pattern spans a transition from a letter to punctuation or from
    non-whitespace to whitespace, and no match depends on the preceding text.
    """
    is_space = arrays.IS_SPACE.take(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    after_multibyte = np.flatnonzero(is_boundary[2:-1] & (data[1:-1] > 127))
    is_boundary[
        after_multibyte[np.isin(data[after_multibyte], _WIDE_SPACE_BYTES)] + 2
    ] = False
    before_punctuation = np.flatnonzero(_IS_PUNCTUATION.take(data[1:]))
    is_boundary[before_punctuation[_IS_LETTER[data[before_punctuation]]] + 1] = True
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
