"""Vectorized helpers that process text batches as flat NumPy arrays, without per-word or per-byte loops."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

Batches = Iterator[pa.RecordBatch]

CHUNK_BYTES = 1 << 19
IS_SPACE = np.isin(np.arange(256), list(b" \t\n\x0b\x0c\r"))

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA, _FIRST, _SECOND = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the bijective SplitMix64 mixing function."""
    values = values + _GAMMA
    values ^= values >> 30
    values *= _FIRST
    values ^= values >> 27
    values *= _SECOND
    values ^= values >> 31
    return values


def generate_salts(n: int) -> np.ndarray:
    """Generate ``n`` deterministic, pseudorandom, odd 64-bit salts."""
    return mix64(np.arange(n, dtype=np.uint64)) | 1


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of an integer or boolean array. Segments may be empty."""
    prefix_sums = np.cumsum(values)
    return np.diff(
        np.concatenate([np.zeros(1, prefix_sums.dtype), prefix_sums])[offsets]
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Wrap segments of 64-bit hashes as an Arrow list array (``array<bigint>`` in Spark)."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.view(np.int64))


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap byte segments as an Arrow binary array without copying the data."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and row offsets of a text column, which must have no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield one or more consecutive slices of about ``chunk_bytes``, never splitting a text."""
    boundaries = (
        np.flatnonzero(np.diff(flatten_bytes(texts)[1][:-1] // chunk_bytes)) + 1
    )
    for start, end in zip([0, *boundaries], [*boundaries, len(texts)]):
        yield texts[start:end]


def map_chunks(
    func: Callable[[pa.Array], pa.Array],
    texts: pa.Array,
    chunk_bytes: int = CHUNK_BYTES,
) -> pa.Array:
    """Apply ``func`` chunk by chunk to bound temporary memory regardless of batch size."""
    return pa.concat_arrays([func(chunk) for chunk in iter_chunks(texts, chunk_bytes)])


def word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split on ASCII whitespace; return word starts, word ends and each text's offset into them."""
    in_word = ~IS_SPACE.take(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return (
        starts,
        np.flatnonzero(in_word & ~continues_word[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading it in eight-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    n_blocks = (ends - starts + 7) >> 3
    block_offsets = sizes_to_offsets(n_blocks)
    positions = np.repeat(starts - 8 * block_offsets[:-1], n_blocks) + 8 * np.arange(
        block_offsets[-1]
    )
    remaining_bytes = (np.repeat(ends, n_blocks) - positions).view(np.uint64)
    blocks = uint64_windows[positions] << (64 - 8 * np.minimum(remaining_bytes, 8))
    return segment_sums(mix64(blocks ^ mix64(remaining_bytes)), block_offsets)


def groups(batches: Batches, key: str) -> Batches:
    """Yield one batch per key from a partition that is already sorted by ``key``."""
    buffer, current_key = [], None
    for batch in batches:
        keys = batch[key].to_numpy()
        starts = np.flatnonzero(run_start_mask(keys))
        for start, end in zip(starts, [*starts[1:], len(keys)]):
            if buffer and keys[start] != current_key:
                yield pa.concat_batches(buffer)
                buffer = []
            buffer.append(batch[start:end])
            current_key = keys[start]
    if buffer:
        yield pa.concat_batches(buffer)


def batch_results(
    results: Iterator[dict[str, np.ndarray]], target_rows: int = 10_000
) -> Batches:
    """Coalesce small results, each mapping column names to arrays, into larger record batches."""
    buffer, n_buffered_rows = [], 0
    for result in results:
        buffer.append(result)
        n_buffered_rows += len(next(iter(result.values())))
        if n_buffered_rows >= target_rows:
            yield _concat_results(buffer)
            buffer, n_buffered_rows = [], 0
    if buffer:
        yield _concat_results(buffer)


def _concat_results(results: list[dict[str, np.ndarray]]) -> pa.RecordBatch:
    names = results[0]
    return pa.record_batch(
        {name: np.concatenate([r[name] for r in results]) for name in names}
    )
