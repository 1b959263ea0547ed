"""The blended-spectrum presence kernel.

The kernel of two texts is the number of character n-grams they share, up to a maximum length,
normalized by the geometric mean of their n-gram counts. N-grams are hashed into a fixed number of
features, so a block of kernel values is a single product of presence matrices. A very long text
would saturate the features, so it is split into windows and their kernel values are averaged.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from epimart.llm.tasks import arrays
from epimart.llm.tasks.arrays import Batches

UNDETERMINED = "und"

_BLOCK_ROWS = 64
_MULTIPLIER = np.uint32(0x9E3779B1)
# Map ASCII digits, punctuation and control characters to spaces; they carry no language signal.
_LETTERS_ONLY = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes lowercased n-grams of 1 to ``max_length`` characters to ``2 ** hash_bits`` features."""

    max_length: int = 4
    hash_bits: int = 15
    window_bytes: int = 8192

    def presence(self, texts: list[bytes]) -> np.ndarray:
        """Return the n-gram presence matrix. Texts with no letters get an all-false row."""
        matrix = np.zeros((len(texts), 1 << self.hash_bits), bool)
        for row, raw in zip(matrix, texts):
            text = raw.translate(_LETTERS_ONLY).decode(errors="replace")
            if any(map(str.isalpha, text)):
                code_points = np.frombuffer(
                    f" {text.lower()} ".encode("utf-32-le"), "<u4"
                )
                hashes = np.full(len(code_points) + 1, _MULTIPLIER)
                for offset in range(self.max_length):
                    hashes = (hashes[:-1] + code_points[offset:]) * _MULTIPLIER
                    row[(hashes >> (32 - self.hash_bits)).astype(np.intp)] = True
        return matrix

    def blocks(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the presence matrix of a text column in blocks of rows."""
        for start in range(0, max(len(texts), 1), _BLOCK_ROWS):
            yield self.presence(texts[start : start + _BLOCK_ROWS].to_pylist())

    def products(
        self, texts: pa.Array, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's L2-normalized presence vector times ``weights``, and its n-gram count.

        The windows of a text are weighted by their n-gram counts.
        """
        windows, first_windows = _split_into_windows(texts, self.window_bytes)
        products, ngram_counts = [], []
        for block in self.blocks(windows):
            products.append(block.astype(np.float32) @ weights)
            ngram_counts += map(np.count_nonzero, block)
        sums = np.add.reduceat(
            np.concatenate(products) * np.sqrt(ngram_counts)[:, None], first_windows
        )
        totals = np.add.reduceat(ngram_counts, first_windows)
        return sums / np.maximum(totals, 1)[:, None], totals

    def packed(self, texts: pa.Array) -> pa.Array:
        """Return each text's presence vector, bit-packed at eight features per byte."""
        rows = (
            np.packbits(row).tobytes() for block in self.blocks(texts) for row in block
        )
        return pa.array(rows, pa.binary())


def unpack_unit_columns(packed: list[bytes]) -> np.ndarray:
    """Unpack presence vectors into the L2-normalized columns of a matrix."""
    matrix = np.stack(
        [np.unpackbits(np.frombuffer(row, np.uint8)) for row in packed], axis=1
    )
    return matrix / np.sqrt(np.maximum(matrix.sum(axis=0), 1), dtype=np.float32)


def compute_normal_equations(
    batches: Batches,
    hasher: CharNgramHasher,
    landmarks: list[bytes],
    languages: list[str],
) -> Batches:
    """Yield a partition's partial sums of ``[K'K | K'Y]``, with one row per landmark.

    ``K`` is the text-by-landmark kernel matrix and ``Y`` holds the one-hot language labels.
    """
    landmark_matrix = unpack_unit_columns(landmarks)
    sums = None
    for batch in batches:
        kernel, _ = hasher.products(batch["text"], landmark_matrix)
        targets = np.eye(len(languages))[
            list(map(languages.index, batch["lang"].to_pylist()))
        ]
        batch_sums = kernel.T @ np.hstack([kernel, targets])
        sums = batch_sums if sums is None else sums + batch_sums
    if sums is not None:
        yield pa.record_batch({"landmark": np.arange(len(sums)), "sums": list(sums)})


def predict(
    texts: pa.Array, hasher: CharNgramHasher, weights: np.ndarray, languages: list[str]
) -> pa.StructArray:
    """Predict each text's language as the one with the largest model response.

    ``score`` is that language's fraction of the summed positive responses, and ``pair_score`` is
    the combined fraction of the top two languages.
    """
    responses, ngram_counts = hasher.products(texts, weights)
    is_scorable = (ngram_counts > 0) & bool(languages)
    label_indices = np.full(len(texts), len(languages))
    scores = np.zeros((2, len(texts)))
    if is_scorable.any():
        label_indices[is_scorable] = responses[is_scorable].argmax(axis=1)
        positive = np.sort(np.maximum(responses[is_scorable], 0), axis=1)
        top_sums = np.array([positive[:, -1], positive[:, -2:].sum(axis=1)])
        scores[:, is_scorable] = top_sums / np.maximum(positive.sum(axis=1), 1e-30)
    labels = pa.array([*languages, UNDETERMINED]).take(label_indices)
    fields = ["lang_pred", "score", "pair_score"]
    return pa.StructArray.from_arrays([labels, *scores.round(4)], fields)


def _split_into_windows(
    texts: pa.Array, window_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Split each text into evenly sized windows at UTF-8 character boundaries.

    Returns the windows and the index of each text's first window.
    """
    data, offsets = arrays.flatten_bytes(texts)
    sizes = np.diff(offsets)
    n_windows = np.maximum(-(-sizes // window_bytes), 1)
    rows = arrays.segment_ids(n_windows)
    first_windows = arrays.sizes_to_offsets(n_windows)[:-1]
    starts = (
        offsets[rows]
        + sizes[rows] * (np.arange(len(rows)) - first_windows[rows]) // n_windows[rows]
    )
    is_interior = starts > offsets[rows]
    # A UTF-8 character has at most three continuation bytes.
    for _ in range(3):
        starts[is_interior] -= data[starts[is_interior]] >> 6 == 0b10
    return arrays.binary_array(data, np.append(starts, offsets[-1])), first_windows
