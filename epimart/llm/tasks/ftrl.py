"""Hashed word n-gram features and FTRL-Proximal logistic regression (McMahan et al., 2013)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from epimart.llm.tasks import arrays


def _char_class(byte: int) -> int:
    """Map letters and digits to their character class, leaving punctuation unchanged."""
    character = chr(byte)
    if byte > 127 or character.islower():
        return ord("a")
    return (
        ord("A") if character.isupper() else ord("0") if character.isdigit() else byte
    )


_CHAR_CLASSES = np.array([_char_class(byte) for byte in range(256)], np.uint64)


@dataclass(frozen=True)
class WordNgramHasher:
    """Hashes n-grams of 1 to ``max_length`` words into ``2 ** hash_bits`` features.

    N-grams are extracted from both words and word shapes. A shape encodes the character classes of
    a word's first two bytes and last byte, and whether it repeats the previous word. Shape features
    help the model generalise to words not seen in training.
    """

    max_length: int = 2
    hash_bits: int = 18

    @property
    def n_weights(self) -> int:
        """Number of weights: one per feature, followed by the intercept."""
        return (1 << self.hash_bits) + 1

    def vectors(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse feature vectors as COO arrays (rows, features, values), sorted by row.

        Each value is the square root of the feature's relative frequency in the text, so vectors
        have unit L2 norm.
        """
        data, offsets = arrays.flatten_bytes(texts)
        starts, ends, word_offsets = arrays.word_spans(data, offsets)
        row_ids = arrays.segment_ids(np.diff(word_offsets)).view(np.uint64)
        word_hashes = arrays.hash_spans(data, starts, ends)
        shapes = (
            arrays.run_start_mask(word_hashes) | arrays.run_start_mask(row_ids)
        ).astype(np.uint64)
        for positions in (starts, np.minimum(starts + 1, ends - 1), ends - 1):
            shapes = shapes << 8 | _CHAR_CLASSES.take(data[positions])

        keys = []
        for tokens in (word_hashes, shapes):
            ngrams = np.zeros(len(tokens) + 1, np.uint64)
            for shift in range(self.max_length):
                ngrams = arrays.mix64(ngrams[:-1] + tokens[shift:])
                is_same_row = row_ids[: len(ngrams)] == row_ids[shift:]
                key = row_ids[shift:] << self.hash_bits | ngrams >> (
                    64 - self.hash_bits
                )
                keys.append(key[is_same_row])
        keys, counts = np.unique(
            np.concatenate(keys).view(np.int64), return_counts=True
        )
        rows = keys >> self.hash_bits
        features = keys & ((1 << self.hash_bits) - 1)
        return rows, features, np.sqrt(counts / np.bincount(rows, counts)[rows])


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser with L1 and L2 regularisation.

    The per-feature learning rate is ``alpha / (beta + sqrt(n))``. The state has two rows: ``z``,
    the adjusted gradient sums, and ``n``, the sums of squared gradients.
    """

    alpha: float = 4.0
    beta: float = 0.5
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        """Compute the weights that minimise the regularised objective over all past gradients."""
        z, n = state
        thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def step(self, state: np.ndarray, values: np.ndarray, label: float) -> np.ndarray:
        """Train on one example and return the updated state of its active features."""
        (z, n), weights = state, self.weights(state)
        gradient = (_logistic(weights @ values) - label) * values
        updated_n = n + gradient**2
        sigma = (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha
        return np.array([z + gradient - sigma * weights, updated_n])


def train_partition(
    batches: arrays.Batches,
    hasher: WordNgramHasher,
    ftrl: Ftrl,
    initial_state: np.ndarray,
) -> arrays.Batches:
    """Train for one pass over a partition's ``text`` and ``label``, and yield the final state."""
    state, n_examples = initial_state.copy(), 0
    for batch in batches:
        labels = iter(batch["label"].to_pylist())
        for texts in arrays.iter_chunks(batch["text"]):
            rows, features, values = hasher.vectors(texts)
            row_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
            for start, end in zip(row_offsets, row_offsets[1:]):
                indices = np.append(features[start:end], hasher.n_weights - 1)
                row_values = np.append(values[start:end], 1)
                state[:, indices] = ftrl.step(
                    state.take(indices, axis=1), row_values, next(labels)
                )
        n_examples += len(batch)
    if n_examples:
        yield pa.record_batch(
            {"n": [n_examples], "state": [state.astype("<f4").tobytes()]}
        )


def predict_probabilities(
    texts: pa.Array, hasher: WordNgramHasher, weights: np.ndarray
) -> pa.Array:
    """Return the sigmoid of the dot product of each text's sparse features and ``weights``."""

    def predict_chunk(chunk: pa.Array) -> pa.Array:
        rows, features, values = hasher.vectors(chunk)
        margins = (
            np.bincount(rows, weights[features] * values, len(chunk)) + weights[-1]
        )
        return pa.array(_logistic(margins))

    return arrays.map_chunks(predict_chunk, texts)


def _logistic(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
