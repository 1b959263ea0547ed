"""Word shingling, SuperMinHash signatures (Ertl, 2017) and per-tile near-duplicate detection."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa

from epimart.llm.tasks import arrays, union_find

_UNSET = np.uint64(2**64 - 1)
_FRACTION_BITS = 40


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two texts are near-duplicates if the Jaccard similarity of their ``shingle_words``-word shingle
    sets is at least ``percent``. Signatures have ``n_ranks`` positions, a multiple of 64 up to 256.
    At the threshold, banding and screening each have a false negative rate of at most ``miss_rate``.
    """

    shingle_words: int = 5
    percent: int = 80
    n_ranks: int = 192
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.n_ranks not in (64, 128, 192, 256):
            raise ValueError(
                "shingles need a word, and signatures 64, 128, 192 or 256 ranks"
            )
        if not 0 < self.percent <= 100 or self._band_misses(1) > self.miss_rate:
            raise ValueError(
                "signatures of this size cannot find pairs of this similarity"
            )

    @property
    def band_rows(self) -> int:
        """The largest number of rows per LSH band that satisfies ``miss_rate``."""
        sizes = range(1, self.n_ranks + 1)
        return max(rows for rows in sizes if self._band_misses(rows) <= self.miss_rate)

    @property
    def max_mismatches(self) -> int:
        """The maximum number of positions at which near-duplicates' 2-bit signatures may differ."""
        n = self.n_ranks
        p = 0.75 * (1 - self.percent / 100)
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next((k for k, prob in enumerate(cdf) if prob >= 1 - self.miss_rate), n)

    def _band_misses(self, rows: int) -> float:
        return (1 - (self.percent / 100) ** rows) ** (self.n_ranks // rows)


def shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text, and their offsets."""
    data, offsets = arrays.flatten_bytes(texts)
    data = np.frombuffer(data.tobytes().lower(), np.uint8)
    starts, ends, word_offsets = arrays.word_spans(data, offsets)
    counts = np.diff(word_offsets)
    # Pad each text so that one shorter than n_words still forms a single shingle.
    padding = (n_words - 1) * np.arange(len(texts) + 1)
    words = np.zeros(len(starts) + padding[-1], np.uint64)
    words[np.arange(len(starts)) + padding[:-1].repeat(counts)] = arrays.hash_spans(
        data, starts, ends
    )

    sizes = np.where(counts > 0, np.maximum(counts - n_words + 1, 1), 0)
    bounds = arrays.sizes_to_offsets(sizes)
    indices = np.arange(bounds[-1]) + (word_offsets + padding - bounds)[:-1].repeat(
        sizes
    )
    shingles = arrays.mix64(
        sum(
            words[k:][indices] * salt
            for k, salt in enumerate(arrays.generate_salts(n_words))
        )
    )
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_distinct = arrays.run_start_mask(shingles)
    is_distinct[bounds[:-1][sizes > 0]] = True
    return shingles[is_distinct], arrays.sizes_to_offsets(
        arrays.segment_sums(is_distinct, bounds)
    )


def signatures(shingles: np.ndarray, offsets: np.ndarray, n_ranks: int) -> np.ndarray:
    """Compute the SuperMinHash signature of each set as a row of fixed-point values.

    Each element permutes the positions, seeded by its hash, and assigns ``j`` plus a random fraction
    to its ``j``-th position; each position keeps the minimum. Steps are vectorized across sets. A
    set stops early once all its positions are filled, since later values cannot be lower.
    """
    sizes = np.diff(offsets)
    signature = np.full((len(sizes), n_ranks), _UNSET)
    rows = arrays.segment_ids(sizes)
    permutations = None
    perm_offsets = None
    for rank, salt in enumerate(arrays.generate_salts(n_ranks)):
        hashes = arrays.mix64(shingles ^ salt)
        swap_index = (hashes >> _FRACTION_BITS) * (n_ranks - rank) >> (
            64 - _FRACTION_BITS
        )
        swap_index = swap_index.view(np.int64) + rank
        position = (
            swap_index
            if permutations is None
            else permutations[perm_offsets + swap_index]
        )
        values = hashes & ((1 << _FRACTION_BITS) - 1) | (rank << _FRACTION_BITS)
        np.minimum.at(signature.reshape(-1), rows * n_ranks + position, values)

        active = np.flatnonzero((signature.max(axis=1) == _UNSET)[rows])
        if not len(active):
            break
        shingles = shingles[active]
        rows = rows[active]
        swap_index = swap_index[active]
        # Large sets finish in one step, so allocate permutations only for elements of small sets.
        if permutations is None:
            permutations = np.tile(np.arange(n_ranks, dtype=np.uint8), len(rows))
            perm_offsets = n_ranks * np.arange(len(rows))
        else:
            perm_offsets = perm_offsets[active]
        permutations[perm_offsets + swap_index] = permutations[perm_offsets + rank]
    return signature


def sketch(texts: pa.Array, similarity: SimilarityConfig) -> pa.StructArray:
    """Compute each text's shingle count, 128-bit set digest, LSH band keys and 2-bit signature."""
    n_ranks = similarity.n_ranks
    band_rows = similarity.band_rows
    n_bands = n_ranks // band_rows

    def sketch_chunk(chunk: pa.Array) -> pa.StructArray:
        shingles, offsets = shingle_sets(chunk, similarity.shingle_words)
        signature = signatures(shingles, offsets, n_ranks)
        salted = arrays.mix64(signature ^ arrays.generate_salts(n_ranks))[
            :, : n_bands * band_rows
        ]
        bands = salted.reshape(len(chunk), n_bands, band_rows).sum(axis=2)
        bits = np.packbits(np.hstack([signature & 1, signature & 2]) > 0, axis=1).view(
            np.uint64
        )
        rows = np.arange(len(chunk) + 1)
        fields = {
            "n_shingles": np.diff(offsets),
            "high": arrays.segment_sums(shingles, offsets).view(np.int64),
            "low": arrays.segment_sums(arrays.mix64(shingles), offsets).view(np.int64),
            "bands": arrays.list_array(bands.reshape(-1), n_bands * rows),
            "bits": arrays.list_array(bits.reshape(-1), bits.shape[1] * rows),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    return arrays.map_chunks(sketch_chunk, texts)


def shingle_lists(texts: pa.Array, n_words: int) -> pa.Array:
    """Return the shingle set of each text as a list column."""
    return arrays.map_chunks(
        lambda chunk: arrays.list_array(*shingle_sets(chunk, n_words)), texts
    )


def screen(batches: arrays.Batches, similarity: SimilarityConfig) -> arrays.Batches:
    """Cluster each tile's candidate pairs: nodes with similar signatures and a different ``side``.

    Yields each candidate ``node`` once per tile, with the smallest node of its cluster as ``group``.
    """
    max_mismatches = similarity.max_mismatches

    def iter_clusters() -> Iterator[dict[str, np.ndarray]]:
        for tile in arrays.groups(batches, "tile"):
            nodes = tile["node"].to_numpy()
            sides = tile["side"].to_numpy()
            bit_planes = (
                tile["bits"]
                .flatten()
                .to_numpy()
                .view(np.uint64)
                .reshape(len(tile), 2, -1)
            )
            probes = _non_majority_members(sides)
            mismatches = np.zeros((len(probes), len(tile)), np.uint16)
            for low, high in np.ascontiguousarray(bit_planes.T):
                mismatches += np.bitwise_count(
                    (low[probes, None] ^ low) | (high[probes, None] ^ high)
                )
            src, dst = np.nonzero(
                (mismatches <= max_mismatches) & (sides[probes, None] != sides)
            )
            if len(src):
                yield dict(
                    zip(
                        ["node", "group"],
                        union_find.find_roots(nodes[probes[src]], nodes[dst]),
                    )
                )

    return arrays.batch_results(iter_clusters())


def verify(batches: arrays.Batches, similarity: SimilarityConfig) -> arrays.Batches:
    """Check exact Jaccard similarity across each tile's sides and yield star edges for matches."""

    def iter_edges() -> Iterator[dict[str, np.ndarray]]:
        for tile in arrays.groups(batches, "tile"):
            nodes = tile["node"].to_numpy()
            sides = tile["side"].to_numpy()
            shingles, offsets = shingle_sets(tile["text"], similarity.shingle_words)
            unique_shingles, shingle_ids = np.unique(shingles, return_inverse=True)
            sizes = np.diff(offsets)
            probes = _non_majority_members(sides)
            intersection_sizes = np.zeros((len(probes), len(tile)), np.int64)
            for counts, probe in zip(intersection_sizes, probes):
                in_probe = np.zeros(len(unique_shingles), np.int32)
                in_probe[shingle_ids[offsets[probe] : offsets[probe + 1]]] = 1
                counts[:] = np.add.reduceat(
                    in_probe[shingle_ids], offsets[:-1], dtype=np.int32
                )
            union_sizes = sizes[probes, None] + sizes - intersection_sizes
            src, dst = np.nonzero(
                100 * intersection_sizes >= similarity.percent * union_sizes
            )
            yield union_find.build_star_edges(nodes[probes[src]], nodes[dst])

    return arrays.batch_results(iter_edges())


def _non_majority_members(sides: np.ndarray) -> np.ndarray:
    """Return the indices of rows outside the largest side; every cross-side pair includes one."""
    labels, counts = np.unique(sides, return_counts=True)
    return np.flatnonzero(sides != labels[counts.argmax()])
