"""Digest index buckets, each holding a cuckoo filter (Fan et al., 2014) and its stored keys."""

import numpy as np
import pyarrow as pa

from epimart.llm.tasks.arrays import Batches, mix64

_SLOTS_PER_ROW = 4
_INITIAL_ROWS = 64
_MAX_KICKS = 128
_INSERT_BATCH_SIZE = 4096


class CuckooFilter:
    """A cuckoo filter that stores 16-bit fingerprints in rows of four slots.

    Each digest has two candidate rows, and 0 marks an empty slot. There are no false negatives, and
    the false positive rate is about 1 in 10,000.
    """

    def __init__(self, slots: np.ndarray) -> None:
        self.slots = slots.reshape(-1, _SLOTS_PER_ROW)

    @classmethod
    def of(cls, digests: np.ndarray, n_rows: int = _INITIAL_ROWS) -> "CuckooFilter":
        """Build a filter from ``digests``, doubling ``n_rows`` until they all fit."""
        while not (
            cuckoo_filter := cls(np.zeros(n_rows * _SLOTS_PER_ROW, "<u2"))
        ).insert(digests):
            n_rows *= 2
        return cuckoo_filter

    def contains(self, digests: np.ndarray) -> np.ndarray:
        """Test each digest for membership. False positives are possible."""
        fingerprints, rows = self._place(digests)
        return self._holds(rows, fingerprints) | self._holds(
            self._other(rows, fingerprints), fingerprints
        )

    def insert(self, digests: np.ndarray) -> bool:
        """Insert digests. Return False on overflow, after which the filter must be rebuilt."""
        if len(digests) > self.slots.size - np.count_nonzero(self.slots):
            return False
        fingerprints, rows = self._place(digests)
        for kick in range(_MAX_KICKS):
            if not len(fingerprints):
                break
            # Insert one fingerprint per row, evicting if full; the rest retry their alternate row.
            target_rows, first_idx = np.unique(rows, return_index=True)
            is_empty = self.slots[target_rows] == 0
            slot = np.where(
                is_empty.any(axis=1),
                is_empty.argmax(axis=1),
                (fingerprints[first_idx] + kick) % _SLOTS_PER_ROW,
            )
            fingerprints[first_idx], self.slots[target_rows, slot] = (
                self.slots[target_rows, slot],
                fingerprints[first_idx],
            )
            is_pending = fingerprints != 0
            fingerprints, rows = (
                fingerprints[is_pending],
                self._other(rows, fingerprints)[is_pending],
            )
        return not len(fingerprints)

    def delete(self, digests: np.ndarray) -> None:
        """Delete previously inserted digests without affecting others with the same fingerprint."""
        fingerprints, rows = self._place(digests)
        while len(fingerprints):
            rows = np.where(
                self._holds(rows, fingerprints), rows, self._other(rows, fingerprints)
            )
            target_rows, first_idx = np.unique(rows, return_index=True)
            self.slots[
                target_rows,
                (self.slots[target_rows] == fingerprints[first_idx, None]).argmax(
                    axis=1
                ),
            ] = 0
            fingerprints = np.delete(fingerprints, first_idx)
            rows = np.delete(rows, first_idx)

    def _place(self, digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = mix64(digests.view(np.uint64))
        return ((hashes >> 32) % 0xFFFF + 1).astype("<u2"), hashes % len(self.slots)

    def _other(self, rows: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return rows ^ (mix64(fingerprints.astype(np.uint64)) % len(self.slots))

    def _holds(self, rows: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (self.slots[rows] == fingerprints[:, None]).any(axis=1)


class Bucket:
    """An index bucket: live digests in ascending order, their document counts and their filter."""

    def __init__(self, stored: pa.Table) -> None:
        if len(stored):
            self.digests = np.array(stored["digests"][0].values, np.int64)
            self.copies = np.array(stored["copies"][0].values, np.int64)
            self.filter = _load_filter(stored)
        else:
            self.digests, self.copies = np.zeros((2, 0), np.int64)
            self.filter = CuckooFilter.of(self.digests)

    def change(self, digests: np.ndarray, deltas: np.ndarray) -> None:
        """Apply signed count ``deltas`` to ``digests``, which must be unique and sorted ascending."""
        hits = np.flatnonzero(self.filter.contains(digests))
        positions = np.searchsorted(self.digests, digests[hits]).clip(
            max=len(self.digests) - 1
        )
        is_match = self.digests[positions] == digests[hits]
        self.copies[positions[is_match]] += deltas[hits[is_match]]

        if (is_unreferenced := self.copies <= 0).any():
            self.filter.delete(self.digests[is_unreferenced])
            self.digests, self.copies = (
                self.digests[~is_unreferenced],
                self.copies[~is_unreferenced],
            )

        is_new = deltas > 0
        is_new[hits[is_match]] = False
        positions = np.searchsorted(self.digests, digests[is_new])
        self.digests = np.insert(self.digests, positions, digests[is_new])
        self.copies = np.insert(self.copies, positions, deltas[is_new])
        if not self.filter.insert(digests[is_new]):
            self.filter = CuckooFilter.of(self.digests, 2 * len(self.filter.slots))


def combine(batches: Batches) -> Batches:
    """Pre-aggregate ``copies`` by ``digest`` in each batch so that hot keys do not skew a bucket."""
    for batch in batches:
        digests, counts = _sum_by_digest(
            batch["digest"].to_numpy(), batch["copies"].to_numpy()
        )
        yield pa.record_batch({"digest": digests, "copies": counts})


def update(stored: pa.Table, changes: pa.Table) -> pa.Table:
    """Apply ``changes`` to a stored bucket in batches and return its updated row."""
    bucket = Bucket(stored)
    digests = changes["digest"].to_numpy()
    deltas = changes["copies"].to_numpy()
    for start in range(0, len(changes), _INSERT_BATCH_SIZE):
        bucket.change(
            *_sum_by_digest(
                digests[start : start + _INSERT_BATCH_SIZE],
                deltas[start : start + _INSERT_BATCH_SIZE],
            )
        )
    return pa.table(
        {
            "bucket": (stored if len(stored) else changes)["bucket"][:1],
            "slots": [bucket.filter.slots.tobytes()],
            "digests": pa.array([bucket.digests], pa.list_(pa.int64())),
            "copies": pa.array([bucket.copies], pa.list_(pa.int64())),
        }
    )


def probe(stored: pa.Table, probes: pa.Table) -> pa.Table:
    """Return distinct digests in ``probes`` that match the bucket's filter, including false positives."""
    digests = np.unique(probes["digest"].to_numpy())
    hits = (
        digests[_load_filter(stored).contains(digests)] if len(stored) else digests[:0]
    )
    return pa.table({"digest": hits})


def _load_filter(stored: pa.Table) -> CuckooFilter:
    return CuckooFilter(np.frombuffer(stored["slots"][0].as_py(), "<u2").copy())


def _sum_by_digest(
    digests: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    unique_digests, inverse = np.unique(digests, return_inverse=True)
    return unique_digests, np.bincount(inverse, counts).astype(np.int64)
