"""Aggregate counts by key across the shards of a host.

There is a key for nearly every word, so keys are shuffled as serialized sorted runs, not as rows.
Each shard emits one run per key bucket and receives totals only for keys that other shards add to.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from epimart.llm.tasks import arrays

PARTIAL_COUNTS_SCHEMA = pa.schema(
    {"host": pa.string()}
    | dict.fromkeys(["bucket", "sender", "family"], pa.int64())
    | {"run": pa.binary()}
)
SUMMED_COUNTS_SCHEMA = pa.schema({"receiver": pa.int64(), "run": pa.binary()})


def compress_bytes(data: bytes) -> bytes:
    """Compress ``data`` with Zstandard, prefixing the frame with the uncompressed length."""
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def decompressed(data: bytes) -> bytes:
    """Decompress the output of :func:`compress_bytes`."""
    return pa.decompress(
        data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True
    )


def emit_partial_counts(
    shard: pa.Table, keys: np.ndarray, counts: np.ndarray, key_bits: int
) -> pa.Table:
    """Range-partition a shard's sorted keys and their counts into buckets.

    Each bucket receives up to four shards' worth of keys in total.
    """
    columns = ["host", "shard", "family", "n_shards"]
    host, sender, family, n_shards = (shard[column][0].as_py() for column in columns)
    bucket_bits = min(((n_shards - 1) // 4).bit_length(), key_bits)
    buckets = keys >> (key_bits - bucket_bits) if bucket_bits else np.zeros_like(keys)
    starts = np.flatnonzero(arrays.run_start_mask(buckets))
    source = {"host": host, "sender": sender, "family": family}
    rows = [
        source
        | {
            "bucket": int(buckets[start]),
            "run": _serialize_counts(keys[start:end], counts[start:end]),
        }
        for start, end in zip(starts, [*starts[1:], len(keys)])
    ]
    return pa.Table.from_pylist(rows, PARTIAL_COUNTS_SCHEMA)


def sum_bucket(sent: pa.Table) -> pa.Table:
    """Sum a bucket's counts by key and return, per sender, the totals that exceed its own counts.

    Shards in the same family hold copies of a single page, so each family counts once per key.
    """
    sent = sent.sort_by("family")
    runs = list(map(_deserialize_counts, sent["run"].to_pylist()))
    sizes = [run.shape[1] for run in runs]
    keys, counts = np.hstack(runs)
    order = np.argsort(keys, kind="stable")
    is_new_key = arrays.run_start_mask(keys[order])
    is_new_family = is_new_key | arrays.run_start_mask(
        sent["family"].to_numpy().repeat(sizes)[order]
    )
    sums_by_key = np.add.reduceat(
        counts[order] * is_new_family, np.flatnonzero(is_new_key)
    )
    sums = np.empty_like(counts)
    sums[order] = sums_by_key[np.cumsum(is_new_key) - 1]

    rows = []
    for sender, run, totals in zip(
        sent["sender"].to_pylist(), runs, np.split(sums, np.cumsum(sizes))
    ):
        if (increased := totals > run[1]).any():
            rows.append(
                {
                    "receiver": sender,
                    "run": _serialize_counts(run[0][increased], totals[increased]),
                }
            )
    return pa.Table.from_pylist(rows, SUMMED_COUNTS_SCHEMA)


def lookup_counts(summed_counts: pa.Table, keys: np.ndarray) -> np.ndarray:
    """Return the total a shard received for each key, or 0 if no other shard added to it."""
    summed_keys, sums = np.hstack(
        list(map(_deserialize_counts, summed_counts["run"].to_pylist()))
    )
    indices = (
        pc.index_in(pa.array(keys), pa.array(summed_keys))
        .fill_null(len(summed_keys))
        .to_numpy()
    )
    return np.append(sums.astype(np.int64), 0)[indices]


def _serialize_counts(keys: np.ndarray, counts: np.ndarray) -> bytes:
    # Key deltas and counts are small, so they compress best when grouped by byte position.
    pairs = np.empty((len(keys), 2), "<u8")
    pairs[:, 0], pairs[:, 1] = np.diff(keys, prepend=np.uint64(0)), counts
    # Without the copy, tobytes() walks the transposed view byte by byte, several times slower.
    return compress_bytes(pairs.view(np.uint8).T.copy().tobytes())


def _deserialize_counts(run: bytes) -> np.ndarray:
    pairs = (
        np.frombuffer(decompressed(run), np.uint8).reshape(16, -1).T.copy().view("<u8")
    )
    return np.array([np.cumsum(pairs[:, 0]), pairs[:, 1]])
