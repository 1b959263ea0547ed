"""Invertible Bloom lookup tables (IBLTs; Goodrich and Mitzenmacher, 2011), one per row of a batch.

Each digest hashes to one cell in each of three subtables. A cell stores the count of its digests,
their XOR, and the XOR of their checksums. Subtracting two tables cancels their shared digests.
"""

import numpy as np
import pyarrow as pa

from epimart.llm.tasks import arrays

# The widest field comes first because NumPy is several times slower on unaligned fields.
CELL_DTYPE = np.dtype([("digests", "<u8"), ("checks", "<u4"), ("count", "<i4")])
N_SUBTABLES = 3

_SALTS = arrays.generate_salts(N_SUBTABLES)
_EMPTY_ENTRIES = np.zeros((3, 0), np.int64)


def sketch(digests: pa.ListArray, n_cells: int) -> pa.Array:
    """Build a serialised IBLT from each row's digests."""
    offsets = CELL_DTYPE.itemsize * n_cells * np.arange(len(digests) + 1)
    cells = _build_tables(digests, n_cells).reshape(-1).view(np.uint8)
    return arrays.binary_array(cells, offsets).cast(pa.binary())


def subtract(old: pa.Array, new: pa.Array, n_cells: int) -> pa.StructArray:
    """Return the symmetric difference of two serialised IBLTs, or null if too large to decode."""
    tables = (
        arrays.flatten_bytes(side)[0].view(CELL_DTYPE).reshape(-1, n_cells)
        for side in (old, new)
    )
    is_decoded, entries = _peel(*tables)
    return _build_difference_array(entries, np.where(is_decoded, n_cells, 0))


def resemblance(old: pa.Array, new: pa.Array, n_cells: int) -> pa.StructArray:
    """Return the Jaccard similarity of two serialised IBLTs, and whether it is exact.

    Shared digests cancel when the cell counts are subtracted. If decoding fails, the fraction of
    differing digests is estimated as the variance of that difference divided by the sum of the two
    tables' count variances.
    """
    tables = [
        arrays.flatten_bytes(side)[0].view(CELL_DTYPE).reshape(-1, n_cells)
        for side in (old, new)
    ]
    is_decoded, entries = _peel(*tables)
    old_counts, new_counts = (
        table["count"].reshape(-1, N_SUBTABLES, n_cells // N_SUBTABLES)
        for table in tables
    )
    n_old = old_counts[:, 0].sum(axis=1)
    n_new = new_counts[:, 0].sum(axis=1)
    diff_var, *table_vars = (
        counts.var(axis=(1, 2))
        for counts in (old_counts - new_counts, old_counts, new_counts)
    )
    diff_fraction = np.divide(
        diff_var, sum(table_vars), out=np.ones(len(diff_var)), where=sum(table_vars) > 0
    )
    n_total = n_old + n_new
    # A single digest always decodes, so a failure implies at least two differences.
    estimate = np.clip(
        diff_fraction * n_total, np.maximum(np.abs(n_old - n_new), 2), n_total
    )
    n_differing = np.where(
        is_decoded, np.bincount(entries[0], minlength=len(is_decoded)), estimate
    )
    similarity = np.divide(
        n_total - n_differing,
        n_total + n_differing,
        out=np.ones(len(is_decoded)),
        where=n_total > 0,
    )
    is_exact = is_decoded | (n_old == 0) | (n_new == 0)
    return pa.StructArray.from_arrays([similarity, is_exact], ["likeness", "is_exact"])


def reconcile(old: pa.ListArray, new: pa.ListArray, n_cells: int) -> pa.StructArray:
    """Return each row's symmetric difference, doubling the table size until it decodes.

    After a failure, the variance of the cell count differences estimates how many digests differ,
    and table sizes below that estimate are skipped.
    """
    sizes = np.zeros(len(old), int)
    n_expected = np.zeros(len(old))
    entry_batches = [_EMPTY_ENTRIES]
    while not sizes.all():
        if len(eligible_rows := np.flatnonzero((sizes == 0) & (n_expected <= n_cells))):
            old_tables, new_tables = (
                _build_tables(side.take(eligible_rows), n_cells) for side in (old, new)
            )
            is_decoded, entries = _peel(old_tables, new_tables)
            entries[0] = eligible_rows[entries[0]]
            entry_batches.append(entries)
            sizes[eligible_rows[is_decoded]] = n_cells
            n_expected[eligible_rows] = (
                (old_tables["count"] - new_tables["count"]).var(axis=1)
                * n_cells
                / N_SUBTABLES
            )
        n_cells *= 2
    return _build_difference_array(np.hstack(entry_batches), sizes)


def _build_tables(digests: pa.ListArray, n_cells: int) -> np.ndarray:
    tables = np.zeros((len(digests), n_cells), CELL_DTYPE)
    rows = arrays.segment_ids(digests.value_lengths().to_numpy())
    _update_cells(
        tables, rows, digests.flatten().to_numpy().view(np.uint64), np.int32(1)
    )
    return tables


def _update_cells(
    tables: np.ndarray, rows: np.ndarray, digests: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Insert or delete digests in their rows' tables, and return the updated cell indices."""
    n_cells = tables.shape[1]
    cells = tables.reshape(-1)
    subtable_size = n_cells // N_SUBTABLES
    checksums = _compute_checksums(digests)
    updated_indices = []
    for subtable, salt in enumerate(_SALTS):
        indices = (
            rows * n_cells
            + subtable * subtable_size
            + (arrays.mix64(digests ^ salt) % subtable_size).view(np.int64)
        )
        np.add.at(cells["count"], indices, counts)
        np.bitwise_xor.at(cells["digests"], indices, digests)
        np.bitwise_xor.at(cells["checks"], indices, checksums)
        updated_indices.append(indices)
    return np.concatenate(updated_indices)


def _peel(old: np.ndarray, new: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Peel ``old - new``, returning a mask of fully decoded rows and their (row, sign, digest)."""
    tables = old.copy()
    tables["count"] -= new["count"]
    tables["digests"] ^= new["digests"]
    tables["checks"] ^= new["checks"]
    n_cells = tables.shape[1]
    cells = tables.reshape(-1)
    indices = np.arange(len(cells))
    entry_batches = [_EMPTY_ENTRIES]
    for _ in range(n_cells):
        indices = indices[np.abs(cells["count"][indices]) == 1]
        indices = indices[
            cells["checks"][indices] == _compute_checksums(cells["digests"][indices])
        ]
        if not len(indices):
            break
        # Deduplicate: a digest can occupy several pure cells but must be removed only once.
        indices = indices[np.lexsort([cells["digests"][indices], indices // n_cells])]
        indices = indices[
            arrays.run_start_mask(indices // n_cells)
            | arrays.run_start_mask(cells["digests"][indices])
        ]
        rows = indices // n_cells
        signs = cells["count"][indices]
        digests = cells["digests"][indices]
        entry_batches.append(np.array([rows, signs, digests.view(np.int64)]))
        indices = _update_cells(tables, rows, digests, -signs)
    is_decoded = ~tables.view(np.uint8).any(axis=1)
    entries = np.hstack(entry_batches)
    return is_decoded, entries[:, is_decoded[entries[0]]]


def _compute_checksums(digests: np.ndarray) -> np.ndarray:
    return arrays.mix64(digests).astype(np.uint32)


def _build_difference_array(entries: np.ndarray, sizes: np.ndarray) -> pa.StructArray:
    rows, signs, digests = entries[:, np.lexsort([entries[2], entries[0]])]
    bounds = np.arange(len(sizes) + 1)
    removed, added = (
        arrays.list_array(digests[sign_mask], np.searchsorted(rows[sign_mask], bounds))
        for sign_mask in (signs > 0, signs < 0)
    )
    names = ["removed", "added", "n_cells"]
    return pa.StructArray.from_arrays(
        [removed, added, sizes], names, mask=pa.array(sizes == 0)
    )
