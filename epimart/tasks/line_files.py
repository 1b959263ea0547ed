"""Copy line-delimited files to the landing zone, preserving byte order marks (BOMs).

Spark's line reader strips a BOM only at the start of a file. A leading BOM is therefore recorded in
the file's path, so that a line is validated the same way regardless of its position in a file.
"""

import bz2
import gzip
import io
import zlib
from codecs import BOM_UTF8
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from epimart.tasks.files import TaskFiles

MARKED_SUFFIX = ".marked"

Batches = Iterator[pa.RecordBatch]

_DECOMPRESSORS = {"gz": gzip.open, "bz2": bz2.open}


def copy_in_parts(batches: Batches, has_header: bool, part_bytes: int) -> Batches:
    """Copy the file at each ``path`` to its ``target`` folder, split at line boundaries.

    Yields each file's ``snapshot_date``, ``n_lines`` and a ``damaged`` flag for corrupt files.
    """
    files = TaskFiles()
    for batch in filter(len, batches):
        line_counts = [
            _copy_line_file(files, row, has_header, part_bytes)
            for row in batch.to_pylist()
        ]
        n_lines = pa.array(line_counts, pa.int64())
        columns = [batch["snapshot_date"], n_lines, n_lines.is_null()]
        yield pa.record_batch(columns, ["snapshot_date", "n_lines", "damaged"])


def open_with_mark(paths: pa.Array) -> pa.Array:
    """Return whether each file starts with a BOM; false for a null path."""
    files = TaskFiles()

    def read_prefix(path: str) -> bytes:
        with _opened(files, path) as reader:
            return reader.read(len(BOM_UTF8))

    has_bom = (
        bool(path) and read_prefix(path) == BOM_UTF8 for path in paths.to_pylist()
    )
    return pa.array(has_bom, pa.bool_())


def restore_marks(batches: Batches) -> Batches:
    """Prepend a BOM to the first ``line`` of each file split where ``opens_file`` is true.

    A task reads its splits sequentially, so a change in ``split_id`` marks the start of a split.
    """
    previous_split_id = None
    for batch in filter(len, batches):
        split_ids = batch["split_id"].to_numpy()
        is_split_start = np.concatenate(
            [[split_ids[0] != previous_split_id], split_ids[1:] != split_ids[:-1]]
        )
        previous_split_id = split_ids[-1]
        prefixes = pc.if_else(
            pc.and_(pa.array(is_split_start), batch["opens_file"]), BOM_UTF8, b""
        )
        yield pa.record_batch(
            {"line": pc.binary_join_element_wise(prefixes, batch["line"], b"")}
        )


def _copy_line_file(
    files: TaskFiles, row: dict, has_header: bool, part_bytes: int
) -> int | None:
    """Copy one file in parts and return its line count, or None if decompression fails."""
    n_lines = 0
    try:
        with _opened(files, row["path"]) as reader:
            read_size = 0 if has_header else part_bytes
            while part := reader.read(read_size) + reader.readline():
                part += b"" if part.endswith(b"\n") else b"\n"
                bom_suffix = MARKED_SUFFIX if part.startswith(BOM_UTF8) else ""
                files.create_folder(
                    folder := f"{row['target']}/first_line={n_lines + 1}{bom_suffix}"
                )
                with files.create(folder, "part-00000.txt") as file:
                    file.write(part)
                n_lines, read_size = n_lines + part.count(b"\n"), part_bytes
    except (EOFError, zlib.error, gzip.BadGzipFile):
        return None
    return n_lines


@contextmanager
def _opened(files: TaskFiles, path: str) -> Iterator[io.BufferedIOBase]:
    with files.open(path) as raw_stream:
        yield _DECOMPRESSORS.get(path.rpartition(".")[2], io.BufferedReader)(raw_stream)
