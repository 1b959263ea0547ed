"""Write and decompress xz files; Spark has neither a binary file sink nor an xz codec."""

import hashlib
import lzma
from codecs import BOM_UTF8
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa

from epimart.tasks.files import TaskFiles, get_partition_name
from epimart.tasks.line_files import MARKED_SUFFIX

CHUNK_BYTES = 1 << 16

Batches = Iterator[pa.RecordBatch]


def save(batches: Batches, folder: str, schema: pa.Schema) -> Batches:
    """Write each row's ``payload`` to a file under ``folder`` and replace it with its ``path``."""
    # Use one folder per partition to avoid contention on a single directory.
    files = TaskFiles()
    partition_folder = f"{folder}/{get_partition_name()}"
    files.create_folder(partition_folder)
    for batch in batches:
        rows = batch.drop_columns("payload").to_pylist()
        for row, payload in zip(rows, batch["payload"]):
            name = f"{_hash_url(row['url'])}.xz"
            with files.create(partition_folder, name) as file:
                file.write(payload.as_buffer())
            row["path"] = f"{partition_folder}/{name}"
        yield pa.RecordBatch.from_pylist(rows, schema)


def unpack(batches: Batches, schema: pa.Schema, bundle_chunks: int) -> Batches:
    """Decompress the file at each row's ``path`` into its ``target`` folder and yield its metadata.

    Content with fewer than ``bundle_chunks`` chunks is buffered until decompression succeeds, then
    appended to the task's bundle file. Larger content is streamed to a separate file, as is content
    that starts with a byte order mark (BOM), which is recorded in the file name.
    """
    with _BundleWriterPool() as files:
        for batch in batches:
            rows = [
                row | _unpack_archive(files, row, bundle_chunks)
                for row in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)


def split_lines(batches: Batches) -> Batches:
    """Yield ``url``, ``line_no`` and ``line`` per archive line; a null line marks corruption.

    Archives are streamed from ``path`` if that column exists, and read from ``payload`` otherwise.
    """
    files = TaskFiles()
    for batch in batches:
        if "path" in batch.schema.names:
            sources = map(files.open, batch["path"].to_pylist())
        else:
            sources = (
                pa.BufferReader(payload.as_buffer()) for payload in batch["payload"]
            )
        for url, source in zip(batch["url"], sources):
            with source:
                yield from _iter_numbered_line_batches(url, source)


def _iter_numbered_line_batches(url: pa.Scalar, source: pa.NativeFile) -> Batches:
    line_offset = 0
    for lines in _iter_line_chunks(source):
        yield pa.record_batch(
            {
                "url": pa.repeat(url, len(lines)),
                "line_no": np.arange(len(lines)) + line_offset + 1,
                "line": pa.array(lines, pa.binary()),
            }
        )
        line_offset += len(lines)


@dataclass
class _BundleWriter:
    """An open output file that combines the lines of multiple small archives."""

    name: str
    file: pa.NativeFile
    n_lines: int = 0


class _BundleWriterPool(TaskFiles):
    """Task file access that keeps one bundle writer open per folder until the task ends."""

    def __init__(self) -> None:
        super().__init__()
        self._bundles: dict[str, _BundleWriter] = {}

    def bundle(self, folder: str) -> _BundleWriter:
        if folder not in self._bundles:
            name = f"{get_partition_name()}.ndjson"
            self._bundles[folder] = _BundleWriter(
                name, self.enter_context(self.create(folder, name))
            )
        return self._bundles[folder]


class _ContentStats:
    """Running byte count, line count and checksum for a stream of chunks."""

    def __init__(self) -> None:
        self.digest = hashlib.sha256()
        self.n_bytes = 0
        self.line_feeds = 0
        self.open_line = False

    def add(self, chunk: bytes) -> bytes:
        self.digest.update(chunk)
        self.n_bytes += len(chunk)
        self.line_feeds += chunk.count(b"\n")
        self.open_line = not chunk.endswith(b"\n")
        return chunk

    @property
    def n_lines(self) -> int:
        return self.line_feeds + self.open_line


def _unpack_archive(
    files: _BundleWriterPool, archive: dict, bundle_chunks: int
) -> dict:
    stats = _ContentStats()
    try:
        with files.open(archive["path"]) as source:
            chunks = map(stats.add, _decompress(source))
            buffered_chunks = list(islice(chunks, bundle_chunks))
            has_bom = b"".join(buffered_chunks[: len(BOM_UTF8)]).startswith(BOM_UTF8)
            if len(buffered_chunks) < bundle_chunks and not has_bom:
                bundle = files.bundle(archive["target"])
                bundle.file.writelines([*buffered_chunks, b"\n" * stats.open_line])
                name, first_line = bundle.name, bundle.n_lines + 1
                bundle.n_lines += stats.n_lines
            else:
                name, first_line = (
                    f"{_hash_url(archive['url'])}{MARKED_SUFFIX * has_bom}.ndjson",
                    1,
                )
                with files.create(archive["target"], name) as file:
                    file.writelines(chain(buffered_chunks, chunks))
                    file.write(b"\n" * stats.open_line)
    except lzma.LZMAError:
        return {"status": "damaged"}
    return {
        "status": "ok",
        "n_bytes": stats.n_bytes,
        "n_lines": stats.n_lines,
        "content_sha256": stats.digest.hexdigest(),
        "lines_file": name,
        "first_line": first_line,
    }


def _iter_line_chunks(source: pa.NativeFile) -> Iterator[list[bytes | None]]:
    """Yield the lines completed by each chunk, ending with ``[None]`` if the archive is corrupt."""
    line_buffer = []
    try:
        for chunk in _decompress(source):
            *lines, remainder = chunk.split(b"\n")
            if lines:
                yield [b"".join([*line_buffer, lines[0]]), *lines[1:]]
                line_buffer = []
            line_buffer.append(remainder)
    except lzma.LZMAError:
        yield [None]
    else:
        if any(line_buffer):
            yield [b"".join(line_buffer)]


def _decompress(source: pa.NativeFile) -> Iterator[bytes]:
    """Decompress one or more complete xz streams into non-empty chunks of bounded size.

    Raises an error on a corrupt second stream, which ``lzma.open`` would silently ignore.
    """
    decompressor = lzma.LZMADecompressor(lzma.FORMAT_XZ)
    while True:
        data = b""
        if decompressor.eof:
            if not (data := decompressor.unused_data or source.read(CHUNK_BYTES)):
                return
            decompressor = lzma.LZMADecompressor(lzma.FORMAT_XZ)
        elif decompressor.needs_input and not (data := source.read(CHUNK_BYTES)):
            raise lzma.LZMAError("the archive ends inside a stream")
        if chunk := decompressor.decompress(data, CHUNK_BYTES):
            yield chunk


def _hash_url(url: str) -> str:
    return hashlib.sha256(url.encode()).hexdigest()
