"""Read and write WARC files (ISO 28500), for which Spark has no built-in source or sink."""

import gzip
import io
import zlib
from collections.abc import Iterator

import pyarrow as pa

from epimart.llm.tasks.arrays import Batches
from epimart.tasks.files import TaskFiles, get_partition_name

_BATCH_BYTES = 8 << 20
_READ_BYTES = 1 << 20


def parse_header_fields(lines: list[bytes]) -> list[tuple[str, str]]:
    """Parse header lines into (name, value) pairs. Leading whitespace marks a continuation line."""
    fields = []
    for raw_line in lines:
        line = raw_line.decode(errors="replace")
        if line[:1] in (" ", "\t") and fields:
            fields[-1] = fields[-1][0], f"{fields[-1][1]} {line.strip()}"
        elif ":" in line:
            name, _, value = line.partition(":")
            fields.append((name.strip(), value.strip()))
    return fields


def read(batches: Batches, schema: pa.Schema) -> Batches:
    """Stream the records of each ``file`` in batches of bounded size."""
    files, rows, n_bytes = TaskFiles(), [], 0
    for batch in batches:
        for uri in batch["file"].to_pylist():
            with files.open(uri) as input_file:
                for record_no, record in enumerate(_records(input_file)):
                    rows.append({"file": uri, "record_no": record_no} | record)
                    if (
                        n_bytes := n_bytes + 1024 + len(record.get("block", b""))
                    ) > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)


def write(batches: Batches, folder: str, level: int) -> Batches:
    """Append each ``record`` as a separate gzip member to the task's file for its ``suffix``.

    Yields ``entry`` unchanged, with the ``file``, ``offset`` and ``length`` of that member.
    """
    with TaskFiles() as files:
        streams = {}
        for batch in batches:
            names = [
                f"{get_partition_name()}.{suffix}.gz"
                for suffix in batch["suffix"].to_pylist()
            ]
            offsets, lengths = [], []
            for name, record in zip(names, batch["record"]):
                if name not in streams:
                    files.create_folder(folder)
                    streams[name] = files.enter_context(files.create(folder, name))
                offsets.append(streams[name].tell())
                lengths.append(
                    streams[name].write(gzip.compress(record.as_py(), level, mtime=0))
                )
            yield pa.record_batch(
                {
                    "entry": batch["entry"],
                    "file": pa.array(names, pa.string()),
                    "offset": pa.array(offsets, pa.int64()),
                    "length": pa.array(lengths, pa.int64()),
                }
            )


def _records(input_file: pa.NativeFile) -> Iterator[dict]:
    """Yield the records of a plain or gzipped file, ending with an ``error`` if it is corrupt."""
    stream = io.BufferedReader(input_file, _READ_BYTES)
    if stream.peek(2)[:2] == b"\x1f\x8b":
        stream = gzip.GzipFile(fileobj=stream, mode="rb")
    try:
        while version_line := stream.readline(_READ_BYTES):
            if version_line.strip():
                yield _read_record(version_line, stream)
    except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as exc:
        yield {"error": str(exc)}


def _read_record(version_line: bytes, stream: io.BufferedIOBase) -> dict:
    if not version_line.startswith(b"WARC/"):
        raise ValueError("a record does not start with a WARC version")
    lines = []
    while (line := stream.readline()).strip():
        lines.append(line)
    headers = parse_header_fields(lines)
    length = next(
        (value for name, value in headers if name.lower() == "content-length"), ""
    )
    if not length.isdecimal():
        raise ValueError("a record has no Content-Length")
    chunks, remaining_bytes = [], int(length)
    while remaining_bytes:
        if not (chunk := stream.read(min(remaining_bytes, _READ_BYTES))):
            raise ValueError("the file ends inside a record")
        chunks.append(chunk)
        remaining_bytes -= len(chunk)
    return {"headers": headers, "block": b"".join(chunks)}
