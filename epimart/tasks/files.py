"""Binary files on shared storage, as tasks read and write them.

Every file is written under a hidden name and then moved to a name that follows from its content or
its partition, so a retried or speculative task leaves the same files as a single attempt.
"""

import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext


class TaskFiles(ExitStack):
    """The files of one task, by URI. Leaving the ``with`` block completes those it has entered."""

    def __init__(self) -> None:
        super().__init__()
        self._roots: dict[str, tuple[fs.FileSystem, str]] = {}

    def open(self, uri: str) -> pa.NativeFile:
        """A file's bytes as they are stored."""
        system, path = self._locate(uri)
        return system.open_input_stream(path, compression=None)

    def create_folder(self, uri: str) -> None:
        """Create a folder and its parents."""
        system, path = self._locate(uri)
        system.create_dir(path)

    @contextmanager
    def create(self, folder: str, name: str) -> Iterator[pa.NativeFile]:
        """A file that appears whole, or not at all if the block raises."""
        system, path = self._locate(folder)
        partial = f"{path}/.{uuid.uuid4().hex}"
        file = system.open_output_stream(partial, compression=None)
        try:
            with file:
                yield file
        except BaseException:
            system.delete_file(partial)
            raise
        system.move(partial, f"{path}/{name}")

    def _locate(self, uri: str) -> tuple[fs.FileSystem, str]:
        scheme, authority, path, _, _ = urlsplit(uri)
        root = f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
        if root not in self._roots:
            self._roots[root] = fs.FileSystem.from_uri(root)
        system, base = self._roots[root]
        return system, base.rstrip("/") + unquote(path)


def get_partition_name() -> str:
    """A name that all attempts of the running task share."""
    return f"part-{TaskContext.get().partitionId():05d}"
