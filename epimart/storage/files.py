"""Metadata operations on any file system available through the session's Hadoop configuration."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on shared storage. Method arguments are paths relative to it."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._new_path(str(location))
        self._system = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._root = self._system.makeQualified(root).toString()

    def path(self, name: str) -> str:
        """Return the fully qualified path for use with Spark readers and writers."""
        return f"{self._root}/{name}"

    def uri(self, name: str) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._hadoop(name).toUri().toASCIIString()

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._hadoop(name))

    def is_file(self, name: str) -> bool:
        """Return whether an existing path is a file rather than a directory."""
        return self._system.getFileStatus(self._hadoop(name)).isFile()

    def children(self, name: str) -> list[str]:
        """List the sorted entry names of a small directory, e.g. one with an entry per snapshot."""
        entries = self._system.listStatus(self._hadoop(name))
        return sorted(entry.getPath().getName() for entry in entries)

    def create(self, name: str) -> str:
        """Create a directory and its parents, and return ``name``."""
        self._system.mkdirs(self._hadoop(name))
        return name

    def rename(self, name: str, new_name: str) -> bool:
        """Move a directory, creating the target's parents, and return whether it succeeded."""
        target = self._hadoop(new_name)
        self._system.mkdirs(target.getParent())
        return self._system.rename(self._hadoop(name), target)

    def unused(self, parent: str) -> str:
        """Return a unique path under ``parent``."""
        return f"{parent}/{uuid.uuid4().hex}"

    @contextmanager
    def own_folder(self, parent: str, delete_on_exit: bool) -> Iterator[str]:
        """Yield a unique path under ``parent``, optionally deleting that directory on exit."""
        name = self.unused(parent)
        try:
            yield name
        finally:
            if delete_on_exit:
                self._system.delete(self._hadoop(name), True)

    def draft(self) -> str:
        """Return a unique staging path to write to before calling :meth:`swap_in`."""
        return self.unused("drafts")

    def swap_in(self, staging_dir: str, name: str) -> None:
        """Rename ``staging_dir`` to ``name``, first moving any existing data to ``superseded``."""
        backup_moves = (
            [(name, self.unused(f"superseded/{name}"))] if self.exists(name) else []
        )
        for source, target in [*backup_moves, (staging_dir, name)]:
            if not self.rename(source, target):
                raise OSError(
                    f"could not move {self.path(source)} to {self.path(target)}"
                )

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._system.open(self._hadoop(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._system.create(self._hadoop(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _hadoop(self, name: str):
        return self._new_path(self.path(name))
