"""Versioned Parquet tables with atomic commits."""

from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by
from pyspark.sql.types import StructType

from epimart.runtime import create_local_df, new_scratch_dir
from epimart.storage.files import Folder
from epimart.storage.journal import Journal


class ConcurrentModificationError(RuntimeError):
    """Raised when another writer modifies a table while an update is being prepared."""


@dataclass(frozen=True)
class Version:
    """A table version: immutable Parquet folders, relative to the warehouse, and their schema.

    If ``keys`` is set, the folders hold change records with a ``deleted`` flag, and the record with
    the highest ``position`` per key applies. ``base`` is the base path for discovering
    ``column=value`` partitions. ``where`` is a filter predicate applied on read.
    """

    folders: list[str]
    columns: dict[str, str]
    keys: list[str] | None = None
    base: str | None = None
    where: str | None = None

    def after(self, previous: "Version | None") -> "Version":
        """Return a version that appends this version's rows to ``previous``, if given."""
        return (
            replace(self, folders=[*previous.folders, *self.folders])
            if previous
            else self
        )

    def keyed_by(self, keys: list[str]) -> "Version":
        """Return a copy that is read as a changelog keyed by ``keys``."""
        return replace(self, keys=keys)


class Warehouse:
    """A folder of tables with a catalog that tracks the published version of each.

    :meth:`write` stages data without exposing it to readers, so it can be validated first.
    :meth:`publish` then updates any number of tables in one commit. A commit can also include
    metadata (``notes``), which lets a job record its progress atomically with its data.

    If ``location`` is omitted, a new warehouse is created in the session's shared folder.
    """

    def __init__(self, spark: SparkSession, location: str | None = None) -> None:
        self.spark = spark
        self.folder = Folder(spark, location or new_scratch_dir(spark))
        self._catalog = Journal(self.folder, "_catalog")

    def exists(self) -> bool:
        """Return whether anything has been published to this warehouse."""
        return bool(self._catalog.read())

    def write(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> Version:
        """Write an unpublished table version to a new folder under ``table``."""
        folder = self.folder.unused(table)
        df.write.parquet(self.folder.path(folder), partitionBy=partition_by)
        return Version([folder], dict(df.dtypes))

    def partitions(self, version: Version, by: str) -> dict[str, Version]:
        """Split a partitioned write into one version per partition, keyed by its string value."""
        (folder,), prefix = version.folders, f"{by}="
        columns = {name: dtype for name, dtype in version.columns.items() if name != by}
        return {
            name.removeprefix(prefix): Version([f"{folder}/{name}"], columns)
            for name in self.folder.children(folder)
            if name.startswith(prefix)
        }

    def publish(
        self,
        tables: Mapping[str, Version],
        notes: Mapping[str, Any] | None = None,
        expecting: Mapping[str, Version | None] | None = None,
    ) -> int:
        """Atomically commit the table versions and metadata, and return the commit number.

        For optimistic concurrency control, ``expecting`` holds the versions that the new ones were
        derived from. Raises :class:`ConcurrentModificationError` if any is no longer current.
        """

        def update_catalog(catalog: dict) -> dict:
            for table, expected_version in (expecting or {}).items():
                if _get_published_version(catalog, table) != expected_version:
                    raise ConcurrentModificationError(
                        f"{table} was changed by another writer"
                    )
            return {
                "tables": catalog.get("tables", {})
                | {t: asdict(v) for t, v in tables.items()},
                "notes": catalog.get("notes", {}) | dict(notes or {}),
            }

        return self._catalog.update(update_catalog)

    def replace(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Write and publish a table, and return the stored rows. ``df`` may read from the table."""
        version = self.write(table, df, partition_by)
        self.publish({table: version})
        return self.scan(version)

    def version(self, table: str, commit: int | None = None) -> Version | None:
        """Return the table's version as of ``commit`` (default: latest), or None if unpublished."""
        return _get_published_version(self._catalog.read(commit), table)

    def note(self, key: str, default: Any = None) -> Any:
        """Return the latest metadata value committed under ``key``."""
        return self.notes().get(key, default)

    def notes(self) -> dict[str, Any]:
        """Return the latest value of every metadata key."""
        return self._catalog.read().get("notes", {})

    def scan(self, version: Version) -> DataFrame:
        """Read a table version, whether or not it has been published."""
        paths = [self.folder.path(folder) for folder in version.folders]
        schema = ", ".join(
            f"`{name}` {dtype}" for name, dtype in version.columns.items()
        )
        options = {"basePath": self.folder.path(version.base)} if version.base else {}
        df = self.spark.read.schema(schema).options(**options).parquet(*paths)
        if df.columns != list(version.columns):
            df = df.select(*version.columns)
        if version.where:
            df = df.filter(version.where)
        if version.keys is None:
            return df
        if len(paths) > 1:
            value_cols = [name for name in df.columns if name not in version.keys]
            latest_values = [
                max_by(name, "position").alias(name) for name in value_cols
            ]
            df = df.groupBy(version.keys).agg(*latest_values).select(df.columns)
        return df.filter(~col("deleted")).drop("deleted", "position")

    def read(self, table: str, commit: int | None = None) -> DataFrame:
        """Read a published table as of ``commit`` (default: latest)."""
        version = self.version(table, commit)
        if version is None:
            raise LookupError(f"table {table} has not been published")
        return self.scan(version)

    def read_or_empty(self, table: str, schema: StructType) -> DataFrame:
        """Read a table, or return an empty DataFrame with ``schema`` if it is unpublished."""
        version = self.version(table)
        return (
            self.scan(version) if version else create_local_df(self.spark, [], schema)
        )

    def register_views(self) -> list[str]:
        """Register all published tables as temp views as of one commit, and return their names."""
        catalog = self._catalog.read()
        tables = sorted(catalog.get("tables", {}))
        for table in tables:
            self.scan(_get_published_version(catalog, table)).createOrReplaceTempView(
                table
            )
        return tables


def _get_published_version(catalog: dict, table: str) -> Version | None:
    entry = catalog.get("tables", {}).get(table)
    return Version(**entry) if entry else None
