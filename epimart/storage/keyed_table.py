"""Upserts and deletes by key on a warehouse table."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from epimart.runtime import create_local_df
from epimart.storage.warehouse import Version, Warehouse


class KeyedTable:
    """A merge-on-read table that is updated incrementally by writing only changed rows.

    Changes arrive at increasing positions, such as streaming batch ids. Each change set is appended
    as a new Parquet directory, and :meth:`Warehouse.scan` resolves the latest change for each key.
    The position is committed atomically with the directory, so replays are idempotent. The table
    is compacted into a single directory once it exceeds ``max_folders``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        max_folders: int = 16,
    ) -> None:
        self._warehouse = warehouse
        self.name = name
        self._schema = schema
        self._keys = list(keys)
        self._max_folders = max_folders
        self._version = warehouse.version(name)
        if self._version and self._version.keys != self._keys:
            raise ValueError(
                f"{name} exists and is not maintained by the key {self._keys}"
            )
        self.position: int | None = warehouse.note(f"{name}.position")

    def read(self) -> DataFrame:
        """Return the table's current rows."""
        if self._version is None:
            return create_local_df(self._warehouse.spark, [], self._schema)
        return self._warehouse.scan(self._version)

    def has_applied(self, position: int) -> bool:
        """Return whether the changes at ``position`` have already been committed."""
        return self.position is not None and position <= self.position

    def apply(
        self,
        changes: DataFrame,
        position: int,
        along_with: Mapping[str, Version] | None = None,
    ) -> None:
        """Apply ``changes``: one row per key, with the table's columns and a ``deleted`` flag.

        ``along_with`` holds versions of other tables to publish in the same commit.
        """
        if not self.has_applied(position):
            change_log = self._stored_form(
                changes.withColumn("position", lit(position))
            )
            self._commit(
                self._warehouse.write(self.name, change_log),
                position,
                along_with or {},
                {},
            )
            self._fold_if_due()

    def apply_each(
        self, changes: DataFrame, metadata: Mapping[int, Mapping[str, Any]]
    ) -> None:
        """Write the changes for several positions in one job, then commit each position in order.

        ``changes`` must also have a ``position`` column. ``metadata`` maps every position to
        commit, including those without changes, to the metadata to publish with it.
        """
        change_log = self._stored_form(changes).withColumn("at", col("position"))
        partitions = self._warehouse.partitions(
            self._warehouse.write(self.name, change_log, "at"), "at"
        )
        for position in sorted(metadata):
            if not self.has_applied(position):
                self._commit(
                    partitions.get(str(position)), position, {}, metadata[position]
                )
        self._fold_if_due()

    def _stored_form(self, changes: DataFrame) -> DataFrame:
        typed_cols = [
            col(field.name).cast(field.dataType.simpleString())
            for field in self._schema
        ]
        return changes.select(*typed_cols, "deleted", col("position").cast("bigint"))

    def _commit(
        self,
        delta: Version | None,
        position: int,
        along_with: Mapping[str, Version],
        metadata: Mapping[str, Any],
    ) -> None:
        version = (
            delta.keyed_by(self._keys).after(self._version) if delta else self._version
        )
        self._warehouse.publish(
            {**along_with, self.name: version} if version else along_with,
            {**metadata, f"{self.name}.position": position},
            expecting={self.name: self._version},
        )
        self._version, self.position = version, position

    def _fold_if_due(self) -> None:
        if self._version and len(self._version.folders) > self._max_folders:
            metadata_cols = {"deleted": lit(False), "position": lit(self.position)}
            df = self.read().withColumns(metadata_cols)
            compacted = self._warehouse.write(
                self.name, self._stored_form(df)
            ).keyed_by(self._keys)
            self._warehouse.publish(
                {self.name: compacted}, expecting={self.name: self._version}
            )
            self._version = compacted
