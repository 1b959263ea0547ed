"""Reader for the source tables in a delivery directory."""

import datetime as dt
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length

from epimart import schemas
from epimart.runtime import count_input_splits
from epimart.sources import downloads
from epimart.sources.archives import repartition_by_size, save_archives
from epimart.storage.files import Folder

TABLES = {
    "staging_cases": schemas.STAGING_CASES,
    "staging_vaccinations": schemas.STAGING_VACCINATIONS,
    "district_sheet": schemas.DISTRICT_SHEET,
    "case_history": schemas.CASE_HISTORY,
    "vaccination_history": schemas.VACCINATION_HISTORY,
    "case_lines": schemas.SNAPSHOT_LINES,
    "vaccination_lines": schemas.SNAPSHOT_LINES,
    "index_pages": schemas.INDEX_PAGES,
    "case_archives": schemas.CASE_ARCHIVES,
}

_ARCHIVES_TABLE = "case_archives"
_DOWNLOAD_READERS = {
    "district_sheet": downloads.read_sheet_export,
    "case_lines": downloads.read_dated_lines,
    "vaccination_lines": downloads.read_dated_lines,
    "index_pages": downloads.read_saved_pages,
}


class DeliveryReader:
    """Reader for source tables stored as Parquet files or directories named ``<table>.parquet``.

    A raw table may instead be a ``<table>`` directory containing the downloaded files.
    With ``release_copies``, files written by :meth:`archive_files` are deleted after use.
    """

    def __init__(
        self, spark: SparkSession, location: str, release_copies: bool = False
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, location)
        self._release_copies = release_copies

    def path(self, table: str) -> str:
        """Return the table's Parquet path."""
        return self._folder.path(f"{table}.parquet")

    def has(self, table: str) -> bool:
        """Return whether the table exists as Parquet or as downloaded files."""
        return self._is_downloaded(table) or self._folder.exists(f"{table}.parquet")

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema, avoiding a schema inference job."""
        if table in _DOWNLOAD_READERS and self._is_downloaded(table):
            df = _DOWNLOAD_READERS[table](self.spark, self._folder.path(table))
            return df.select(TABLES[table].names)
        return self.spark.read.schema(TABLES[table]).parquet(self.path(table))

    def stream(self, table: str, files_per_batch: int) -> DataFrame:
        """Stream a Parquet table's existing and newly arriving files, oldest first."""
        name = f"{table}.parquet"
        # The file source requires a directory or a glob, so wrap a single file in a glob.
        path = self._folder.path(f"{{{name}}}" if self._folder.is_file(name) else name)
        # The default maxFileAge would skip files that arrive with a timestamp over a week old.
        reader = self.spark.readStream.schema(TABLES[table]).option(
            "maxFileAge", "36500d"
        )
        return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)

    def lines_of(self, table: str, snapshot_dates: Sequence[dt.date]) -> DataFrame:
        """Read the lines for the given snapshot dates without scanning other snapshots."""
        if self._is_downloaded(table):
            return downloads.read_dated_lines(
                self.spark, self._folder.path(table), snapshot_dates
            )
        return self.read(table).filter(col("snapshot_date").isin(*snapshot_dates))

    def files_of(
        self, table: str, snapshot_dates: Sequence[dt.date]
    ) -> DataFrame | None:
        """List the downloaded files for the given snapshots, or return None for a Parquet table."""
        if not self._is_downloaded(table):
            return None
        return downloads.list_dated_files(
            self.spark, self._folder.path(table), snapshot_dates
        )

    def archives(self) -> DataFrame:
        """Return each case archive's ``url``, ``stored_bytes`` and ``path`` or ``payload``."""
        if self._is_downloaded(_ARCHIVES_TABLE):
            return downloads.list_mirrored_archives(
                self.spark, self._folder.path(_ARCHIVES_TABLE)
            )
        size = octet_length("payload").cast("bigint")
        return self.read(_ARCHIVES_TABLE).select(
            "url", size.alias("stored_bytes"), "payload"
        )

    def archive_address(self, url: Column) -> Column:
        """Return the join key used to match link URLs to archive URLs."""
        return (
            downloads.normalize_mirror_url(url)
            if self._is_downloaded(_ARCHIVES_TABLE)
            else url
        )

    @contextmanager
    def archive_files(
        self, store: Folder, links: DataFrame | None = None, where: Column | None = None
    ) -> Iterator[DataFrame]:
        """Yield the case archives' ``url`` and ``path``, balanced across partitions by size.

        If given, ``links`` is inner-joined to the archives by ``url``, and ``where`` filters the
        archives before that join. Archives delivered as binary payloads are first written to files
        in ``store``.
        """
        archives = self.archives()
        files = archives if where is None else archives.filter(where)
        if links is not None:
            join_key = self.archive_address(col("url"))
            files = files.withColumn("address", join_key).drop("url")
            files = files.join(links.withColumn("address", join_key), "address").drop(
                "address"
            )
        with store.own_folder(_ARCHIVES_TABLE, self._release_copies) as scratch_dir:
            if "payload" in files.columns:
                files = save_archives(files, store.uri(scratch_dir))
            yield repartition_by_size(files, count_input_splits(archives))

    def _is_downloaded(self, table: str) -> bool:
        return table in (*_DOWNLOAD_READERS, _ARCHIVES_TABLE) and self._folder.exists(
            table
        )
