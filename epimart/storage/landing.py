"""Landing zone that stores each raw snapshot under a date-based object key.

A key such as ``vaccination_data/2023-03-07.csv`` is a directory. Each source file is split into
consecutive, size-limited parts under ``file_no=N/first_line=K``, so that a very large file can be
written in parallel. A header is stored as a separate part, and a part that starts with a byte order
mark (BOM) gets the suffix ``.marked``.
"""

import datetime as dt
import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    count_if,
    first,
    floor,
    format_string,
    lit,
    octet_length,
    regexp_extract,
    when,
)

from epimart.runtime import cores, create_local_df
from epimart.schemas import columns
from epimart.sources.text_files import scan_text
from epimart.storage.files import Folder
from epimart.tasks.line_files import MARKED_SUFFIX, copy_in_parts

log = logging.getLogger(__name__)

_MANIFEST_SCHEMA = columns(
    object_key="string",
    snapshot_date="date",
    n_files="bigint",
    n_lines="bigint",
    n_bytes="bigint",
)


@dataclass(frozen=True)
class Feed:
    """Configuration of a daily snapshot feed: key format and lines per part (about 30 MB)."""

    prefix: str
    extension: str
    lines_per_part: int
    has_header: bool = False

    def key(self, snapshot_date: dt.date) -> str:
        """Return the object key of a snapshot, relative to the landing zone."""
        return f"{self.prefix}/{snapshot_date}.{self.extension}"

    def place(self, lines_df: DataFrame) -> DataFrame:
        """Add the ``object_key`` and ``part_no`` columns; ``part_no`` is null for header lines."""
        date_str = col("snapshot_date").cast("string")
        key = concat(lit(f"{self.prefix}/"), date_str, lit(f".{self.extension}"))
        part_no = floor((col("line_no") - 1) / self.lines_per_part)
        if self.has_header:
            part_no = when(col("line_no") != 1, part_no)
        return lines_df.withColumns({"object_key": key, "part_no": part_no})


CASE_FEED = Feed("case_data", "ndjson", lines_per_part=60_000)
VACCINATION_FEED = Feed(
    "vaccination_data", "csv", lines_per_part=1_000_000, has_header=True
)


def land_lines(
    store: Folder, sources: Mapping[Feed, DataFrame], dry_run: bool = False
) -> list[str]:
    """Write all snapshots in the source DataFrames in a single job and return their keys.

    Matching keys are overwritten and all others are unchanged. A dry run returns the keys without
    writing anything.
    """
    lines_df = _union_with_object_keys(sources)
    if dry_run:
        keys = sorted(
            row.object_key for row in lines_df.select("object_key").distinct().collect()
        )
        log.info("dry run; would write %s", ", ".join(map(store.path, keys)))
        return keys

    staging_dir = store.draft()
    n_parts = sum(df.count() / feed.lines_per_part for feed, df in sources.items())
    _write_parts(lines_df, store.path(staging_dir), math.ceil(n_parts))
    keys = []
    for name in store.children(staging_dir):
        if name.startswith("object_key="):
            keys.append(name.removeprefix("object_key=").replace("%2F", "/"))
            store.swap_in(f"{staging_dir}/{name}", keys[-1])
    return keys


def land_files(
    store: Folder, feed: Feed, files_df: DataFrame, part_bytes: int = 32 << 20
) -> tuple[list[str], dict[dt.date, int]]:
    """Copy downloaded files to their snapshot keys, each in a single task and without a shuffle.

    ``files_df`` has one row per file with ``snapshot_date``, ``file_no`` and ``path``. Snapshots
    with a corrupt file are skipped. Returns the keys written and the number of corrupt files per
    skipped snapshot.
    """
    staging_dir = store.draft()
    subpath = format_string(
        "/%s/file_no=%s", col("snapshot_date").cast("string"), "file_no"
    )
    copy_results_df = files_df.withColumn(
        "target", concat(lit(store.uri(staging_dir)), subpath)
    ).mapInArrow(
        partial(copy_in_parts, has_header=feed.has_header, part_bytes=part_bytes),
        "snapshot_date date, n_lines bigint, damaged boolean",
    )
    keys, corrupt_counts = [], {}
    snapshot_stats_df = copy_results_df.groupBy("snapshot_date").agg(
        F.sum("n_lines"), count_if("damaged")
    )
    for snapshot_date, n_lines, n_corrupt in sorted(snapshot_stats_df.collect()):
        if n_corrupt:
            corrupt_counts[snapshot_date] = n_corrupt
        elif n_lines:
            keys.append(feed.key(snapshot_date))
            store.swap_in(f"{staging_dir}/{snapshot_date}", keys[-1])
    return keys, corrupt_counts


def build_planned_manifest(sources: Mapping[Feed, DataFrame]) -> DataFrame:
    """Return the file, line and byte counts per key that landing ``sources`` would write."""
    by_file = _union_with_object_keys(sources).groupBy(
        "object_key", "snapshot_date", "file_no"
    )
    n_bytes = F.sum(octet_length("line_text") + 1)
    return _aggregate_by_object_key(
        by_file.agg(count("*").alias("n_lines"), n_bytes.alias("n_bytes"))
    )


def build_stored_manifest(
    spark: SparkSession, store: Folder, keys: list[str]
) -> DataFrame:
    """Return the file, line and byte counts per key, computed from the stored files."""
    if not keys:
        return create_local_df(spark, [], _MANIFEST_SCHEMA)
    lines_df = scan_text(spark, [store.path(key) for key in keys])
    parts_df = lines_df.groupBy("_metadata.file_path", "_metadata.file_size").count()
    path_pattern = r"([^/]+/([^/]+)\.\w+)/file_no=([^/]+)/first_line=[^/]+/[^/]+$"
    return _aggregate_by_object_key(
        parts_df.select(
            regexp_extract("file_path", path_pattern, 1).alias("object_key"),
            regexp_extract("file_path", path_pattern, 2)
            .cast("date")
            .alias("snapshot_date"),
            regexp_extract("file_path", path_pattern, 3).alias("file_no"),
            col("count").alias("n_lines"),
            col("file_size").alias("n_bytes"),
        )
    )


def _write_parts(lines_df: DataFrame, path: str, n_full_parts: int) -> None:
    file_cols = ["object_key", "file_no"]
    # Use more partitions than parts or cores so two large parts rarely hash to the same task.
    repartitioned_df = lines_df.repartition(
        2 * max(cores(lines_df), n_full_parts), *file_cols, "part_no"
    )
    part_window = Window.partitionBy(*file_cols, "part_no").orderBy("line_no")
    bom_suffix = when(
        col("line_text").startswith("\N{BYTE ORDER MARK}"), MARKED_SUFFIX
    ).otherwise("")
    first_line = concat(
        first("line_no").over(part_window).cast("string"),
        first(bom_suffix).over(part_window),
    )
    partition_cols = [*file_cols, "first_line"]
    sorted_df = repartitioned_df.withColumn(
        "first_line", first_line
    ).sortWithinPartitions(*partition_cols, "line_no")
    sorted_df.select(*partition_cols, "line_text").write.partitionBy(
        *partition_cols
    ).text(path, lineSep="\n")


def _union_with_object_keys(sources: Mapping[Feed, DataFrame]) -> DataFrame:
    if not sources:
        raise ValueError("name at least one source of snapshot lines")
    return reduce(
        DataFrame.unionByName, (feed.place(df) for feed, df in sources.items())
    )


def _aggregate_by_object_key(parts_df: DataFrame) -> DataFrame:
    return parts_df.groupBy("object_key", "snapshot_date").agg(
        count_distinct("file_no").alias("n_files"),
        F.sum("n_lines").alias("n_lines"),
        F.sum("n_bytes").alias("n_bytes"),
    )
