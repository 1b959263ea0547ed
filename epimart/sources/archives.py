"""Parallel decompression of xz archives.

The xz format is not splittable, so each archive is processed by a single task. Archives of any size
are streamed in bounded chunks, and the output is splittable plain text.
"""

import math
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lit, pmod, row_number
from pyspark.sql.pandas.types import to_arrow_schema

from epimart.runtime import cores, repartition_for_parsing
from epimart.schemas import extend_schema
from epimart.tasks import xz_files

_LINES_PER_RUN = 10_000
_COMPRESSED_BYTES_PER_TASK = 4 << 20


def save_archives(archives: DataFrame, folder_uri: str) -> DataFrame:
    """Lazily write each ``payload`` to a file and replace the column with the file's ``path``."""
    schema = extend_schema(archives.drop("payload").schema, path="string")
    save_partition = partial(
        xz_files.save, folder=folder_uri, schema=to_arrow_schema(schema)
    )
    return archives.mapInArrow(save_partition, schema)


def repartition_by_size(files: DataFrame, n_lanes: int) -> DataFrame:
    """Balance archives by size across more partitions than there are cores.

    Files are hashed into ``n_lanes`` buckets, then assigned round-robin to each bucket's
    partitions, largest first.
    """
    n_lanes = max(1, n_lanes)
    tasks_per_bucket = 2 * math.ceil(cores(files) / n_lanes)
    bucket = pmod(F.hash("url"), lit(n_lanes))
    rank = row_number().over(
        Window.partitionBy(bucket).orderBy(desc("stored_bytes"), "url")
    )
    assigned = files.withColumn(
        "task", bucket * tasks_per_bucket + rank % tasks_per_bucket
    )
    return assigned.repartitionById(n_lanes * tasks_per_bucket, "task").drop(
        "task", "stored_bytes"
    )


def unpack_archives(
    files: DataFrame, target_uri: Column, bundle_below_bytes: int = 32 << 20
) -> DataFrame:
    """Lazily decompress each ``path`` into an existing directory.

    ``status`` is 'ok' if the archive consists of one or more complete xz streams that pass their
    integrity checks; these rows include the content's size, line count and checksum. Any other
    archive is marked 'damaged' and produces no lines.

    Each task bundles its small archives into one output file, because opening many small files
    costs more than parsing them. ``lines_file`` and ``first_line`` locate each archive's lines.
    """
    schema = extend_schema(
        files.drop("path").schema,
        status="string",
        n_bytes="bigint",
        n_lines="bigint",
        content_sha256="string",
        lines_file="string",
        first_line="bigint",
    )
    unpack_partition = partial(
        xz_files.unpack,
        schema=to_arrow_schema(schema),
        bundle_chunks=bundle_below_bytes // xz_files.CHUNK_BYTES,
    )
    # Sort so that an archive's line offset in its bundle is deterministic across task retries.
    sorted_files = files.sortWithinPartitions("url")
    return sorted_files.withColumn("target", target_uri).mapInArrow(
        unpack_partition, schema
    )


def read_archive_lines(
    archives: DataFrame, large_from_bytes: int = 1 << 20
) -> DataFrame:
    """Return ``url``, ``line_no`` and ``line_text`` for each readable line, without writing files.

    The last row of a corrupt archive has a null ``line_text``. Lines from small archives stay in
    the task that decompresses them. Lines from large archives are repartitioned in chunks so that
    they can be parsed in parallel.
    """

    def extract_lines(df: DataFrame) -> DataFrame:
        return df.mapInArrow(
            xz_files.split_lines, "url string, line_no bigint, line binary"
        )

    is_large = col("stored_bytes") >= large_from_bytes
    lines = extract_lines(repartition_for_parsing(archives.where(~is_large)))
    large_archives = archives.where(is_large)
    if large_bytes := large_archives.agg(F.sum("stored_bytes")).first()[0]:
        n_partitions = max(
            cores(archives), math.ceil(large_bytes / _COMPRESSED_BYTES_PER_TASK)
        )
        chunk_id = floor(col("line_no") / _LINES_PER_RUN)
        lines = lines.union(
            extract_lines(large_archives).repartition(n_partitions, "url", chunk_id)
        )
    return lines.select("url", "line_no", col("line").cast("string").alias("line_text"))
