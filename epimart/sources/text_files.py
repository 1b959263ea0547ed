"""Splittable scans of line-delimited text files."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, xxhash64

from epimart.tasks.line_files import MARKED_SUFFIX, restore_marks

_MARKED_FILE_PATTERN = rf"{re.escape(MARKED_SUFFIX)}(/[^/]+|\.ndjson)$"
_HEADER_PART_PATTERN = rf"/first_line=1({re.escape(MARKED_SUFFIX)})?/[^/]+$"


def scan_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read all lines under ``paths``, including blank ones, with LF as the only line separator."""
    return spark.read.text(paths, lineSep="\n", recursiveFileLookup=True)


def read_lines(spark: SparkSession, path: str, skip_headers: bool = False) -> DataFrame:
    """Read each line of the landed files under ``path`` into ``line_text``, exactly as delivered.

    Headers are landed as separate part files, so they are skipped by file pruning. Spark's CSV
    reader is unsuitable because it drops blank lines, which must fail the load here. Only the rare
    files that start with a byte order mark (BOM) go through Python, to restore the BOM.
    """
    file_path = col("_metadata.file_path")
    offset = col("_metadata.file_block_start")
    lines = scan_text(spark, path)
    bom_files = [
        name for name in lines.inputFiles() if re.search(_MARKED_FILE_PATTERN, name)
    ]
    if skip_headers:
        lines = lines.filter(~file_path.rlike(_HEADER_PART_PATTERN))
        bom_files = [
            name for name in bom_files if not re.search(_HEADER_PART_PATTERN, name)
        ]
    if not bom_files:
        return lines.toDF("line_text")

    bom_stripped = lines.filter(file_path.rlike(_MARKED_FILE_PATTERN)).select(
        col("value").cast("binary").alias("line"),
        xxhash64(file_path, offset).alias("split_id"),
        (offset == 0).alias("opens_file"),
    )
    bom_restored = bom_stripped.mapInArrow(restore_marks, "line binary").selectExpr(
        "string(line)"
    )
    return (
        lines.filter(~file_path.rlike(_MARKED_FILE_PATTERN))
        .union(bom_restored)
        .toDF("line_text")
    )
