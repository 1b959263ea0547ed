"""Readers that load raw downloaded files into the source table schemas."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    regexp_substr,
    replace,
    substring_index,
    try_url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from epimart.functions.conversions import iso_date
from epimart.functions.measures import running_sum
from epimart.runtime import materialize
from epimart.schemas import DISTRICT_SHEET
from epimart.sources.district_sheet import DISTRICT_SHEET_NO
from epimart.sources.text_files import scan_text
from epimart.tasks.line_files import open_with_mark


def read_sheet_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the workbook's district sheet from a single CSV export containing all of its rows.

    In multiline mode a single task reads the file in order, so the monotonically increasing id
    gives the row number.
    """
    csv_schema = StructType(
        [field for field in DISTRICT_SHEET if not field.name.endswith("_no")]
    )
    return spark.read.csv(path, csv_schema, escape='"', multiLine=True).select(
        lit(DISTRICT_SHEET_NO).cast("bigint").alias("sheet_no"),
        (monotonically_increasing_id() + 1).alias("row_no"),
        "*",
    )


def read_saved_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read the saved download pages, one row per page."""
    file_path = col("_metadata.file_path")
    pages = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    return pages.select(xxhash64(file_path), file_path, "value").toDF(
        "page_id", "url", "html"
    )


def list_mirrored_archives(spark: SparkSession, folder: str) -> DataFrame:
    """``url``, ``stored_bytes`` and ``path`` of the archives in ``case_archives/<host>/<path>``.

    No file is opened. A mirror does not record the scheme, so the url is given as https.
    """
    file_path = col("_metadata.file_path")
    url = concat(
        lit("https://"), _url_decode(substring_index(file_path, "/case_archives/", -1))
    )
    files = _list_files(spark, folder)
    return files.select(url, "length", file_path).toDF("url", "stored_bytes", "path")


def normalize_mirror_url(url: Column) -> Column:
    """Strip the scheme and percent-decode a URL to match its path in the mirror."""
    return _url_decode(regexp_replace(url, "(?i)^https?://", ""))


def list_dated_files(
    spark: SparkSession, folder: str, days: Sequence[dt.date]
) -> DataFrame:
    """List ``snapshot_date``, ``file_no`` and ``path`` for files named with a date in ``days``."""
    files = _list_files(spark, folder).filter(_date_from_file_name().isin(*days))
    return files.select(*_file_key_columns(), col("_metadata.file_path").alias("path"))


def read_dated_lines(
    spark: SparkSession, folder: str, days: Sequence[dt.date] | None = None
) -> DataFrame:
    """Read numbered lines from files named with a snapshot date, optionally filtered to ``days``.

    Large files are split across tasks. Each task numbers the lines in its split, and the line
    counts of earlier splits give the offset within the file. The lines are checkpointed because a
    second scan could produce different splits if the cluster is resized.
    """
    split_start = col("_metadata.file_block_start")
    lines = materialize(
        scan_text(spark, folder)
        .filter(
            _date_from_file_name().isNotNull()
            if days is None
            else _date_from_file_name().isin(*days)
        )
        .select(
            *_file_key_columns(),
            split_start.alias("split"),
            monotonically_increasing_id().alias("id"),
            col("value").alias("line_text"),
        )
    )
    split_stats = lines.groupBy("file_no", "split").agg(
        count("*").alias("n_lines"), F.max("id").alias("last_id")
    )
    paths = _list_files(spark, folder).select(
        *_file_key_columns(), "_metadata.file_path"
    )
    last_line_no = running_sum(
        "n_lines", Window.partitionBy("file_no").orderBy("split")
    )
    has_bom = arrow_udf(open_with_mark, "boolean")
    offsets = split_stats.join(paths, "file_no").select(
        "file_no",
        "split",
        (last_line_no - col("last_id")).alias("offset"),
        has_bom(when(col("split") == 0, col("file_path"))).alias("is_marked"),
    )
    line_no = col("id") + col("offset")
    bom_prefix = when(
        col("is_marked") & (line_no == 1), "\N{BYTE ORDER MARK}"
    ).otherwise("")
    return lines.join(offsets, ["file_no", "split"]).select(
        "snapshot_date",
        "file_no",
        line_no.alias("line_no"),
        concat(bom_prefix, "line_text").alias("line_text"),
    )


def _list_files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.load(folder, "binaryFile", recursiveFileLookup=True)


def _date_from_file_name() -> Column:
    return iso_date(
        regexp_substr("_metadata.file_name", lit("[0-9]{4}-[0-9]{2}-[0-9]{2}"))
    )


def _file_key_columns() -> list[Column]:
    return [
        _date_from_file_name().alias("snapshot_date"),
        xxhash64("_metadata.file_path").alias("file_no"),
    ]


def _url_decode(text: Column) -> Column:
    """Percent-decode ``text``, preserving plus signs. Malformed input is returned unchanged."""
    return coalesce(try_url_decode(replace(text, lit("+"), lit("%2B"))), text)
