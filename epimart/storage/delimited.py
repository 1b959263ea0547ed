"""Lossless export and import of semicolon-delimited UTF-8 files with a header row."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from epimart.storage.files import Folder

_CSV_OPTIONS = {
    "sep": ";",
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_delimited(df: DataFrame, folder: Folder, key: str) -> str:
    """Write ``df`` under ``key``, replacing any existing files, and return the output path."""
    staging_dir = folder.draft()
    df.write.options(**_CSV_OPTIONS).csv(folder.path(staging_dir))
    folder.swap_in(staging_dir, key)
    return folder.path(key)


def read_delimited(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read fields into ``schema`` by position, ignoring header names; fail on malformed rows."""
    # With a null marker that never occurs, only an unquoted empty field is null and "" stays empty.
    reader = spark.read.options(
        **_CSV_OPTIONS, mode="FAILFAST", nullValue=uuid.uuid4().hex
    )
    return reader.csv(path, schema, multiLine=True, enforceSchema=True)
