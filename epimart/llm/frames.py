"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, struct, xxhash64

from epimart.functions.frames import alias_columns
from epimart.runtime import materialize_with_metrics

WHITE_SPACE = " \t\n\x0b\x0c\r"
BROADCAST_BYTES = 64 << 20
BATCH_BYTES = 4 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    Spark's default suits narrow rows. With full documents, each task would hold several copies of
    a 64 MB batch, all outside the JVM heap that executors are sized for.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return coalesce(col("text"), lit(""))


def as_bytes(text: Column) -> Column:
    """Cast text to non-null binary for executor-side code, without validating UTF-8."""
    return coalesce(text.cast("binary"), lit(b""))


def row_key() -> Column:
    """Build a compact key that identifies a document across scans, even with null or duplicate ids.

    Struct field comparison is null-safe, so the result works as a regular join key.
    """
    return struct(col("doc_id"), xxhash64(text_or_empty()).alias("text_hash"))


def materialize_and_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    rows, metrics = materialize_with_metrics(rows, n_rows=count(lit(1)))
    return rows, metrics["n_rows"]


def broadcast_if_small(rows: DataFrame, row_bytes: Column | int = 64) -> DataFrame:
    """Materialize the smaller side of a join and broadcast it if it fits in ``BROADCAST_BYTES``.

    Broadcasting avoids shuffling the other side, which usually holds the texts. Above the
    threshold, no join hint is added.
    """
    rows, metrics = materialize_with_metrics(rows, n_bytes=F.sum(lit(row_bytes)))
    return broadcast(rows) if (metrics["n_bytes"] or 0) <= BROADCAST_BYTES else rows


def unpack_row(rows: DataFrame, **added: Column) -> DataFrame:
    """Expand the ``row`` struct and append the ``added`` columns, replacing same-named fields.

    Operators wrap their input in this struct to avoid name collisions with intermediate columns.
    """
    replaced = set(map(str.lower, added))
    names = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in replaced
    ]
    combined = rows.select("row", struct(*alias_columns(added)).alias("added"))
    return combined.select(
        *(combined["row"][name].alias(name) for name in names), "added.*"
    )
