"""Bin packing of tokenized documents into fixed-capacity training sequences.

Spark aggregates the piece lengths into a histogram, from which :mod:`length_patterns` builds a plan
with a numbered slot for every piece of each length. Spark then numbers the pieces of each length
and joins them to their slots. This packs the corpus globally while collecting only the histogram to
the driver, and each task handles only a small fraction of the pieces of any length.
"""

import math
from collections import Counter
from functools import partial
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    expr,
    least,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from epimart.llm.frames import as_bytes, limit_arrow_batch_size, unpack_row
from epimart.llm.length_patterns import PackingPlan, build_packing_plan
from epimart.llm.tasks.token_pieces import cut, encoder
from epimart.llm.tasks.word_cache import WorkerSingleton
from epimart.runtime import create_local_df, materialize

# For larger capacities, lengths are quantized into coarser units to bound the size of the plan.
_MAX_SIZES = 1024
_PIECES_PER_SALT_BUCKET = 1_000_000
_MIN_SALT_BUCKETS = 256
_SLOT_RANGES_SCHEMA = (
    "size long, first_slot long, end_slot long, first_sequence long, per_sequence long"
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). Only a document's first piece can be shorter than the
    capacity. A null or empty text yields one piece containing ``end_id``, and rows with null or
    duplicate ids are processed normally. Long texts are not truncated, other columns are ignored,
    and empty input returns no rows.
    """
    limit_arrow_batch_size(docs.sparkSession)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encode = WorkerSingleton(
        docs.sparkSession.sparkContext, partial(encoder, tokenizer_json)
    )
    texts = docs.select("doc_id", as_bytes(col("text"))).toDF("doc_id", "text")
    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        partial(cut, encode=encode, capacity=capacity, end_id=end_id),
        f"doc_id {id_type}, piece int, start long, length long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Pack pieces into sequences, adding ``sequence_id`` and ``offset`` columns.

    Sequence ids start at 0, and each sequence's pieces are contiguous from offset 0, longest first.
    Ties are broken using ``doc_id`` and ``piece``, so packing is deterministic. Duplicate rows are
    packed separately. Raises ``ValueError`` unless every ``length`` is between 1 and ``capacity``.
    """
    tokens_per_unit = math.ceil(capacity / _MAX_SIZES)
    n_sizes = capacity // tokens_per_unit
    size = least(ceil(col("length") / tokens_per_unit), lit(n_sizes))
    size = when(col("length").between(1, capacity), size)
    sized_pieces = materialize(
        pieces.select(struct("*").alias("row"), size.alias("size"))
    )

    counts = dict(sized_pieces.groupBy("size").count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    histogram = np.array([counts.get(n, 0) for n in range(n_sizes + 1)])
    slot_ranges = _build_slot_ranges(pieces.sparkSession, build_packing_plan(histogram))

    n_salt_buckets = max(
        _MIN_SALT_BUCKETS, math.ceil(histogram.max() / _PIECES_PER_SALT_BUCKET)
    )
    packed = (
        _assign_slots(sized_pieces, n_salt_buckets)
        .join(broadcast(slot_ranges), "size")
        .filter((col("slot") >= col("first_slot")) & (col("slot") < col("end_slot")))
        .withColumn(
            "sequence_id", expr("first_sequence + (slot - first_slot) div per_sequence")
        )
    )
    offset_window = (
        Window.partitionBy("sequence_id")
        .orderBy(desc("row.length"), "slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = coalesce(F.sum("row.length").over(offset_window), lit(0))
    return unpack_row(packed, sequence_id=col("sequence_id"), offset=offset)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``.

    The offsets mark the boundaries needed to build attention masks during training.
    """
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _assign_slots(sized_pieces: DataFrame, n_salt_buckets: int) -> DataFrame:
    """Assign each row a zero-based ``slot`` number within its size.

    Nearly half of all pieces can be full length, so the size key is salted to avoid skew. A row's
    slot is its index within its salt bucket (``lane``) plus the row count of all earlier buckets.
    """
    key_columns = ["row.doc_id", "row.piece"]
    salted = sized_pieces.withColumn(
        "lane", pmod(xxhash64(*key_columns), lit(n_salt_buckets))
    )
    running_count = F.sum("count").over(Window.partitionBy("size").orderBy("lane"))
    bucket_offsets = (
        salted.groupBy("size", "lane")
        .count()
        .withColumn("before", running_count - col("count"))
    )
    index_in_bucket = (
        row_number().over(Window.partitionBy("size", "lane").orderBy(*key_columns)) - 1
    )
    return (
        salted.withColumn("place", index_in_bucket)
        .join(bucket_offsets, ["size", "lane"])
        .select("row", "size", (col("before") + col("place")).alias("slot"))
    )


def _build_slot_ranges(spark: SparkSession, plan: PackingPlan) -> DataFrame:
    """Build a lookup table from slot ranges to sequences, with one row per pattern and size."""
    ranges, n_slots, n_sequences = [], Counter(), 0
    for pattern, repeats in plan:
        for size, n_pieces in pattern.items():
            ranges.append(
                (
                    size,
                    n_slots[size],
                    n_slots[size] + n_pieces * repeats,
                    n_sequences,
                    n_pieces,
                )
            )
            n_slots[size] += n_pieces * repeats
        n_sequences += repeats
    return create_local_df(spark, ranges, StructType.fromDDL(_SLOT_RANGES_SCHEMA))
