"""Removal of lines that many documents repeat, in built-in functions only.

Lines travel as 128-bit hashes. These are range-partitioned and sorted by hash, document and
position, so that one pass over each run of equal hashes meets its first occurrence first. What
comes back is a compressed keep bitmap per document, which is then applied to the texts.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    bit_count,
    bit_or,
    bitwise_not,
    broadcast,
    btrim,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    dense_rank,
    desc,
    desc_nulls_last,
    first,
    flatten,
    getbit,
    isnull,
    length,
    lit,
    lower,
    map_from_entries,
    map_values,
    octet_length,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from epimart.functions.frames import let, with_computed_columns
from epimart.llm.frames import (
    WHITE_SPACE,
    broadcast_if_small,
    row_key,
    text_or_empty,
    unpack_row,
)
from epimart.runtime import materialize

_HASH_COLUMNS = ["high", "low"]
_WORD_BITS = 64
_KEEP_ALL = -1

# Runs are cut into slices if a sample shows them to be long. This only balances the tasks: a run
# that is not among the longest holds a tiny share of all lines, and is handled whole.
_SAMPLE_RATE = 1 / 32
_MIN_SAMPLED = 4
_MAX_HOT_KEYS = 65_536
_SALT_BUCKETS = 1 << 20


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Which lines stay, as ``doc`` and ``keep`` for each document that loses any.

    Texts are split at line feeds. A line's key is the line without ASCII white space at its ends
    and with A-Z lower-cased. A key of at least ``min_chars`` code points that occurs under at least
    ``min_documents`` ids stays only under the largest of them. Null is one id, and the smallest.

    ``doc`` is the document's :func:`row_key`. ``keep`` maps ``w`` to a 64-bit word whose bit ``b``
    says whether line ``64 * w + b`` stays; words in which all lines stay are left out.
    """
    occurrences = materialize(_get_line_occurrences(docs, min_chars))
    slice_no = when(isnull("run"), 0).otherwise(
        pmod(xxhash64("doc_id"), lit(_SALT_BUCKETS))
    )
    order = [desc_nulls_last("doc_id"), "position"]
    by_document = Window.partitionBy(*_HASH_COLUMNS, "slice").orderBy(order[0])
    whole = by_document.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run = _build_run_struct(first("doc_id").over(whole), F.max("doc_no").over(whole))
    dropped = (
        occurrences.join(
            broadcast(_aggregate_hot_keys(occurrences)), _HASH_COLUMNS, "left"
        )
        .withColumn("slice", slice_no)
        .repartitionByRange(*_HASH_COLUMNS, "slice")
        .sortWithinPartitions(*_HASH_COLUMNS, "slice", *order)
        .withColumn("doc_no", dense_rank().over(by_document))
        .withColumn("run", coalesce("run", run))
        .filter(col("run.n_documents") >= min_documents)
        .filter(~col("doc_id").eqNullSafe(col("run.owner")))
    )
    bit = call_function("shiftleft", lit(1).cast("long"), col("position") % _WORD_BITS)
    word_no = (col("position") / _WORD_BITS).cast("int")
    return (
        dropped.groupBy("doc_id", "text_hash", word_no.alias("word_no"))
        .agg(bitwise_not(bit_or(bit)).alias("word"))
        .groupBy("doc_id", "text_hash")
        .agg(sort_array(collect_list(struct("word_no", "word"))).alias("words"))
        .select(struct("doc_id", "text_hash"), map_from_entries("words"))
        .toDF("doc", "keep")
    )


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """``docs`` with only the kept lines in ``text``, and with ``n_lines`` and ``n_dropped``.

    ``n_lines`` counts the lines before any is dropped. A null text is one empty line.
    """
    rows = docs.select(struct("*"), row_key(), text_or_empty()).toDF(
        "row", "doc", "text"
    )
    rows = rows.join(broadcast_if_small(bitmaps, 96 + 12 * size("keep")), "doc", "left")
    rows = with_computed_columns(rows, lines=split("text", "\n"))
    n_dropped = aggregate(
        map_values("keep"), lit(0), lambda n, word: n + bit_count(bitwise_not(word))
    )
    kept = array_join(_filter_lines(col("lines"), col("keep")), "\n")
    return unpack_row(
        rows,
        text=when(isnull("keep"), col("text")).otherwise(kept),
        n_lines=size("lines").cast("long"),
        n_dropped=coalesce(n_dropped, lit(0)).cast("long"),
    )


def drop_repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Find the :func:`keep_bitmaps` of ``docs`` and apply them.

    Texts may have any number of lines. Repeated rows count as one document and lose the same lines.
    Other columns pass through, unless they have an added name. An empty table stays empty.
    """
    return apply_bitmaps(docs, build_keep_bitmaps(docs, min_chars, min_documents))


def _get_line_occurrences(docs: DataFrame, min_chars: int) -> DataFrame:
    """Hash, document and position of every line that is long enough to count."""
    lines = with_computed_columns(docs.select("doc_id", "text"), doc=row_key()).select(
        "doc", posexplode(split(text_or_empty(), "\n")).alias("position", "line")
    )
    lines = with_computed_columns(lines, bare=btrim("line", lit(WHITE_SPACE)))
    lines = with_computed_columns(lines, n_chars=length("bare")).filter(
        col("n_chars") >= min_chars
    )
    # ``lower`` is much faster than ``translate``, but agrees with it only on ASCII.
    key = when(col("n_chars") == octet_length("bare"), lower("bare")).otherwise(
        translate("bare", string.ascii_uppercase, string.ascii_lowercase)
    )
    return with_computed_columns(lines, key=key).select(
        xxhash64("key").alias("high"),
        xxhash64("n_chars", "key").alias("low"),
        "doc.*",
        "position",
    )


def _aggregate_hot_keys(occurrences: DataFrame) -> DataFrame:
    """The exact ``run`` of at most ``_SLICED_RUNS`` hashes, which no single slice could tell."""
    frequent = (
        occurrences.sample(_SAMPLE_RATE, seed=0)
        .groupBy(*_HASH_COLUMNS)
        .count()
        .filter(col("count") >= _MIN_SAMPLED)
        .orderBy(desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    return (
        occurrences.join(broadcast(frequent), _HASH_COLUMNS, "semi")
        .select(*_HASH_COLUMNS, "doc_id")
        .distinct()
        .groupBy(*_HASH_COLUMNS)
        .agg(_build_run_struct(F.max("doc_id"), count("*")).alias("run"))
    )


def _build_run_struct(owner: Column, n_documents: Column) -> Column:
    return struct(owner.alias("owner"), n_documents.cast("long").alias("n_documents"))


def _filter_lines(lines: Column, keep: Column) -> Column:
    def of_word(word_no: Column) -> Column:
        own = F.slice(lines, word_no * _WORD_BITS + 1, _WORD_BITS)
        word = coalesce(try_element_at(keep, word_no), lit(_KEEP_ALL))
        return let(
            word, lambda bits: F.filter(own, lambda _, at: getbit(bits, at) == 1)
        )

    last_word = ((size(lines) - 1) / _WORD_BITS).cast("int")
    return flatten(transform(sequence(lit(0), last_word), of_word))
