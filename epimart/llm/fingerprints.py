"""Document fingerprints for detecting which paragraphs differ between two versions.

A fingerprint is an invertible Bloom lookup table (IBLT) of a text's paragraph digests. Its size is
fixed regardless of text length. Subtracting two fingerprints and decoding the result recovers the
symmetric difference of their digests, as long as its size is at most about two thirds of the cell
count. All functions operate row by row, without a shuffle.

With ``sentences``, sentence digests are inserted alongside the paragraph digests. An edited
paragraph then still counts as a partial match, which matters for texts with few paragraphs.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_remove,
    array_union,
    arrow_udf,
    btrim,
    coalesce,
    lit,
    octet_length,
    replace,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from epimart.functions.frames import let, with_computed_columns
from epimart.llm.frames import WHITE_SPACE, unpack_row
from epimart.llm.tasks.iblt import (
    CELL_DTYPE,
    N_SUBTABLES,
    reconcile,
    resemblance,
    sketch,
    subtract,
)

N_CELLS = 24

_DIFFERENCE_SCHEMA = "removed array<long>, added array<long>, n_cells long"
# Sentence delimiters for writing systems with and without spaces.
_SENTENCE_ENDS = [". ", "! ", "? ", "。"]


def paragraph_digests(text: Column) -> Column:
    """Return the distinct ``xxhash64`` values of a text's paragraphs.

    A paragraph is a line trimmed of ASCII whitespace. Blank lines are skipped, so a null or blank
    text has no digests.
    """
    lines = split(coalesce(text, lit("")), "\n")
    trimmed = transform(lines, lambda line: btrim(line, lit(WHITE_SPACE)))
    return array_distinct(
        transform(array_remove(trimmed, ""), lambda line: xxhash64(line))
    )


def sentence_digests(text: Column) -> Column:
    """Return the distinct ``xxhash64`` values of a text's sentences, which never span lines."""
    for delimiter in _SENTENCE_ENDS:
        text = replace(text, lit(delimiter), lit(f"{delimiter}\n"))
    return paragraph_digests(text)


def fingerprint(
    text: Column, n_cells: int = N_CELLS, sentences: bool = False
) -> Column:
    """Compute a text's fingerprint (16 bytes per cell), which depends only on its paragraphs."""
    return _build_sketch(_compute_digests(text, sentences)["all"], n_cells)


def fingerprint_difference(old: Column, new: Column, n_cells: int = N_CELLS) -> Column:
    """Recover the ``removed`` and ``added`` digests using only two stored fingerprints.

    Returns null if either fingerprint is null or does not have ``n_cells`` cells, or if too many
    paragraphs differ to decode. In the last case, use :func:`compare_versions` instead.
    """
    return _compare_stored_fingerprints(subtract, _DIFFERENCE_SCHEMA, old, new, n_cells)


def fingerprint_similarity(old: Column, new: Column, n_cells: int = N_CELLS) -> Column:
    """Compute the similarity (``likeness``) and an ``is_exact`` flag using only two fingerprints.

    The similarity matches :func:`compare_versions` if the difference can be decoded or either text
    is empty. Otherwise it is estimated from the cell counts, with an error proportional to
    ``1 / sqrt(n_cells)``. Returns null if a fingerprint is null or does not have ``n_cells`` cells.
    """
    return _compare_stored_fingerprints(
        resemblance, "likeness double, is_exact boolean", old, new, n_cells
    )


def compare_versions(
    df: DataFrame,
    old_col: str,
    new_col: str,
    output_col: str = "change",
    n_cells: int = N_CELLS,
    sentences: bool = False,
) -> DataFrame:
    """Add a struct column ``output_col`` comparing the texts in ``old_col`` and ``new_col``.

    The struct contains ``old_fingerprint`` and ``new_fingerprint``, the ``removed`` and ``added``
    paragraph digests in ascending order, and ``likeness``: the Jaccard similarity of the full
    digest sets, or 1 if both are empty. If the fingerprints are too small to decode, both IBLTs are
    rebuilt at double the size until decoding succeeds; the ``n_cells`` field holds the final size.

    Null texts are treated as empty, and texts may have any length. Each row, including duplicates,
    is compared independently. An existing ``output_col`` is replaced. Empty input returns no rows.
    """
    digests = with_computed_columns(
        df.select(struct("*").alias("row")),
        old=_compute_digests(F.col("row")[old_col], sentences),
        new=_compute_digests(F.col("row")[new_col], sentences),
    )
    reconcile_udf = arrow_udf(
        lambda left, right: reconcile(left, right, n_cells), _DIFFERENCE_SCHEMA
    )
    difference = reconcile_udf("old.all", "new.all")
    n_intersection = size("old.all") - size(difference["removed"])
    n_union = size("old.all") + size(difference["added"])
    change = struct(
        _build_sketch(F.col("old.all"), n_cells).alias("old_fingerprint"),
        _build_sketch(F.col("new.all"), n_cells).alias("new_fingerprint"),
        array_intersect(difference["removed"], "old.paragraphs").alias("removed"),
        array_intersect(difference["added"], "new.paragraphs").alias("added"),
        difference["n_cells"].alias("n_cells"),
        coalesce(try_divide(n_intersection, n_union), lit(1.0)).alias("likeness"),
    )
    return unpack_row(digests, **{output_col: change})


def _compute_digests(text: Column, sentences: bool) -> Column:
    """Return a struct of the paragraph digests (``paragraphs``) and all IBLT keys (``all``)."""

    def build_struct(paragraphs: Column) -> Column:
        all_digests = (
            array_union(paragraphs, sentence_digests(text)) if sentences else paragraphs
        )
        return struct(paragraphs.alias("paragraphs"), all_digests.alias("all"))

    return let(paragraph_digests(text), build_struct)


def _compare_stored_fingerprints(
    compare: Callable, return_type: str, old: Column, new: Column, n_cells: int
) -> Column:
    n_bytes = _validate_cell_count(n_cells) * CELL_DTYPE.itemsize
    is_valid = (octet_length(old) == n_bytes) & (octet_length(new) == n_bytes)
    safe_inputs = (
        when(is_valid, col).otherwise(lit(bytes(n_bytes))) for col in (old, new)
    )
    compare_udf = arrow_udf(
        lambda left, right: compare(left, right, n_cells), return_type
    )
    return when(is_valid, compare_udf(*safe_inputs))


def _build_sketch(digests: Column, n_cells: int) -> Column:
    n_cells = _validate_cell_count(n_cells)
    return arrow_udf(lambda batch: sketch(batch, n_cells), "binary")(digests)


def _validate_cell_count(n_cells: int) -> int:
    if n_cells <= 0 or n_cells % N_SUBTABLES:
        raise ValueError(
            f"the number of cells must be a positive multiple of {N_SUBTABLES}"
        )
    return n_cells
