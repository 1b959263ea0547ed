"""Exact deduplication using a cuckoo filter index of the live documents.

Texts are duplicates if they match after collapsing each run of ASCII whitespace to one space. This
normalized text is called the *content*. The index partitions 64-bit content digests into buckets
and keeps one cuckoo filter per bucket. A filter miss guarantees that a digest is new, so most
documents need only eight bytes shuffled. A hit is verified against the bucket's stored keys and
then the content itself, so neither a false positive nor a hash collision can merge distinct texts.
"""

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_replace,
    sha2,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from epimart.functions.frames import let, with_computed_columns
from epimart.llm.frames import (
    WHITE_SPACE,
    materialize_and_count,
    broadcast_if_small,
    text_or_empty,
    unpack_row,
)
from epimart.llm.tasks import cuckoo
from epimart.runtime import cores, create_local_df, materialize
from epimart.storage.files import Folder

DIGESTS_PER_BUCKET = 250_000

_BUCKET_SCHEMA = "bucket long, slots binary, digests array<long>, copies array<long>"
_DEDUP_COLUMNS = ["keep_id", "group_size", "kept"]


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace in ``text`` to a single space."""
    # Literal replacement is several times faster than a regex, and few texts still need the regex.
    for character in WHITE_SPACE.strip(" "):
        text = F.replace(text, lit(character), lit(" "))

    def collapse_spaces(column: Column) -> Column:
        return when(
            column.contains("  "), regexp_replace(column, "  +", " ")
        ).otherwise(column)

    return let(text, collapse_spaces)


def digest_of(content: Column) -> Column:
    """Return the 64-bit hash of ``content`` used as its index key."""
    return xxhash64(content)


@dataclass(frozen=True)
class DigestIndex:
    """An immutable index of live documents; ``insert`` and ``delete`` return a new one.

    ``buckets`` has one row per bucket with its filter, its digests and their reference counts. A
    filter that overflows is rebuilt at twice the size from those digests. ``contents`` has the
    ``doc_id``, ``content`` and ``digest`` of every live row; until the index is saved, it is a view
    of the inserted documents.
    """

    n_buckets: int
    buckets: DataFrame
    contents: DataFrame

    @classmethod
    def of(cls, docs_df: DataFrame, n_buckets: int | None = None) -> "DigestIndex":
        """Index ``docs_df``. Set ``n_buckets`` if the index will grow far beyond its initial size."""
        contents_df = _normalize_and_hash(docs_df)
        return _create_index(
            contents_df, *materialize_and_count(contents_df.select("digest")), n_buckets
        )

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> "DigestIndex":
        """Load the index saved at ``location``."""
        folder = Folder(spark, location)
        tables = (
            spark.read.parquet(folder.path(name)) for name in ("buckets", "contents")
        )
        return cls(int(folder.read_text("n_buckets")), *tables)

    def save(self, location: str) -> None:
        """Write the index to a new folder, with contents partitioned by bucket, sorted by digest."""
        folder = Folder(self.buckets.sparkSession, location)
        self.buckets.write.parquet(folder.path("buckets"))
        bucketed_df = self.contents.repartition(self.n_buckets, self._bucket())
        bucketed_df.sortWithinPartitions("digest").write.parquet(
            folder.path("contents")
        )
        folder.write_text("n_buckets", str(self.n_buckets))

    def insert(self, docs_df: DataFrame) -> "DigestIndex":
        """Return a new index with every row of ``docs_df`` added."""
        added_df = _normalize_and_hash(docs_df)
        return replace(self, contents=self.contents.unionByName(added_df))._changed(
            added_df, 1
        )

    def delete(self, docs_df: DataFrame) -> "DigestIndex":
        """Return a new index without the rows whose ``doc_id`` is in ``docs_df``.

        Unknown IDs are ignored. A digest is removed from its filter once no live document has it.
        """
        ids_df = broadcast_if_small(
            docs_df.select(col("doc_id").alias("gone")).distinct()
        )
        id_matches = col("doc_id").eqNullSafe(col("gone"))
        removed_df, live_df = (
            self.contents.join(ids_df, id_matches, how) for how in ("semi", "anti")
        )
        return replace(self, contents=live_df)._changed(removed_df, -1)

    def lookup(self, docs_df: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``keep_id`` and ``group_size`` for each row whose content is indexed.

        ``keep_id`` is the smallest ID of the matching live documents; ``group_size`` is their count.
        """
        probes_df = _normalize_and_hash(docs_df)
        filters_df = self.buckets.select("bucket", "slots")
        cogrouped = filters_df.groupBy("bucket").cogroup(self._by_bucket(probes_df, 1))
        hits_df = broadcast_if_small(
            cogrouped.applyInArrow(cuckoo.probe, "digest long"), 16
        )
        groups_df = _group_by_content(
            self.contents.join(hits_df, "digest", "semi"),
            F.min("doc_id").alias("keep_id"),
        )
        verified_df = probes_df.join(hits_df, "digest", "semi").join(
            groups_df, ["digest", "content"]
        )
        return verified_df.select("doc_id", "keep_id", "group_size")

    def repeated_digests(self) -> DataFrame:
        """Return the digests shared by more than one live document."""
        entries_df = self.buckets.select(inline(arrays_zip("digests", "copies")))
        return entries_df.filter(col("copies") > 1).select(
            col("digests").alias("digest")
        )

    def _changed(self, df: DataFrame, count_delta: int) -> "DigestIndex":
        cogrouped = self.buckets.groupBy("bucket").cogroup(
            self._by_bucket(df, count_delta)
        )
        return replace(
            self,
            buckets=materialize(cogrouped.applyInArrow(cuckoo.update, _BUCKET_SCHEMA)),
        )

    def _by_bucket(self, df: DataFrame, count_delta: int) -> GroupedData:
        deltas_df = df.select("digest", lit(count_delta).cast("long").alias("copies"))
        combined_df = deltas_df.mapInArrow(cuckoo.combine, "digest long, copies long")
        return combined_df.withColumn("bucket", self._bucket()).groupBy("bucket")

    def _bucket(self) -> Column:
        return pmod("digest", lit(self.n_buckets))


def mark_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to every row, based on ``doc_id`` and ``text``.

    Exactly one row per duplicate group is kept, even if its ID is repeated: the one with the
    smallest ID, with nulls last. Null and empty texts are equal, and long texts are compared in
    full. Existing columns with the added names are overwritten. Empty input produces empty output.
    """
    return _flatten_marked_rows(_mark_full_rows(docs_df))


def drop_exact_duplicates(docs_df: DataFrame) -> DataFrame:
    """Return the rows that :func:`mark_exact_duplicates` keeps, with their columns unchanged."""
    return _mark_full_rows(docs_df).filter("kept").select("row.*")


def exact_duplicate_groups(docs_df: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, the ``text_sha256`` of its content, and the dedup columns.

    The dedup columns are those added by :func:`mark_exact_duplicates`. Since no text is returned,
    rows with a unique digest are resolved from their materialized keys alone.
    """
    row_struct = struct("doc_id", sha2("content", 256).alias("text_sha256")).alias(
        "row"
    )
    contents_df = _normalize_and_hash(docs_df)
    keys_df, n_docs = materialize_and_count(contents_df.select("digest", row_struct))
    hits_df = broadcast_if_small(
        _create_index(contents_df, keys_df, n_docs).repeated_digests(), 16
    )
    candidates_df = _get_duplicate_candidates(
        _pack_with_digest(docs_df.select("doc_id", "text")), hits_df
    )
    candidates_df = candidates_df.select("digest", "content", "row.doc_id").select(
        "digest", "content", row_struct
    )
    return _flatten_marked_rows(
        _mark_duplicates(keys_df.join(hits_df, "digest", "anti"), candidates_df)
    )


def _create_index(
    contents_df: DataFrame,
    digests_df: DataFrame,
    n_docs: int,
    n_buckets: int | None = None,
) -> DigestIndex:
    n_buckets = n_buckets or max(
        4 * cores(contents_df), math.ceil(n_docs / DIGESTS_PER_BUCKET)
    )
    empty_buckets_df = create_local_df(
        contents_df.sparkSession, [], StructType.fromDDL(_BUCKET_SCHEMA)
    )
    return DigestIndex(n_buckets, empty_buckets_df, contents_df)._changed(digests_df, 1)


def _mark_full_rows(docs_df: DataFrame) -> DataFrame:
    hits_df = broadcast_if_small(DigestIndex.of(docs_df).repeated_digests(), 16)
    packed_df = _pack_with_digest(docs_df)
    return _mark_duplicates(
        packed_df.join(hits_df, "digest", "anti"),
        _get_duplicate_candidates(packed_df, hits_df),
    )


def _pack_with_digest(docs_df: DataFrame) -> DataFrame:
    """Return only a ``row`` struct and its ``digest``, so a join shuffles one copy of the text."""
    packed_df = docs_df.select(struct("*").alias("row"), "text")
    return with_computed_columns(
        packed_df, digest=digest_of(normalize_whitespace(text_or_empty()))
    ).drop("text")


def _get_duplicate_candidates(packed_df: DataFrame, hits_df: DataFrame) -> DataFrame:
    """Return the rows with a repeated digest, adding their normalized ``content``."""
    content = normalize_whitespace(coalesce("row.text", lit("")))
    return with_computed_columns(
        packed_df.join(hits_df, "digest", "semi"), content=content
    )


def _mark_duplicates(unique_df: DataFrame, candidates_df: DataFrame) -> DataFrame:
    """Add the dedup columns: unique rows are always kept, and candidates are grouped by content."""
    candidates_df = materialize(
        candidates_df.withColumn("serial", monotonically_increasing_id())
    )
    sort_key = struct(isnull("row.doc_id"), "row.doc_id", "serial")
    groups_df = _group_by_content(candidates_df, F.min(sort_key).alias("keeper"))
    verified_df = candidates_df.join(groups_df, ["digest", "content"]).select(
        "row", "keeper.doc_id", "group_size", col("serial") == col("keeper.serial")
    )
    singletons_df = unique_df.select(
        "row", "row.doc_id", lit(1).cast("long"), lit(True)
    )
    return singletons_df.union(verified_df).toDF("row", *_DEDUP_COLUMNS)


def _flatten_marked_rows(marked_df: DataFrame) -> DataFrame:
    return unpack_row(marked_df, **{name: col(name) for name in _DEDUP_COLUMNS})


def _group_by_content(contents_df: DataFrame, canonical_expr: Column) -> DataFrame:
    """Aggregate ``canonical_expr`` and ``group_size`` by content, for joining back to the rows.

    The result is materialized because Spark only splits the skewed partition of a heavily
    duplicated text in a plain join.
    """
    group_size = count("*").alias("group_size")
    return materialize(
        contents_df.groupBy("digest", "content").agg(canonical_expr, group_size)
    )


def _normalize_and_hash(docs_df: DataFrame) -> DataFrame:
    df = docs_df.select("doc_id", "text")
    df = with_computed_columns(df, content=normalize_whitespace(text_or_empty())).drop(
        "text"
    )
    return df.withColumn("digest", digest_of(col("content")))
