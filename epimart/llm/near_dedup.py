"""Near-duplicate detection with SuperMinHash signatures, LSH banding, verification and union-find.

Documents with identical shingle sets collapse into one *node*. Nodes that share an LSH bucket are
candidates, and an edge is added only after verification on the full sets. The result matches an
all-pairs comparison within each bucket, without materializing the pairs:

1. Compare each node with its most similar *hubs*, the nodes with the minimum id in its buckets.
   This connects a near-duplicate cluster of any size in linear time.
2. Split the buckets that still span multiple components into bounded-size tiles, which never
   compare a bucket's largest component with itself. Prefilter the tiles on two bits per signature
   position, then tile and verify the remaining candidates.
3. Skewed buckets of unrelated nodes, such as those caused by common boilerplate, would need too
   many tiles. Rekey their nodes by their rarest shingles (prefix filtering), which loses no edges.

The corpus is scanned twice: once to compute signatures and once to fetch the candidates' texts.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_count,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from epimart.functions.frames import explode_alternatives
from epimart.llm.components import connected_components
from epimart.llm.frames import (
    as_bytes,
    limit_arrow_batch_size,
    materialize_and_count,
    broadcast_if_small,
    row_key,
)
from epimart.llm.tasks.superminhash import (
    SimilarityConfig,
    screen,
    shingle_lists,
    sketch,
    verify,
)
from epimart.runtime import materialize, materialize_with_metrics

_SKETCH_SCHEMA = (
    "n_shingles long, high long, low long, bands array<long>, bits array<long>"
)
_SET_DIGEST_COLUMNS = ["high", "low"]
_MAX_HUB_ATTEMPTS = 2


@dataclass(frozen=True)
class TilingConfig:
    """Size limits for splitting comparisons into tasks. These never affect the result.

    A tile compares two blocks. A block holds about ``signatures`` nodes for prefiltering, and about
    ``texts`` nodes or ``shingles`` shingles for verification. A bucket is treated as skewed if more
    than ``crowd`` of its nodes are outside its largest component.
    """

    signatures: int = 1024
    texts: int = 256
    shingles: int = 500_000
    crowd: int = 16_384


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text shorter than the
    shingle size forms one shingle; a null or blank text matches nothing. Shingles are compared by
    64-bit hash. ``component_id`` is the minimum id in the row's connected component, and ``kept``
    is true if that is the row's own id. Null ids sort last, and rows with the same id are connected
    only through their texts. Long texts are not truncated, other columns are ignored, and empty
    input returns no rows.
    """
    return _assign_groups(docs, similarity, tiling).select(
        "doc.doc_id",
        "n_shingles",
        col("keeper.doc_id").alias("component_id"),
        col("doc.doc_id").eqNullSafe(col("keeper.doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, with columns unchanged."""
    keep_decisions = (
        _assign_groups(docs, similarity, tiling)
        .filter(col("n_shingles") > 0)
        .groupBy("doc", (col("doc") == col("keeper")).alias("stays"))
        .count()
    )
    # The anti join also removes canonical rows that occur more than once; add one copy of each back.
    keys_to_remove = broadcast_if_small(
        keep_decisions.filter(~col("stays") | (col("count") > 1))
    )
    rows = docs.select(struct("*").alias("row"), row_key().alias("doc"))
    deduplicated = rows.join(keys_to_remove, "doc", "anti")
    if not (keys_to_restore := keys_to_remove.filter("stays")).isEmpty():
        deduplicated = deduplicated.union(
            rows.join(keys_to_restore, "doc", "semi").dropDuplicates(["doc"])
        )
    return deduplicated.select("row.*")


def _assign_groups(
    docs: DataFrame, similarity: SimilarityConfig, tiling: TilingConfig
) -> DataFrame:
    """Return each row's key ``doc``, ``n_shingles`` and its group's canonical key ``keeper``."""
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select(row_key().alias("doc"), as_bytes(col("text")).alias("text"))
    sketch_udf = arrow_udf(lambda column: sketch(column, similarity), _SKETCH_SCHEMA)
    rows = materialize(
        texts.select("doc", sketch_udf("text").alias("set")).select("doc", "set.*")
    )
    nodes = materialize(
        rows.filter(col("n_shingles") > 0)
        .groupBy(*_SET_DIGEST_COLUMNS, "n_shingles")
        .agg(_min_by_doc_id("bands", "bits").alias("first"))
        .select(
            *_SET_DIGEST_COLUMNS, "n_shingles", "first.doc", "first.bands", "first.bits"
        )
        .withColumn("node", monotonically_increasing_id())
    )
    members = _find_shared_buckets(nodes)
    search = _EdgeSearch(
        _get_candidate_texts(texts, nodes, members), nodes, similarity, tiling
    )
    components = search.components(members)

    root = coalesce("root", "node").alias("root")
    digest_roots = nodes.join(components, "node", "left").select(
        *_SET_DIGEST_COLUMNS, root
    )
    rows = materialize(
        rows.join(digest_roots, _SET_DIGEST_COLUMNS, "left").select(
            "doc", "n_shingles", "root"
        )
    )
    # Attach the canonical keys with a plain join so that Spark can split skewed partitions.
    component_rows = rows.filter(isnotnull("root"))
    blank_rows = rows.filter(isnull("root"))
    canonical_keys = broadcast_if_small(
        component_rows.groupBy("root").agg(_min_by_doc_id()["doc"].alias("keeper"))
    )
    return component_rows.join(canonical_keys, "root").unionByName(
        blank_rows.withColumn("keeper", col("doc"))
    )


def _min_by_doc_id(*fields: str) -> Column:
    """Aggregate to the ``doc`` with the minimum id (nulls last), along with its ``fields``."""
    return F.min(struct(isnull("doc.doc_id"), "doc", *fields))


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``node``, bucket key ``group`` and ``hub`` for members of multi-node LSH buckets."""
    members = nodes.select("node", explode("bands").alias("group"))
    buckets = members.groupBy("group").agg(
        F.min("node").alias("hub"), count("*").alias("n")
    )
    hubs = broadcast_if_small(buckets.filter(col("n") > 1).drop("n"), 32)
    return materialize(members.join(hubs, "group"))


def _get_candidate_texts(
    texts: DataFrame, nodes: DataFrame, members: DataFrame
) -> DataFrame:
    """Return the ``text`` of each ``node`` in ``members``, deduplicated by node."""
    candidates = broadcast_if_small(
        nodes.select("node", "doc").join(members, "node", "semi")
    )
    return materialize(
        texts.join(candidates, "doc").select("node", "text").dropDuplicates(["node"])
    )


@dataclass(frozen=True)
class _EdgeSearch:
    """Finds near-duplicate edges between ``nodes``, given the ``texts`` of all candidates."""

    texts: DataFrame
    nodes: DataFrame
    similarity: SimilarityConfig
    tiling: TilingConfig

    def components(self, members: DataFrame) -> DataFrame:
        """Return the component ``root`` of every connected ``node``, excluding the roots."""
        hub_components = connected_components(self._verified(self._hub_tiles(members)))
        labelled_members = members.join(hub_components, "node", "left").select(
            "group", "node", coalesce("root", "node").alias("side")
        )
        candidates, n_candidates = materialize_and_count(
            self._screened(materialize(labelled_members), hub_components)
        )
        if not n_candidates:
            return hub_components
        tiles = _assign_tiles(candidates, _find_mixed_groups(candidates))
        return connected_components(hub_components.union(self._verified(tiles)))

    def _hub_tiles(self, members: DataFrame) -> DataFrame:
        """Assign nodes to their most similar hubs and build one tile per hub and block of nodes."""
        node_signatures = self.nodes.select("node", "bits", self._text_weight())
        hub_signatures = self.nodes.select("node", "bits").toDF("hub", "hub_bits")
        similarity_window = Window.partitionBy("node").orderBy("mismatches", "hub")
        candidate_pairs = materialize(
            members.filter(col("node") != col("hub"))
            .select("node", "hub")
            .distinct()
            .join(hub_signatures, "hub")
            .join(node_signatures, "node")
            .withColumn("mismatches", _count_mismatches(self.similarity.n_ranks))
            .filter(col("mismatches") <= self.similarity.max_mismatches)
            .withColumn("choice", row_number().over(similarity_window))
            .filter(col("choice") <= _MAX_HUB_ATTEMPTS)
            .select("hub", "node", "weight")
        )
        block_counts = broadcast_if_small(
            candidate_pairs.groupBy("hub").agg(ceil(F.sum("weight")).alias("n")), 32
        )
        tile = xxhash64("hub", pmod(xxhash64("node"), col("n")))
        endpoints = explode_alternatives(
            {"node": col("hub"), "side": lit(0)}, {"node": col("node"), "side": lit(1)}
        )
        return (
            candidate_pairs.join(block_counts, "hub")
            .select(tile.alias("tile"), endpoints)
            .distinct()
        )

    def _screened(self, members: DataFrame, components: DataFrame) -> DataFrame:
        """Prefilter by signature, returning groups that cover all pairs that may merge ``components``."""
        weight = lit(1 / self.tiling.signatures)
        members = members.withColumn("weight", weight)
        is_skewed = col("outside") > self.tiling.crowd / self.tiling.signatures
        mixed_groups, metrics = materialize_with_metrics(
            _find_mixed_groups(members), n_crowded=count_if(is_skewed)
        )
        tiles = _assign_tiles(members, mixed_groups.filter(~is_skewed))
        if metrics["n_crowded"]:
            in_majority = bool_or(col("side") == col("majority")).alias("in_majority")
            skewed_members = members.join(mixed_groups.filter(is_skewed), "group")
            skewed_members = skewed_members.groupBy("node", "side").agg(in_majority)
            rekeyed = materialize(
                self._by_rare_shingles(skewed_members).withColumn("weight", weight)
            )
            tiles = tiles.union(_assign_tiles(rekeyed, _find_mixed_groups(rekeyed)))

        screen_partition = partial(screen, similarity=self.similarity)
        return (
            _partition_by_tile(tiles.join(self.nodes.select("node", "bits"), "node"))
            .mapInArrow(screen_partition, "node long, group long")
            .distinct()
            .join(self.nodes.select("node", self._text_weight()), "node")
            .join(components, "node", "left")
            .select("group", "node", coalesce("root", "node").alias("side"), "weight")
        )

    def _by_rare_shingles(self, skewed_members: DataFrame) -> DataFrame:
        """Group nodes by their rarest shingles using prefix filtering (Xiao et al., 2008).

        With shingles sorted rarest first, the overlap of two near duplicates lies in the suffix
        starting at their first shared shingle. At similarity ``t``, the suffix length ``rest`` is
        at least ``t`` times either set's size and ``t / (1 + t)`` times their combined size. Nodes
        outside the majority component that can only be the larger of a pair share one ``side``,
        so they are not compared with each other.
        """
        n_words = self.similarity.shingle_words
        percent = self.similarity.percent
        shingle_udf = arrow_udf(
            lambda column: shingle_lists(column, n_words), "array<long>"
        )
        shingle_sets = materialize(
            self._with_texts(skewed_members)
            .withColumn("set", shingle_udf("text"))
            .drop("text")
        )
        postings = shingle_sets.withColumn("n", size("set").cast("long")).select(
            *skewed_members.columns, "n", explode("set").alias("group")
        )
        shingle_stats = postings.groupBy("group").agg(count("*"), F.min("n"))
        shared_shingles = materialize(
            shingle_stats.toDF("group", "uses", "least").filter(col("uses") > 1)
        )
        suffix_window = Window.partitionBy("node").orderBy(desc("uses"), "group")
        suffix_length = col("rest").cast("long")
        set_size = col("n")

        def meets_overlap_bound(other_size: Column) -> Column:
            return suffix_length * (100 + percent) >= percent * (set_size + other_size)

        side = when(
            col("in_majority") | meets_overlap_bound(set_size), col("side")
        ).otherwise(-1)
        return (
            postings.join(shared_shingles, "group")
            .withColumn("rest", row_number().over(suffix_window))
            .filter(
                (100 * suffix_length >= percent * set_size)
                & meets_overlap_bound(col("least"))
            )
            .select("group", "node", side.alias("side"))
        )

    def _verified(self, tiles: DataFrame) -> DataFrame:
        verify_partition = partial(verify, similarity=self.similarity)
        return _partition_by_tile(self._with_texts(tiles)).mapInArrow(
            verify_partition, "node long, root long"
        )

    def _with_texts(self, df: DataFrame) -> DataFrame:
        return self.texts.join(broadcast_if_small(df), "node")

    def _text_weight(self) -> Column:
        """Return the fraction of a verification block that a node occupies."""
        size_weight = least(col("n_shingles") / self.tiling.shingles, lit(1))
        return greatest(size_weight, lit(1 / self.tiling.texts)).alias("weight")


def _count_mismatches(n_ranks: int) -> Column:
    """Count positions where ``bits`` and ``hub_bits`` differ; each holds two packed bit planes."""
    n_words = n_ranks // 64
    xor_words = [
        col("bits")[i].bitwiseXOR(col("hub_bits")[i]) for i in range(2 * n_words)
    ]
    return sum(
        bit_count(low.bitwiseOR(high))
        for low, high in zip(xor_words, xor_words[n_words:])
    )


def _find_mixed_groups(members: DataFrame) -> DataFrame:
    """Find groups that span multiple components (``side`` values).

    Returns the highest-weight component as ``majority``, with the total weight ``inside`` and
    ``outside`` it.
    """
    return (
        members.groupBy("group", "side")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(
            max_by("side", "weight").alias("majority"),
            F.max("weight").alias("inside"),
            (F.sum("weight") - F.max("weight")).alias("outside"),
        )
        .filter(col("outside") > 0)
    )


def _assign_tiles(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Replicate members so that every pair in a group with different ``side`` values shares a tile."""
    fits_one_tile = col("inside") + col("outside") <= 2
    in_majority_block = ~fits_one_tile & (col("side") == col("majority"))
    n_minority_blocks = when(fits_one_tile, 1).otherwise(ceil("outside"))
    n_majority_blocks = when(fits_one_tile, 0).otherwise(ceil("inside"))
    node_hash = xxhash64("node")
    block = when(
        in_majority_block, n_minority_blocks + pmod(node_hash, n_majority_blocks)
    ).otherwise(pmod(node_hash, n_minority_blocks))
    n_partners = when(in_majority_block, n_minority_blocks).otherwise(
        n_minority_blocks + n_majority_blocks
    )
    tile = xxhash64("group", least("block", "partner"), greatest("block", "partner"))
    return (
        members.join(broadcast_if_small(groups), "group")
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0).cast("long"), n_partners - 1)))
        .select(tile.alias("tile"), "node", "side")
    )


def _partition_by_tile(df: DataFrame) -> DataFrame:
    return df.repartition("tile").sortWithinPartitions("tile")
