"""Main-text extraction from web pages by removing boilerplate shared across a host's pages.

Pages are parsed into blocks map-side, so markup and scripts are never shuffled. The blocks are then
grouped by host. A suffix array over each group finds long substrings repeated across distinct
pages; blocks covered by them are dropped, and the unique runs are kept. Finally, those runs are
checked against the markup, because comments and ads can be unique too, and a host may have only
one page.

Large hosts are split into shards, and per-window and per-slot counts are summed across shards
before any threshold is applied. Pages are parsed twice instead of being cached: once to size the
shards and once to populate them. Counting and stripping share a query plan to reuse one shuffle.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bitwise_not,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    length,
    lit,
    lower,
    max_by,
    octet_length,
    pmod,
    regexp_extract,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from epimart.llm.frames import as_bytes, limit_arrow_batch_size, broadcast_if_small
from epimart.llm.tasks import host_repeats, shard_counts
from epimart.llm.tasks.host_repeats import BoilerplateRule
from epimart.llm.tasks.html_blocks import ARTICLE, FURNITURE
from epimart.runtime import materialize

_LOCATION_SCHEMA = "struct<slot: int, zone: int, depth: int, heading: int>"
_SIZE_SCHEMA = "content long, n_bytes long"
_BLOCKS_SCHEMA = f"text binary, places array<{_LOCATION_SCHEMA}>, content long"
_STRIPPED_SCHEMA = (
    "text string, n_blocks long, n_repeated long, n_marked long, count long"
)


def extract_host(url: Column) -> Column:
    """Return a URL's lowercased host, or an empty string if the URL is null or has no host."""
    return lower(
        regexp_extract(coalesce(url, lit("")), r"//(?:[^/?#@]*@)?([^/?#:]*)", 1)
    )


def extract_main_text(
    pages: DataFrame,
    rule: BoilerplateRule = BoilerplateRule(),
    shard_bytes: int = 2 << 20,
) -> DataFrame:
    """Extract the main text from the full ``html`` of each row.

    Returns ``page_id``, ``url``, ``text``, ``n_chars`` and block counts. ``text`` holds the article
    blocks in page order, one per line, with character references decoded and whitespace collapsed.
    It is empty if the HTML is null or has no article. Of the page's ``n_blocks``, ``n_repeated``
    were dropped as repeated content and ``n_marked`` based on their markup.

    Each page is compared with all pages of its host. ``shard_bytes`` is the approximate amount of
    text per suffix array and does not affect the result. Pages without a host form a single group.
    Duplicate rows each get the same text, other columns are ignored, and empty input returns no
    rows.
    """
    limit_arrow_batch_size(pages.sparkSession)
    pages_with_host = pages.select(
        struct("page_id", "url").alias("page"),
        extract_host(col("url")).alias("host"),
        as_bytes(col("html")).alias("html"),
    )
    sharded = _shard_pages(pages_with_host, shard_bytes)
    repeated_blocks = _find_repeated_blocks(_compute_slot_stats(sharded, rule), rule)
    schema = StructType.fromDDL(_STRIPPED_SCHEMA).add(sharded.schema["page"])
    cogrouped = _group_by_shard(sharded).cogroup(_group_by_shard(repeated_blocks))
    stripped = cogrouped.applyInArrow(host_repeats.strip_boilerplate, schema)
    exploded = stripped.withColumn("copy", explode(sequence(lit(1), "count")))
    n_chars = length("text").cast("long").alias("n_chars")
    return exploded.select(
        "page.*", "text", n_chars, "n_blocks", "n_repeated", "n_marked"
    )


def _shard_pages(pages_with_host: DataFrame, shard_bytes: int) -> DataFrame:
    """Assign pages to shards and deduplicate them, recording each row's occurrence ``count``.

    Pages with identical content are co-located in one shard so that distinct page counts are
    additive. If they exceed the shard size, they are spread over a dedicated ``family`` of shards.
    """
    size = arrow_udf(host_repeats.page_sizes, _SIZE_SCHEMA)("html")
    sizes = pages_with_host.select("host", size.alias("size")).select("host", "size.*")
    contents = materialize(
        sizes.groupBy("host", "content").agg(F.sum("n_bytes").alias("n_bytes"))
    )
    hosts = contents.groupBy("host").agg(
        count("*").alias("n_pages"), F.sum("n_bytes").alias("host_bytes")
    )
    row_bytes = 56 + octet_length("host")
    large_hosts = broadcast_if_small(
        hosts.where(col("host_bytes") > shard_bytes), row_bytes
    )
    large_contents = broadcast_if_small(
        contents.where(col("n_bytes") > shard_bytes), row_bytes
    )

    parsed = pages_with_host.withColumn(
        "blocks", arrow_udf(host_repeats.stored_pages, _BLOCKS_SCHEMA)("html")
    )
    pages = parsed.select("page", "host", xxhash64("blocks").alias("key"), "blocks.*")
    n_shards, n_splits = (
        coalesce(ceil(col(size_col) / shard_bytes), lit(1))
        for size_col in ("host_bytes", "n_bytes")
    )
    bucket_id = when(n_splits > 1, col("content")).otherwise(pmod("content", n_shards))
    shard_group = xxhash64("host", n_splits > 1, bucket_id)
    sharded = (
        pages.join(large_hosts, "host", "left")
        .join(large_contents, ["host", "content"], "left")
        .select(
            xxhash64(shard_group, pmod(xxhash64("page", "key"), n_splits)).alias(
                "shard"
            ),
            shard_group.alias("family"),
            n_shards.alias("n_shards"),
            *[
                "page",
                "host",
                "host_bytes",
                "n_pages",
                "key",
                "content",
                "text",
                "places",
            ],
        )
    )
    dedup_keys = ["shard", "key", "page"]
    first_aggs = (
        first(name).alias(name) for name in sharded.columns if name not in dedup_keys
    )
    return (
        sharded.repartition("shard")
        .groupBy(dedup_keys)
        .agg(*first_aggs, count("*").alias("count"))
    )


def _group_by_shard(df: DataFrame) -> GroupedData:
    """Group by shard, using fresh column ids to disambiguate passes that reuse the same shuffle."""
    return df.toDF(*df.columns).groupBy("shard")


def _compute_slot_stats(pages: DataFrame, rule: BoilerplateRule) -> DataFrame:
    """Compute statistics per shard and slot, using host-wide page counts for each window."""

    def sum_across_shards(partial_counts: DataFrame) -> GroupedData:
        buckets = partial_counts.groupBy("host", "bucket")
        sums = buckets.applyInArrow(
            shard_counts.sum_bucket,
            from_arrow_schema(shard_counts.SUMMED_COUNTS_SCHEMA),
        )
        return sums.groupBy("receiver")

    counts_schema, stats_schema = map(
        from_arrow_schema,
        (shard_counts.PARTIAL_COUNTS_SCHEMA, host_repeats.SLOT_STATS_SCHEMA),
    )
    prefixes = _group_by_shard(pages).applyInArrow(
        lambda shard: host_repeats.emit_window_prefixes(shard, rule), counts_schema
    )
    with_prefixes = _group_by_shard(pages).cogroup(sum_across_shards(prefixes))
    counts = with_prefixes.applyInArrow(
        lambda shard, totals: host_repeats.count_windows(shard, totals, rule),
        counts_schema,
    )
    with_counts = _group_by_shard(pages).cogroup(sum_across_shards(counts))
    slot_stats = with_counts.applyInArrow(
        lambda shard, totals: host_repeats.compute_slot_stats(shard, totals, rule),
        stats_schema,
    )
    # Force one shuffle of full rows for all consumers to reuse, or each would recompute the stats.
    return slot_stats.distinct()


def _find_repeated_blocks(slot_stats: DataFrame, rule: BoilerplateRule) -> DataFrame:
    """Return the indices of the blocks to drop (``repeats``) for each slot of each ``shard``."""
    sums = (F.sum(name).alias(name) for name in host_repeats.SLOT_SUM_COLUMNS)
    in_template = col("n_shared") >= rule.covered_share * col("n_words")
    slots = (
        slot_stats.groupBy("host", "slot")
        .agg(*sums)
        .withColumn("in_template", in_template)
    )
    # If even the slot with the most distinct text is repeated, the pages are versions of one
    # article, and their shared content is not boilerplate.
    rank = struct("novelty", bitwise_not("slot"))
    hosts = slots.groupBy("host").agg(max_by("in_template", rank).alias("are_versions"))
    slot_flags = slots.select("host", "slot", "n_blocks", "in_template").join(
        hosts, "host"
    )

    def should_drop(block: Column) -> Column:
        is_recurring = (col("n_blocks") >= col("sitewide")) & (block.heading == 0)
        is_template = col("in_template") & (is_recurring | (block.zone != ARTICLE))
        is_removable = ~col("are_versions") | (block.zone == FURNITURE)
        return (is_template | block.is_sitewide) & is_removable

    return (
        slot_stats.select("shard", "host", "slot", "sitewide", "covered")
        .join(slot_flags, ["host", "slot"])
        .select("shard", F.filter("covered", should_drop)["number"].alias("repeats"))
    )
