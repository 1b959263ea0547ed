"""Data quality audits of the raw feeds, before staging."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    make_valid_utf8,
    map_keys,
    when,
)

from epimart.functions.frames import first_matching_label, with_computed_columns
from epimart.functions.json_objects import folded_key, parse_json_object
from epimart.functions.measures import null_to_zero
from epimart.operators.records import (
    has_known_site,
    with_case_keys,
    with_vaccination_keys,
)
from epimart.runtime import materialize
from epimart.schemas import LINE_POSITION, STAGING_CASES
from epimart.sources.archives import read_archive_lines
from epimart.sources.case_lines import parse_case_lines
from epimart.sources.links import extract_page_links
from epimart.sources.vaccination_lines import parse_vaccination_lines


def offending_case_lines(
    lines: DataFrame, position: Sequence[str] = LINE_POSITION
) -> DataFrame:
    """Return the JSON lines that would fail the load or fact build, with their first ``reason``."""
    parsed = parse_case_lines(lines).withColumnRenamed("reason", "line_reason")
    return _select_invalid_lines(with_case_keys(parsed), position)


def find_invalid_archive_lines(archives: DataFrame) -> DataFrame:
    """Return invalid case lines in archives, plus a row marking where a corrupt archive fails."""
    invalid_lines = offending_case_lines(
        read_archive_lines(archives), position=["url", "line_no"]
    )
    reason = when(isnull("line_text"), "damaged_archive").otherwise(col("reason"))
    return invalid_lines.withColumns(
        {"reason": reason, "line_text": make_valid_utf8("line_text")}
    )


def find_invalid_vaccination_lines(lines: DataFrame) -> DataFrame:
    """Return the delimited lines that would fail the load or fact build, with their ``reason``.

    The build drops unknown sites before validating dates, so those lines can only fail the load.
    """
    parsed = parse_vaccination_lines(lines.filter(col("line_no") != 1))
    keyed = with_vaccination_keys(parsed.withColumnRenamed("reason", "line_reason"))
    validated = keyed.withColumn("reason", when(has_known_site(), col("reason")))
    return _select_invalid_lines(validated, LINE_POSITION)


def _select_invalid_lines(validated: DataFrame, position: Sequence[str]) -> DataFrame:
    reason = coalesce("line_reason", "reason").alias("reason")
    return validated.select(*position, reason, "line_text").dropna(subset="reason")


def count_json_keys(lines: DataFrame) -> DataFrame:
    """Count the objects using each JSON key per snapshot, and map keys to staging columns."""
    keys = parse_json_object(col("line_text"), map_keys)
    objects = with_computed_columns(lines, keys=keys).dropna(subset="keys")
    # There are few distinct key lists, so explode once per list rather than once per line.
    key_lists = materialize(objects.groupBy("snapshot_date", "keys").count())
    object_counts = key_lists.groupBy("snapshot_date").agg(
        F.sum("count").alias("n_objects")
    )
    key_counts = (
        key_lists.withColumn("json_key", explode(array_distinct("keys")))
        .groupBy("snapshot_date", "json_key")
        .agg(F.sum("count").alias("n_lines"))
    )
    normalized_key = folded_key(col("json_key"))
    return key_counts.join(object_counts, "snapshot_date").select(
        "snapshot_date",
        "json_key",
        when(normalized_key.isin(STAGING_CASES.names), normalized_key).alias(
            "column_name"
        ),
        "n_lines",
        (col("n_lines") / col("n_objects")).alias("line_share"),
        F.min("snapshot_date").over(Window.partitionBy("json_key")).alias("first_seen"),
    )


def check_archive_availability(
    pages: DataFrame, archives: DataFrame, normalize_url: Callable[[Column], Column]
) -> DataFrame:
    """Classify each linked or stored archive URL as 'available', 'dead_link' or 'unlinked'.

    ``normalize_url`` turns a URL into the join key that matches links to archives.
    """
    linked = (
        extract_page_links(pages)
        .groupBy(col("href").alias("url"))
        .agg(count_distinct("page_id").alias("n_pages"))
    )
    stored = archives.select(col("url").alias("held_url"), "stored_bytes")
    status = first_matching_label(
        {"dead_link": isnull("stored_bytes"), "unlinked": isnull("n_pages")},
        "available",
    )
    is_archive = isnotnull("stored_bytes") | col("url").endswith(".xz")
    urls = linked.join(
        stored, normalize_url(col("url")) == normalize_url(col("held_url")), "full"
    )
    urls = urls.withColumn("url", coalesce("url", "held_url")).filter(is_archive)
    return urls.select(
        "url",
        status.alias("status"),
        null_to_zero("n_pages").alias("n_pages"),
        "stored_bytes",
    )
