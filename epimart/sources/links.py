"""Extract snapshot file links from the publishers' download pages."""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    lit,
    posexplode,
    regexp_extract_all,
    sequence,
)

from epimart.functions.anchors import (
    decode_entities,
    extract_file_name,
    extract_raw_hrefs,
)
from epimart.functions.conversions import iso_date

# Use a lookahead so that overlapping dates are all matched.
_DATE_LOOKAHEAD_PATTERN = "(?=([0-9]{4}-[0-9]{2}-[0-9]{2}))"


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return ``page_id``, ``link_no`` (in page order), ``href`` and ``file_name`` for each link."""
    anchors = pages.select(
        "page_id", posexplode(extract_raw_hrefs(col("html"))).alias("index", "raw")
    )
    links = anchors.select(
        "page_id",
        (col("index") + 1).alias("link_no"),
        decode_entities(col("raw")).alias("href"),
    )
    return links.withColumn("file_name", extract_file_name(col("href")))


def get_latest_links(
    pages: DataFrame, first_date: dt.date, last_date: dt.date
) -> DataFrame:
    """For each page and run date, return the latest link containing that date, or null if none.

    Uploaded file names end in a timestamp, so the lexicographic maximum is the latest. Dates are
    extracted from each link once, rather than testing each link against every date in the range.
    """
    if first_date > last_date:
        raise ValueError(f"the range {first_date} to {last_date} is empty")
    date_matches = array_distinct(
        regexp_extract_all("href", lit(_DATE_LOOKAHEAD_PATTERN), 1)
    )
    candidates = (
        extract_page_links(pages)
        .select("page_id", "href", explode(date_matches).alias("mention"))
        .select("page_id", iso_date(col("mention")).alias("run_date"), "href")
        .filter(col("run_date").between(first_date, last_date))
    )
    run_dates = sequence(lit(first_date), lit(last_date))
    date_spine = pages.select("page_id", explode(run_dates).alias("run_date"))
    return (
        candidates.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("page_id", "run_date")
        .agg(count("href").alias("n_candidates"), F.max("href").alias("href"))
        .withColumn("file_name", extract_file_name(col("href")))
    )
