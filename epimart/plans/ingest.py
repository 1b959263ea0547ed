"""Entry points that discover, extract, land and stage the source files."""

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, isnull, lit, when

from epimart.jobs.lanes import CasePipeline, VaccinationPipeline, load_staging
from epimart.plans.inputs import (
    FIRST_RUN_DATE,
    LAST_RUN_DATE,
    read_input_table,
    open_stores,
)
from epimart.runtime import (
    materialize_with_metrics,
    new_scratch_dir,
    repartition_for_parsing,
)
from epimart.sources.archives import unpack_archives
from epimart.sources.deliveries import DeliveryReader
from epimart.sources.links import get_latest_links, extract_page_links
from epimart.storage import landing
from epimart.storage.files import Folder

log = logging.getLogger(__name__)


def index_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all links from the publishers' download pages, in page order."""
    return extract_page_links(
        repartition_for_parsing(read_input_table(spark, data_dir, "index_pages"))
    )


def latest_snapshot_links(
    spark: SparkSession,
    data_dir: str,
    *,
    first_date: dt.date = FIRST_RUN_DATE,
    last_date: dt.date = LAST_RUN_DATE,
) -> DataFrame:
    """Return the latest upload per publisher and run date.

    If a page has no file for a date, the link is null and a warning is logged.
    """
    links = get_latest_links(
        repartition_for_parsing(read_input_table(spark, data_dir, "index_pages")),
        first_date,
        last_date,
    )
    missing_date = when(isnull("href"), col("run_date").cast("string"))
    links, missing = materialize_with_metrics(
        links, files=count(missing_date), dates=collect_set(missing_date)
    )
    if missing["files"]:
        log.warning(
            "%d uploads are missing, for %s", missing["files"], sorted(missing["dates"])
        )
    return links


def unpack_case_archives(
    spark: SparkSession,
    data_dir: str,
    *,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
    release_copies: bool = False,
) -> DataFrame:
    """Extract each case archive to a line-delimited file; record its integrity, size and checksum.

    Files are written to ``unpacked_archives``. The metadata is published as the
    ``archive_manifest`` table, which also maps each URL to its output file and starting line.
    """
    warehouse, landing_zone = open_stores(spark, warehouse_dir, landing_dir)
    temp_dir = landing_zone.create(landing_zone.draft())
    with DeliveryReader(spark, data_dir, release_copies).archive_files(
        landing_zone
    ) as files:
        unpacked = unpack_archives(files, lit(landing_zone.uri(temp_dir)))
        manifest = warehouse.write("archive_manifest", unpacked)
    landing_zone.swap_in(temp_dir, "unpacked_archives")
    warehouse.publish({"archive_manifest": manifest})
    return warehouse.scan(manifest).drop("lines_file", "first_line")


def land_snapshot_files(
    spark: SparkSession,
    data_dir: str,
    *,
    landing_dir: str | None = None,
    dry_run: bool = False,
    runs: int = 2,
) -> DataFrame:
    """Write all raw snapshots to the landing zone under date-based keys and return stored counts.

    A dry run always logs the targets first. With ``dry_run``, stop there and return the planned
    manifest. Otherwise the files are written ``runs`` times: the second run verifies that writes to
    this store are idempotent, overwriting keys without duplicates. Routine use needs only one run.
    """
    landing_zone = Folder(spark, landing_dir or new_scratch_dir(spark))
    sources = {
        landing.CASE_FEED: read_input_table(spark, data_dir, "case_lines"),
        landing.VACCINATION_FEED: read_input_table(
            spark, data_dir, "vaccination_lines"
        ),
    }
    keys = landing.land_lines(landing_zone, sources, dry_run=True)
    if dry_run:
        return landing.build_planned_manifest(sources)
    for _ in range(runs):
        keys = landing.land_lines(landing_zone, sources)
    return landing.build_stored_manifest(spark, landing_zone, keys)


def load_staging_cases(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: dt.date = LAST_RUN_DATE,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the case staging table with one day's JSON lines if all lines are valid."""
    pipeline = CasePipeline(
        DeliveryReader(spark, data_dir), *open_stores(spark, warehouse_dir, landing_dir)
    )
    return load_staging(pipeline, "load_staging_cases", run_date).deliver(strict)


def load_staging_vaccinations(
    spark: SparkSession,
    data_dir: str,
    *,
    run_date: dt.date = LAST_RUN_DATE,
    warehouse_dir: str | None = None,
    landing_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the vaccination staging table with one day's files if all lines are valid."""
    pipeline = VaccinationPipeline(
        DeliveryReader(spark, data_dir), *open_stores(spark, warehouse_dir, landing_dir)
    )
    return load_staging(pipeline, "load_staging_vaccinations", run_date).deliver(strict)
