"""Date and district key parsing, validation and pre-aggregation of staged records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull

from epimart.functions.conversions import (
    conversion_failed,
    is_digits,
    iso_date,
    padded_integer,
    unsigned_integer,
)
from epimart.functions.frames import (
    first_matching_label,
    alias_columns,
    with_computed_columns,
)
from epimart.functions.measures import sum_where

ROW_REJECT_REASONS = ("bad_date", "bad_district")

# The publisher's sentinel value for a vaccination site whose district is unknown.
UNKNOWN_SITE = "u"

# Maps each dose column of the fact to the publisher's protection code (impfschutz).
DOSE_KINDS = {
    "incomplete_vaccination_count": 1,
    "complete_vaccination_count": 2,
    "booster_vaccination_count": 3,
}


def filter_valid(validated: DataFrame) -> DataFrame:
    """Keep the rows with no reject ``reason`` and drop that column."""
    return validated.filter(isnull("reason")).drop("reason")


def with_case_keys(records: DataFrame) -> DataFrame:
    """Add ``date``, ``district_id`` and ``reason``. Nulls are valid; other values must parse."""
    raw_date = col("meldedatumiso")
    raw_district = col("idlandkreis")
    keyed = with_computed_columns(
        records, date=iso_date(raw_date), district_id=padded_integer(raw_district)
    )
    reject_rules = {
        "bad_date": conversion_failed(raw_date, col("date")),
        "bad_district": conversion_failed(raw_district, col("district_id")),
    }
    return keyed.withColumn("reason", first_matching_label(reject_rules))


def has_known_site() -> Column:
    """Check whether a vaccination record has a known site; the fact excludes those that do not."""
    site = col("landkreisid_impfort")
    return site.isNotNull() & (site != UNKNOWN_SITE)


def with_vaccination_keys(records: DataFrame) -> DataFrame:
    """Add ``vaccination_date``, ``district_id`` and ``reason``.

    A site that is not all digits is still valid: its doses count under the null district. Only
    digit strings that overflow the id type are rejected.
    """
    raw_date = col("impfdatum")
    raw_site = col("landkreisid_impfort")
    keyed = with_computed_columns(
        records,
        vaccination_date=iso_date(raw_date),
        district_id=unsigned_integer(raw_site),
    )
    reject_rules = {
        "bad_date": conversion_failed(raw_date, col("vaccination_date")),
        "bad_district": isnull("district_id") & is_digits(raw_site),
    }
    return keyed.withColumn("reason", first_matching_label(reject_rules))


def pre_aggregate_cases(
    records: DataFrame, by: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Compute partial sums of ``num_cases`` and any extra aggregates, with keys and ``reason``.

    Records are grouped by their raw key strings, so keys are parsed once per group instead of once
    per record. Different strings for the same key remain separate rows, which callers must sum.
    """
    measures = {"num_cases": F.sum("anzahlfall"), **extra_aggs}
    grouped = records.groupBy(*by, "meldedatumiso", "idlandkreis")
    partial_sums = grouped.agg(*alias_columns(measures))
    return with_case_keys(partial_sums).drop("meldedatumiso", "idlandkreis")


def pre_aggregate_vaccinations(
    records: DataFrame, by: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Compute partial sums of each dose kind at known sites; see :func:`pre_aggregate_cases`."""
    dose_kind = col("impfschutz")
    measures = {
        name: sum_where(dose_kind == code, "anzahl")
        for name, code in DOSE_KINDS.items()
    } | extra_aggs
    grouped = records.filter(has_known_site()).groupBy(
        *by, "impfdatum", "landkreisid_impfort"
    )
    partial_sums = grouped.agg(*alias_columns(measures))
    return with_vaccination_keys(partial_sums).drop("impfdatum", "landkreisid_impfort")


def merge_partial_sums(
    partial_sums: DataFrame, partition_keys: Sequence[str], *extra_keys: str
) -> DataFrame:
    """Merge partial sums into one row per key, summing every other column.

    Repartitioning by ``partition_keys`` lets downstream windows on those keys avoid another
    shuffle. The input is pre-aggregated, so even a district with a third of all records causes
    no skew.
    """
    keys = [*partition_keys, *extra_keys]
    measures = [
        F.sum(name).alias(name) for name in partial_sums.columns if name not in keys
    ]
    return partial_sums.repartition(*partition_keys).groupBy(*keys).agg(*measures)
