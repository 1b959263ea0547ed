"""Tests that estimates stay within their error bounds and optimized exact operators stay exact."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from epimart.operators.estimates import estimate_fact_sizes
from epimart.operators.staging_audits import profile_columns, find_duplicate_records
from epimart.plans import audits
from epimart.sources.deliveries import DeliveryReader
from tests import plain
from tests.compare import assert_rows, run_duckdb_statement
from tests.samples import RUN_DATES, case

SOURCES = {
    "cases": ("case_history", "date"),
    "vaccinations": ("vaccination_history", "vaccination_date"),
}


def test_fact_size_estimates_are_within_five_percent(spark, any_dir):
    row_counts, keys = Counter(), defaultdict(set)
    for name, (source, date_col) in SOURCES.items():
        for row in plain.table(any_dir, source):
            row_counts.update([(name, row["snapshot_date"]), (name, None)])
        for row in run_duckdb_statement(any_dir, f"{source}_records").to_pylist():
            if row["is_good"]:
                for snapshot_date in (row["snapshot_date"], None):
                    keys[name, snapshot_date].add((row[date_col], row["district_id"]))
    estimates = audits.approx_fact_sizes(spark, any_dir).collect()
    assert_rows(
        [row[:3] for row in estimates], [(*key, n) for key, n in row_counts.items()]
    )
    for row in estimates:
        assert row.fact_rows_estimate == pytest.approx(len(keys[row[:2]]), rel=0.05)


def test_fact_size_estimates_stay_accurate_above_sketch_capacity(spark, empty_dir):
    cases_df = spark.range(400_000).select(
        lit(RUN_DATES[0]).alias("snapshot_date"),
        lit("2021-01-01").alias("meldedatumiso"),
        expr("string(id div 2)").alias("idlandkreis"),
    )
    empty_vaccinations_df = DeliveryReader(spark, empty_dir).read("vaccination_history")
    for row in estimate_fact_sizes(cases_df, empty_vaccinations_df).collect():
        assert row.fact_rows_estimate == pytest.approx(200_000, rel=0.05)


@pytest.fixture
def copied_records(spark, deliver):
    """Create records with IDs at bitmap word boundaries, each occurring one to five times."""
    ids = [None, -(2**63), -65, -64, -1, 0, 1, 63, 64, 200, 201, 300, 2**40, 2**63 - 1]
    counts = dict(zip(ids, [3, 2, 1, 2, 4, 1, 2, 1, 5, 2, 3, 3, 1, 2], strict=True))
    records = [
        case(None, "1", 2, objectid=id_) for id_, n in counts.items() for _ in range(n)
    ]
    records.append(case(None, "1", 2, objectid=63, landkreis="same id, other label"))
    return counts, DeliveryReader(spark, deliver(staging_cases=records)).read(
        "staging_cases"
    )


@pytest.mark.parametrize("max_words", [0, 1000])
def test_finds_duplicates_with_and_without_broadcast(copied_records, max_words):
    counts, cases_df = copied_records
    expected = [(id_, None, "1", n, 2 * (n - 1)) for id_, n in counts.items() if n > 1]
    assert_rows(find_duplicate_records(cases_df, max_words), expected)


def test_distinct_integers_are_counted_exactly(copied_records):
    counts, cases_df = copied_records
    profile = profile_columns(cases_df, "staged").filter("column_name = 'objectid'")
    assert_rows(
        profile.select("n_null", "n_distinct"), [(counts[None], len(counts) - 1)]
    )
