"""Test the physical plan properties that matter for performance at scale."""

import lzma
import random
import re
from unittest import mock

import pytest

from epimart.operators.facts import build_cases_fact
from epimart.operators.feed_audits import offending_case_lines
from epimart.plans import audits, history, ingest, reports
from epimart.sources.archives import read_archive_lines
from epimart.sources.case_lines import parse_case_lines
from epimart.sources.deliveries import DeliveryReader
from epimart.storage.warehouse import Warehouse
from tests.compare import to_sorted_rows
from tests.samples import RUN_DATES

# The JVM interprets larger methods instead of JIT-compiling them.
_MAX_COMPILED_METHOD_SIZE = 8000


@pytest.fixture
def explain(capsys):
    def capture_plan(df, mode="formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def shuffled_rows(plan) -> list[int]:
    """Return the number of shuffle records written by each exchange in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return shuffled_rows(plan.plan())
    metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_counts = [
        n for i in range(children.size()) for n in shuffled_rows(children.apply(i))
    ]
    return [metric.get().value(), *child_counts] if metric.isDefined() else child_counts


def test_incidence_prunes_columns_and_broadcasts_dimension(spark, small_dir, explain):
    plan = explain(reports.district_incidence(spark, small_dir))
    assert (
        "ReadSchema: struct<anzahlfall:int,idlandkreis:string,meldedatumiso:string>"
        in plan
    )
    assert "BroadcastHashJoin LeftOuter BuildRight" in plan


def test_filters_are_pushed_down_to_scans(spark, small_dir, explain):
    ratio_plan = explain(reports.district_vaccination_ratio(spark, small_dir))
    assert (
        "Not(EqualTo(landkreisid_impfort,u))" in ratio_plan
        and "altergruppe" not in ratio_plan
    )
    snapshot_df = DeliveryReader(spark, small_dir).lines_of("case_lines", RUN_DATES[:1])
    assert f"EqualTo(snapshot_date,{RUN_DATES[0]})" in explain(snapshot_df)
    incidence_df = history.incidence_as_first_published(spark, small_dir)
    assert "GreaterThanOrEqual(meldedatumiso," in explain(incidence_df)


@pytest.mark.parametrize(
    "report", [reports.weekly_case_growth, audits.case_count_spikes]
)
def test_district_reports_reuse_fact_partitioning(spark, small_dir, explain, report):
    assert explain(report(spark, small_dir), "simple").count("Exchange") == 2


def test_skewed_district_is_partially_aggregated_before_shuffle(spark):
    records = spark.range(300_000, numPartitions=4).selectExpr(
        "string(date_add(DATE '2021-01-01', int(id % 10))) AS meldedatumiso",
        "string(if(id % 3 = 0, 1001, id % 7)) AS idlandkreis",
        "1 AS anzahlfall",
    )
    fact = build_cases_fact(records)
    assert sum(row.num_cases for row in fact.collect()) == 300_000
    assert max(shuffled_rows(fact._jdf.queryExecution().executedPlan())) <= 4 * 10 * 8


@pytest.mark.parametrize("parse", [parse_case_lines, offending_case_lines])
def test_json_is_parsed_once_and_codegen_fits_jit_limit(
    spark, small_dir, explain, parse
):
    df = parse(DeliveryReader(spark, small_dir).read("case_lines"))
    plan = explain(df)
    assert plan.count("from_json(") == 1 and "Python" not in plan
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
    assert max(map(int, method_sizes)) < _MAX_COMPILED_METHOD_SIZE


def test_vaccination_load_uses_no_python_udfs(spark, small_dir, explain):
    with mock.patch.object(
        Warehouse, "write", autospec=True, side_effect=Warehouse.write
    ) as write:
        ingest.load_staging_vaccinations(spark, small_dir)
    plan = explain(write.call_args.args[2])
    assert "Scan text" in plan and not re.search("Python|Arrow", plan)


def test_only_large_archive_lines_are_shuffled(spark, deliver):
    random_hex = random.Random(1).randbytes(5000).hex().encode()
    contents = {"small": b"line\n" * 1000, "large": b"line\n" * 29 + random_hex}
    rows = [
        {"url": url, "payload": lzma.compress(content)}
        for url, content in contents.items()
    ]
    archives = DeliveryReader(spark, deliver(case_archives=rows)).archives()
    lines = read_archive_lines(archives, large_from_bytes=4000)
    assert sorted(lines.collect()) == sorted(
        to_sorted_rows(read_archive_lines(archives))
    )
    assert max(shuffled_rows(lines._jdf.queryExecution().executedPlan())) == 30
