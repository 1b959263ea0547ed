"""Test that scratch directories use shared storage and metrics stay correct on task retries."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, count, when

from epimart.jobs.outcome import TableSpec, write_valid_rows
from epimart.runtime import (
    materialize_with_metrics,
    new_scratch_dir,
    get_checkpoint_dir,
)
from tests.faults import fail_first_attempt


def test_scratch_dir_is_under_checkpoint_dir(spark):
    assert new_scratch_dir(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize(
    "master", ["yarn", "spark://example:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_retried_tasks_are_counted_once(spark, warehouse):
    df = fail_first_attempt(spark.range(100)).withColumn(
        "reason", when(col("id") < 10, "small")
    )
    _, metrics = materialize_with_metrics(df, n_rows=count("*"))
    result = write_valid_rows(
        warehouse, df, TableSpec("numbers", ["id"], ["small"], total="id")
    )
    assert metrics == {"n_rows": 100}
    assert (result.faults, result.row_count, result.total) == (
        {"small": 10},
        90,
        sum(range(10, 100)),
    )
    assert warehouse.scan(result.version).count() == 90
