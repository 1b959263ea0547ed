"""Spark session setup, shared scratch storage and helpers that trigger Spark actions."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from epimart.functions.frames import alias_columns

Result = TypeVar("Result")

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Records compress to a few bytes each, so even small files and shuffles need several tasks.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Landed snapshots have one small directory per file. Listing them on the driver is cheaper
    # than launching a task for each.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    # Most jobs start with the same stages; these settings let them share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(
    master: str | None = None, conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with this library's defaults, which ``conf`` can override.

    The master and all other settings come from spark-submit unless they are passed here.
    """
    builder = SparkSession.builder.appName("epimart").config(
        map=_SESSION_DEFAULTS | (conf or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which outlives any executor.

    Only a single-machine session may do without the setting; it gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="epimart-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/epimart-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint so that repeated reads do not recompute them."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute global aggregate metrics in the same pass."""
    observation = Observation()
    return (
        materialize(rows.observe(observation, *alias_columns(metrics))),
        observation.get,
    )


def cores(rows: DataFrame) -> int:
    """Return the default parallelism of the session that owns ``rows``."""
    return rows.sparkSession.sparkContext.defaultParallelism


def count_input_splits(df: DataFrame) -> int:
    """Return the number of input partitions in a scan without triggering a job."""
    return df.rdd.getNumPartitions()


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition a scan that is expensive to parse if it would use at most half of the cores.

    Spark sizes splits by compressed bytes, so repetitive text can end up in only one or two
    partitions. Scans that already have enough parallelism are not shuffled.
    """
    return df.repartition(cores(df)) if 2 * count_input_splits(df) <= cores(df) else df


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so reading it needs no Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], max_workers: int = 8
) -> Iterator[Result]:
    """Run independent Spark actions concurrently and yield their results in submission order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        for future in futures:
            yield future.result()
