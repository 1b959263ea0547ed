"""Streaming ingestion of case lines into staging, with invalid lines quarantined."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, isnotnull, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from epimart.functions.measures import total
from epimart.schemas import LINE_POSITION, SNAPSHOT_LINES, STAGING_CASES, extend_schema
from epimart.sources.case_lines import parse_case_lines
from epimart.storage.warehouse import Version, Warehouse
from epimart.streaming.sinks import AVAILABLE_NOW, Trigger, create_stream_writer

STAGING_TABLE = "case_intake_staging"
QUARANTINE_TABLE = "case_intake_quarantine"

_SINK_NAME = "case_intake"
_SINK_SCHEMA = extend_schema(
    StructType([*SNAPSHOT_LINES, *STAGING_CASES]), reason="string", area="string"
)


def start_case_intake(
    lines_df: DataFrame, warehouse: Warehouse, trigger: Trigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append valid lines to staging and invalid lines to quarantine, partitioned by snapshot date.

    Both areas are partitions of one file sink, so each line is parsed once and the sink's metadata
    log commits both outputs of a batch atomically, exactly once. Each area is published as a table.
    """
    is_invalid = isnotnull("reason")
    routed_df = parse_case_lines(lines_df).withColumns(
        {
            "area": when(is_invalid, "quarantine").otherwise("staging"),
            "line_text": when(is_invalid, col("line_text")),
        }
    )
    writer = create_stream_writer(
        routed_df, warehouse, _SINK_NAME, trigger
    ).partitionBy("area", "snapshot_date")
    warehouse.folder.create(_SINK_NAME)
    if warehouse.version(STAGING_TABLE) is None:
        quarantine_version = _get_area_version("quarantine", ["reason", "line_text"])
        warehouse.publish(
            {
                STAGING_TABLE: _get_area_version("staging", STAGING_CASES.names),
                QUARANTINE_TABLE: quarantine_version,
            }
        )
    return writer.start(warehouse.folder.path(_SINK_NAME), format="parquet")


def read_staged_records(warehouse: Warehouse) -> DataFrame:
    """Read the typed staging records with their source line positions."""
    return warehouse.read(STAGING_TABLE).drop("area")


def read_quarantined_lines(warehouse: Warehouse) -> DataFrame:
    """Read the quarantined lines with their position, rejection reason and raw text."""
    return warehouse.read(QUARANTINE_TABLE).drop("area")


def summarize_intake(warehouse: Warehouse) -> DataFrame:
    """Count staged lines, quarantined lines and staged cases per source file."""
    is_staged = col("area") == "staging"
    return (
        _read_sink(warehouse)
        .groupBy("snapshot_date", "file_no")
        .agg(
            count_if(is_staged).alias("n_staged"),
            count_if(~is_staged).alias("n_quarantined"),
            total("anzahlfall", where=is_staged).alias("num_cases"),
        )
    )


def _get_area_version(area: str, column_names: list[str]) -> Version:
    """Return the table version for one area. The sink's log limits reads to committed batches."""
    fields = (_SINK_SCHEMA[name] for name in (*LINE_POSITION, *column_names, "area"))
    dtypes = {field.name: field.dataType.simpleString() for field in fields}
    return Version([_SINK_NAME], dtypes, where=f"area = '{area}'")


def _read_sink(warehouse: Warehouse) -> DataFrame:
    return warehouse.spark.read.schema(_SINK_SCHEMA).parquet(
        warehouse.folder.path(_SINK_NAME)
    )
