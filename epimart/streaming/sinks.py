"""Helpers for writing streaming DataFrames to a warehouse."""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from epimart.storage.keyed_table import KeyedTable
from epimart.storage.warehouse import Warehouse

Trigger = Mapping[str, Any]

# Process all available data, then stop. Pass {"processingTime": "1 minute"} to keep running.
AVAILABLE_NOW: Trigger = {"availableNow": True}


def create_stream_writer(
    stream_df: DataFrame, warehouse: Warehouse, name: str, trigger: Trigger
) -> DataStreamWriter:
    """Create a stream writer that checkpoints in the warehouse, alongside its target table."""
    checkpoint_path = warehouse.folder.path(f"_streams/{name}")
    return stream_df.writeStream.option("checkpointLocation", checkpoint_path).trigger(
        **trigger
    )


def upsert_totals(
    totals_df: DataFrame,
    warehouse: Warehouse,
    table: KeyedTable,
    build_changes: Callable[[DataFrame], DataFrame],
    trigger: Trigger,
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation into a keyed table on each micro-batch."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_applied(batch_id):
            # Already applied, but the batch must still be evaluated to commit aggregation state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.apply(build_changes(batch_df), batch_id)

    writer = create_stream_writer(totals_df, warehouse, table.name, trigger).outputMode(
        "update"
    )
    return writer.foreachBatch(upsert_batch).start()
