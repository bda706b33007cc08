"""Helpers for running streaming queries over all available data, with exactly-once results across restarts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from starcast.runtime import create_local_df
from starcast.sources.keyed_table import KeyedTable
from starcast.sources.outputs import OutputFolder


def run_available_now(
    writer: DataStreamWriter, outputs: OutputFolder, name: str
) -> None:
    """Process all available files, checkpointing offsets and state alongside the data in the output folder."""
    checkpoint_dir = outputs.root / f"_stream_progress/{name}"
    writer.option("checkpointLocation", str(checkpoint_dir)).trigger(
        availableNow=True
    ).start().awaitTermination()


def sync_aggregate_table(
    aggregate_df: DataFrame, outputs: OutputFolder, name: str, keys: Sequence[str]
) -> DataFrame:
    """Upsert a streaming aggregate into a table with one row per key and return the table's current contents.

    The running totals are kept in Spark's state store. No watermark is set because late rows must be counted.
    """
    table = KeyedTable(outputs, name, keys)
    table.start_from(create_local_df(outputs.spark, [], aggregate_df.schema.toDDL()))
    run_available_now(
        aggregate_df.writeStream.outputMode("update").foreachBatch(table.merge),
        outputs,
        name,
    )
    return table.current()
