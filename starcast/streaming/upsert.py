"""Streaming upsert of CSV exports into the review table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starcast.plans.exchange.csv_jobs import parse_review_files
from starcast.runtime import cached, create_local_df
from starcast.sources.csv_bodies import accepted, get_rejected_records
from starcast.sources.keyed_table import KeyedTable, keep_last_by
from starcast.sources.outputs import OutputFolder
from starcast.sources.schemas import REVIEW_SCHEMA
from starcast.sources.tables import RawTables
from starcast.streaming.runner import run_available_now

LINEAGE_COLUMNS = {"exported_at": "timestamp_ntz", "file_id": "bigint"}


def stream_review_upsert(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new review files into the review table on ``review_id`` and quarantine malformed records.

    The latest record is chosen by ``exported_at``, then ``file_id``, then ``row_id``. This ordering is independent of
    arrival time, so late or duplicate files never overwrite newer values. Rows from the initial load have no export
    timestamp and are replaced by any matching record.
    """
    tables = RawTables(spark, data_dir)
    outputs = OutputFolder(spark, out_dir)
    review_table = KeyedTable(
        outputs,
        "current_reviews",
        ["review_id"],
        keep_last_by(*LINEAGE_COLUMNS, "row_id"),
    )
    null_lineage = {
        name: lit(None).cast(data_type) for name, data_type in LINEAGE_COLUMNS.items()
    }
    review_table.start_from(tables.read("review_train").withColumns(null_lineage))
    quarantine_table = KeyedTable(
        outputs, "current_reviews_quarantine", ["file_id", "record_no"], keep_last_by()
    )
    quarantine_table.start_from(
        create_local_df(
            spark, [], "file_id bigint, record_no int, reason string, record string"
        )
    )

    def merge_batch(files_df: DataFrame, batch_id: int) -> None:
        with cached(parse_review_files(files_df)) as records_df:
            quarantine_table.merge(get_rejected_records(records_df), batch_id)
            review_table.merge(
                accepted(records_df).select(*REVIEW_SCHEMA, *LINEAGE_COLUMNS), batch_id
            )

    run_available_now(
        tables.stream("csv_files").writeStream.foreachBatch(merge_batch),
        outputs,
        review_table.name,
    )
    return review_table.current().drop("row_id", "exported_at")
