"""Helpers for starting streaming queries, deduplicating their input and writing micro-batches."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from storefolio.operators.joins import broadcast_if_small
from storefolio.sources.tables import Tables


def start_append_stream(
    df: DataFrame, path: str, checkpoint_dir: str, interval: str | None
) -> StreamingQuery:
    """Append a stream to a Parquet table with exactly-once semantics."""
    return _configure_writer(
        df.writeStream.format("parquet"), checkpoint_dir, interval
    ).start(path)


def start_foreach_batch(
    df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``process_batch`` with each batch's new or updated rows. The last batch may be replayed after a restart."""
    return _configure_writer(
        df.writeStream.outputMode("update").foreachBatch(process_batch),
        checkpoint_dir,
        interval,
    ).start()


def _configure_writer(
    writer: DataStreamWriter, checkpoint_dir: str, interval: str | None
) -> DataStreamWriter:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    running = list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in running:
            query.stop()


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Drop duplicate rows from a stream.

    Spark shuffles every row to its state store partition, so a heavily duplicated row would overload one task. To
    limit this skew, each Arrow batch is deduplicated locally before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates()


def get_existing_ids(
    tables: Tables, table_name: str, batch_df: DataFrame, key_col: str = "file_id"
) -> DataFrame:
    """Return the table's existing ``key_col`` values to deduplicate ``batch_df`` against.

    A large table is filtered to the batch's IDs as it is scanned, to avoid shuffling the full table on every batch.
    """
    ids = batch_df.select(key_col)
    existing_ids = tables.read_or_empty(table_name, ids.schema.toDDL())
    return (
        existing_ids
        if tables.is_small(table_name)
        else existing_ids.join(broadcast_if_small(ids.distinct()), key_col, "left_semi")
    )
