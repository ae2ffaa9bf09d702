"""File discovery for folder trees of any size, treating the file listing and ingestion log as regular tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storefolio.session import checkpoint
from storefolio.sources.files import (
    DOCUMENT_EXTENSIONS,
    can_walk,
    read_files,
    walk_files,
    stream_files,
)
from storefolio.sources.folders import Location
from storefolio.sources.tables import Tables
from storefolio.streaming.sinks import start_foreach_batch

INGESTED_FILES = "taken_files"
INGESTED_FILES_SCHEMA = "stored_path string, length bigint, batch_id bigint"


@dataclass(frozen=True)
class WatchedFolder:
    """Streams the documents under ``root``, ingesting each path once as long as ``checkpoint_dir`` is retained."""

    spark: SparkSession
    root: str
    checkpoint_dir: str
    extensions: Sequence[str] = DOCUMENT_EXTENSIONS

    def needs_file_source(self) -> bool:
        """Return whether only Spark's file source can read the tree, or the checkpoint was created with that source."""
        if Location(self.spark, f"{self.checkpoint_dir}/sources/0").exists():
            return True
        return not (
            Location(self.spark, f"{self.checkpoint_dir}/offsets").exists()
            or can_walk(self.spark, self.root)
        )

    def file_source(self) -> DataFrame:
        """Return the documents as a streaming DataFrame using Spark's file source."""
        return stream_files(self.spark, self.root, self.extensions)

    def start(
        self, process_batch: Callable[[DataFrame, int], None], interval: str | None
    ) -> StreamingQuery:
        """Call ``process_batch`` whenever new files are found, passing their rows in the ``scan_files`` schema.

        A batch's files are recorded before they are read, so a batch replayed after a restart gets the same files.
        """
        if self.needs_file_source():
            return start_foreach_batch(
                self.file_source(), process_batch, self.checkpoint_dir, interval
            )
        state = Tables(self.spark, self.checkpoint_dir)

        def ingest_new_files(_: DataFrame, batch_id: int) -> None:
            seen_files = state.read_or_empty(
                INGESTED_FILES, INGESTED_FILES_SCHEMA
            ).hint("merge")
            new_files = checkpoint(
                walk_files(self.spark, self.root, self.extensions).join(
                    seen_files, "stored_path", "anti"
                )
            )
            if state.has_begun(INGESTED_FILES, batch_id) or not new_files.isEmpty():
                manifest = new_files.withColumn(
                    "batch_id", F.lit(batch_id).cast("bigint")
                ).hint("rebalance", "stored_path")
                state.append(INGESTED_FILES, manifest, once_for=batch_id)
                batch_files = state.read(INGESTED_FILES, INGESTED_FILES_SCHEMA).where(
                    F.col("batch_id") == batch_id
                )
                process_batch(read_files(batch_files, self.root), batch_id)

        # The rate source is only a timer: it starts one micro-batch per trigger.
        ticks = (
            self.spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        return start_foreach_batch(
            ticks, ingest_new_files, self.checkpoint_dir, interval
        )
