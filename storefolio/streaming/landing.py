"""Streaming jobs that classify and extract each document once.

Processed IDs never expire, so they are looked up in the landing tables instead of being kept in streaming state.
This also makes batch replays idempotent.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storefolio.functions.jsontext import get_variant_value
from storefolio.operators.identity import get_chunked_documents
from storefolio.operators.reshape import findings_array, with_payload
from storefolio.operators.tasklog import logged_run
from storefolio.retail.documents import EXTRACT_TASKS
from storefolio.retail.landing import (
    CLASSIFIED_TABLE,
    DEFAULT_READER,
    EXTRACTED_TABLE,
    DocumentReader,
)
from storefolio.sources.tables import Tables
from storefolio.streaming.sinks import get_existing_ids, start_foreach_batch


def incremental_classify(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = "2 minutes",
    arrivals: DataFrame | None = None,
    reader: DocumentReader = DEFAULT_READER,
) -> list[StreamingQuery]:
    """Classify each document from its full staged text as soon as one of its chunks arrives."""
    source = Tables(spark, input_dir)
    target = Tables(spark, output_dir)
    target.start_from(source, CLASSIFIED_TABLE)

    def process_batch(chunks: DataFrame, _: int) -> None:
        registry = source.read("file_hashes")
        staged_files = source.read("staged_files")
        processed_ids = get_existing_ids(
            target, CLASSIFIED_TABLE, get_chunked_documents(chunks)
        )
        target.append(
            CLASSIFIED_TABLE,
            reader.new_classifications(chunks, registry, staged_files, processed_ids),
        )

    # A micro-batch reads every column of its stream, so prune text and embeddings before foreachBatch.
    chunk_metadata = (arrivals or source.stream("docs_chunks")).select(
        "chunk_id", "metadata"
    )
    return [
        start_foreach_batch(chunk_metadata, process_batch, checkpoint_dir, interval)
    ]


def incremental_extract(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = "2 minutes",
    arrivals: DataFrame | None = None,
    reader: DocumentReader = DEFAULT_READER,
) -> list[StreamingQuery]:
    """Run type-specific extraction on each document as soon as its classification arrives, and log every run."""
    source = Tables(spark, input_dir)
    target = Tables(spark, output_dir)
    target.start_from(source, EXTRACTED_TABLE)

    def process_batch(classified: DataFrame, _: int) -> None:
        with logged_run(target, EXTRACT_TASKS) as log, log.running(*EXTRACT_TASKS):
            processed_ids = get_existing_ids(target, EXTRACTED_TABLE, classified)
            target.append(
                EXTRACTED_TABLE,
                reader.new_extractions(
                    classified, source.read("staged_files"), processed_ids
                ),
            )

    return [
        start_foreach_batch(
            arrivals or source.stream(CLASSIFIED_TABLE),
            process_batch,
            checkpoint_dir,
            interval,
        )
    ]


def added_classifications(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Return the documents classified since the output table was seeded from the input table."""
    return _read_added_rows(spark, input_dir, output_dir, CLASSIFIED_TABLE).select(
        "file_id", "staged_file_path", "doc_type", "classify_label"
    )


def added_extractions(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Return the outcome, store and finding count of each extraction added since the output table was seeded."""
    return with_payload(
        _read_added_rows(spark, input_dir, output_dir, EXTRACTED_TABLE)
    ).select(
        "file_id",
        "relative_path",
        "doc_type",
        F.isnotnull("extract_error").alias("failed"),
        get_variant_value("payload", "store_number").alias("store_number"),
        F.zeroifnull(F.array_size(findings_array("Description")))
        .cast("bigint")
        .alias("finding_count"),
    )


def _read_added_rows(
    spark: SparkSession, input_dir: str, output_dir: str, table_name: str
) -> DataFrame:
    source_ids = Tables(spark, input_dir).read(table_name).select("file_id").distinct()
    return (
        Tables(spark, output_dir)
        .read(table_name)
        .join(source_ids, "file_id", "left_anti")
    )
