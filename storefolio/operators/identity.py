"""Resolve document IDs and staged file paths, and find documents pending classification or extraction."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefolio.functions import paths
from storefolio.functions.jsontext import get_variant_value, with_parsed_json
from storefolio.operators.joins import (
    get_broadcast_threshold,
    fits_broadcast,
    measure_size_bytes,
    prefilter_by_values,
    prefix_join,
    with_prefixes,
)
from storefolio.operators.ranking import first_per_key
from storefolio.session import checkpoint

# Roughly 200 documents per task.
PATH_BYTES_PER_TASK = 16 << 10


def with_chunk_metadata(chunks: DataFrame) -> DataFrame:
    """Add ``file_id`` and ``full_name`` from each chunk's metadata; null where missing or unparsable."""
    metadata_columns = {
        "file_id": get_variant_value("parsed", "id"),
        "full_name": get_variant_value("parsed", "fullName"),
    }
    return (
        with_parsed_json(chunks, "metadata", "parsed")
        .withColumns(metadata_columns)
        .drop("parsed")
    )


def get_chunked_documents(chunks: DataFrame) -> DataFrame:
    """Return ``file_id``, ``full_name`` and the maximum ``chunk_id`` for each distinct metadata string.

    Rows with a null or empty ``file_id`` are dropped. A document's chunks share its metadata, so the metadata is
    deduplicated first and parsed only once.
    """
    distinct_metadata = chunks.groupBy("metadata").agg(
        F.max("chunk_id").alias("chunk_id")
    )
    return (
        with_chunk_metadata(distinct_metadata)
        .where(F.col("file_id") != "")
        .drop("metadata")
    )


def resolve_document_ids(chunks: DataFrame, registry: DataFrame) -> DataFrame:
    """Map each distinct file ID and name in ``chunks`` to the staged paths of registry IDs starting with that ID."""
    documents = checkpoint(
        get_chunked_documents(chunks)
        .select("file_id", paths.file_name("full_name").alias("file_name"))
        .distinct()
    )
    matches = prefix_join(
        documents, registry.select("doc_id").distinct(), "file_id", "doc_id"
    )
    return matches.select(
        "file_id", "file_name", paths.staged_path("doc_id").alias("staged_file_path")
    ).distinct()


def find_unclassified_documents(
    chunks: DataFrame, registry: DataFrame, classified: DataFrame
) -> DataFrame:
    """Return one row per chunked, registered, unclassified document, using its minimum file name and registry ID."""
    pending = checkpoint(
        get_chunked_documents(chunks)
        .groupBy("file_id")
        .agg(F.min(paths.file_name("full_name")).alias("file_name"))
        .join(classified.select("file_id").distinct(), "file_id", "left_anti")
    )
    candidates = prefilter_by_values(
        registry.select("doc_id"), "doc_id", pending.select("file_id"), as_prefixes=True
    )
    prefixes = with_prefixes(candidates, "doc_id", pending, "file_id")
    matches = prefixes.join(
        F.broadcast(pending) if fits_broadcast(pending) else pending, "file_id"
    )
    return matches.groupBy("file_id", "file_name").agg(
        paths.staged_path(F.min("doc_id")).alias("staged_file_path")
    )


def find_unextracted_documents(
    classified: DataFrame, extracted: DataFrame, doc_types: Iterable[str]
) -> DataFrame:
    """Return one row per document of ``doc_types`` that has neither a successful nor a failed extraction."""
    candidates = classified.where(F.col("doc_type").isin(*doc_types)).select(
        "file_id",
        "file_name",
        "staged_file_path",
        "doc_type",
        F.isnull("file_name").alias("is_unnamed"),
    )
    sort_columns = ["staged_file_path", "doc_type", "is_unnamed", "file_name"]
    documents = first_per_key(candidates, "file_id", sort_columns).drop("is_unnamed")
    return documents.join(
        extracted.select("file_id").distinct(), "file_id", "left_anti"
    )


def join_staged_files(
    df: DataFrame, staged: DataFrame, path_column: str = "staged_file_path"
) -> DataFrame:
    """Left join staged files on ``path_column`` to add ``file_found``, ``last_modified`` and ``text``."""
    joined = df.join(staged, F.col(path_column) == F.col("relative_path"), "left")
    return joined.select(
        *df.columns,
        F.isnotnull("relative_path").alias("file_found"),
        "last_modified",
        "text"
    )


def join_pending_staged_files(pending: DataFrame, staged: DataFrame) -> DataFrame:
    """Apply ``join_staged_files`` to pending documents, which are usually a small fraction of the staging table.

    If the pending paths are small enough to broadcast, they filter the table first to avoid shuffling the text of other
    files. The library writes the table sorted by path, so for a short list the scan skips most of it.
    """
    spark = pending.sparkSession
    pending = checkpoint(pending)
    pending_paths = pending.select(F.col("staged_file_path").alias("relative_path"))
    size_bytes = measure_size_bytes(pending_paths)
    if size_bytes <= get_broadcast_threshold(spark):
        staged = prefilter_by_values(staged, "relative_path", pending_paths).join(
            F.broadcast(pending_paths), "relative_path", "left_semi"
        )
        # The pending list is small but its texts are expensive to process, so avoid running it as a single task.
        num_partitions = min(
            spark.sparkContext.defaultParallelism, size_bytes // PATH_BYTES_PER_TASK + 1
        )
        pending = pending.repartition(num_partitions, "staged_file_path")
    return join_staged_files(pending, staged)
