"""Split text into overlapping chunks."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefolio.operators.inference import Embedder
from storefolio.operators.ranking import with_global_position
from storefolio.sources.tables import Tables

CHUNK_SIZE = 1000
CHUNK_OVERLAP = 200

# Records the chunk id high-water mark before each sync, so that the ids of deleted chunks are never reused.
USED_IDS_TABLE = "chunk_ids_used"


def chunk_text(
    documents: DataFrame, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP
) -> DataFrame:
    """Explode ``text`` into one row per chunk, replacing it with ``chunk_index``, ``start_offset`` and ``chunk``.

    Sizes are in code points. A chunk is emitted only if it extends past the previous one; empty text yields no rows.
    """
    if not 0 <= overlap < size:
        raise ValueError(
            f"The overlap must be at least 0 and below the size {size}, but is {overlap}"
        )
    stride = size - overlap
    # Single pass: capture a chunk in a lookahead, then advance by the stride. Extracting each chunk with
    # substring would rescan the UTF-8 text from its start every time.
    chunk_pattern = (
        rf"(?s)\G(?:\A|(?=.{{{overlap + 1}}}))(?=(.{{1,{size}}}+)).{{1,{stride}}}+"
    )
    passthrough_columns = [column for column in documents.columns if column != "text"]
    chunks = F.posexplode(F.regexp_extract_all("text", F.lit(chunk_pattern), 1)).alias(
        "chunk_index", "chunk"
    )
    return documents.select(*passthrough_columns, chunks).select(
        *passthrough_columns,
        "chunk_index",
        (F.col("chunk_index") * stride).alias("start_offset"),
        "chunk",
    )


def build_passage_rows(files: DataFrame) -> DataFrame:
    """Build chunk table rows from decoded files, without ``chunk_id`` and ``embedding``."""
    return chunk_text(
        files.select("file_id", "full_name", "modified_at", "text")
    ).select(
        F.substring_index("full_name", "/", 1).alias("library_name"),
        F.to_json(
            F.struct(F.col("file_id").alias("id"), F.col("full_name").alias("fullName"))
        ).alias("metadata"),
        "chunk_index",
        "chunk",
        F.col("modified_at").alias("ingested_at"),
    )


def chunk_rows(
    files: DataFrame, first_id: int, embedder: Embedder | None = None
) -> DataFrame:
    """Build chunk table rows from decoded files, with sequential ids from ``first_id`` in file and chunk order.

    Embeddings are null unless ``embedder`` is given, which must be the one used for the stored chunks.
    """
    chunks = build_passage_rows(files)
    return with_global_position(chunks, ["metadata", "chunk_index"]).select(
        (first_id + F.col("position")).alias("chunk_id"),
        *chunks.columns,
        (embedder(F.col("chunk")) if embedder else F.lit(None))
        .cast("array<float>")
        .alias("embedding"),
    )


def next_chunk_id(*table_sets: Tables) -> int:
    """Return the maximum id across all ``docs_chunks`` and ``chunk_ids_used`` tables plus one, or 0 if none exists."""
    table_names = ("docs_chunks", USED_IDS_TABLE)
    used_ids = (
        tables.read_or_empty(name, "chunk_id bigint")
        for tables in table_sets
        for name in table_names
    )
    return (
        reduce(DataFrame.union, used_ids)
        .select(F.coalesce(F.max("chunk_id") + 1, F.lit(0)))
        .first()[0]
    )
