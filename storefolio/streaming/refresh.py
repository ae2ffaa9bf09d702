"""Streaming jobs that incrementally refresh derived tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storefolio.operators.reshape import (
    TableLayout,
    structured_records,
    structured_table,
    table_name,
)
from storefolio.retail.derived import index_derivation, table_derivation
from storefolio.retail.landing import EXTRACTED_TABLE
from storefolio.retail.reports import document_severities
from storefolio.retail.search import (
    CHUNK_INDEX,
    CHUNK_INDEX_FOLDER,
    FINDINGS_INDEX,
    findings_corpus,
    indexable_chunks,
)
from storefolio.retail.tables import (
    INCIDENT_REPORTS,
    INSPECTION_FINDINGS,
    LAYOUTS,
    read_stored_records,
)
from storefolio.search.index import IndexSpec, SearchIndex, add_segment
from storefolio.session import checkpoint, run_concurrently, temporary_settings
from storefolio.sources.keyed import KeyedTable
from storefolio.sources.lineage import Derivation
from storefolio.sources.tables import Tables
from storefolio.streaming.sinks import (
    deduplicate_stream,
    get_existing_ids,
    start_foreach_batch,
)

STORE_RISK = "store_risk"

ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def refresh_tables(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = "5 minutes",
    arrivals: DataFrame | None = None,
) -> list[StreamingQuery]:
    """Keep the four structured tables up to date as extraction rows arrive.

    Each table has its own query and checkpoint, so an interruption between table writes needs no repair. If a batch
    job has built a table since the last run, only rows not covered by that build are appended.
    """
    source = Tables(spark, input_dir)
    target = Tables(spark, output_dir)

    def start_query(layout: TableLayout) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            target.append(layout.name, batch_df, once_for=batch_id)

        reset_table = partial(
            target.replace, layout.name, target.empty(layout.name, layout.schema)
        )
        derivation = table_derivation(source, target, layout)
        extractions, checkpoint_path = derivation.resume(
            f"{checkpoint_dir}/{layout.name}", arrivals, reset_table
        )
        return start_foreach_batch(
            structured_table(extractions, layout),
            process_batch,
            checkpoint_path,
            interval,
        )

    return run_concurrently(spark, (partial(start_query, layout) for layout in LAYOUTS))


def rows_per_document(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return row counts per file and store for each table maintained by ``refresh_tables``."""
    records = read_stored_records(Tables(spark, output_dir))
    return records.groupBy(table_name(LAYOUTS), "file_id", "store_number").agg(
        F.count("*").alias("row_count")
    )


def refresh_search_index(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = "1 hour",
    arrivals: DataFrame | None = None,
    spec: IndexSpec = FINDINGS_INDEX,
) -> list[StreamingQuery]:
    """Keep the findings index up to date by adding each batch of extraction rows as a segment.

    If a batch job has built the index since the last run, only rows not covered by that build are added.
    """
    source = Tables(spark, input_dir)
    derivation = index_derivation(source, Tables(spark, output_dir))
    reset_index = partial(
        SearchIndex.build,
        findings_corpus(source.empty(EXTRACTED_TABLE)),
        spec,
        derivation.target,
    )
    extractions, checkpoint_path = derivation.resume(
        checkpoint_dir, arrivals, reset_index
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        add_segment(batch_df, spec, derivation.target, segment=batch_id)

    return [
        start_foreach_batch(
            findings_corpus(extractions), process_batch, checkpoint_path, interval
        )
    ]


def refresh_chunk_index(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = "1 hour",
    arrivals: DataFrame | None = None,
) -> list[StreamingQuery]:
    """Keep the chunk index up to date by adding each batch's unindexed chunks as a segment.

    Users with access to a folder can search its new chunks immediately. New folders, direct shares of new documents
    and moves take effect on the next ``update_chunk_access`` run.
    """
    index_tables = Tables(spark, output_dir).below(CHUNK_INDEX_FOLDER)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_chunks = batch_df.join(
            get_existing_ids(index_tables, "entries", batch_df, "chunk_id"),
            "chunk_id",
            "left_anti",
        )
        add_segment(
            indexable_chunks(new_chunks), CHUNK_INDEX, index_tables, segment=batch_id
        )

    chunks = arrivals or Tables(spark, input_dir).stream("docs_chunks")
    return [start_foreach_batch(chunks, process_batch, checkpoint_dir, interval)]


def stream_store_risk(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = "5 minutes",
    arrivals: DataFrame | None = None,
    state_partitions: int | None = None,
) -> list[StreamingQuery]:
    """Keep each store's risk summary up to date as inspections and incidents arrive.

    Structured Streaming does not support distinct counts, so rows are deduplicated and then counted. Every row emits
    an ``is_severe=False`` flag for the total document count, and a severe row also emits an ``is_severe=True`` flag.
    Each flag is counted once per document and store.

    Deduplication state never expires, so it is kept in RocksDB rather than on the heap. ``state_partitions`` is fixed
    on the first run and defaults to the session's shuffle partitions. If the extraction table is rebuilt, the summary
    is recomputed from scratch.
    """
    target = Tables(spark, output_dir)
    risk_table = KeyedTable(target, STORE_RISK, F.col("store_number"))
    derivation = Derivation(
        Tables(spark, input_dir), EXTRACTED_TABLE, target, STORE_RISK
    )
    extractions, checkpoint_path = derivation.resume(
        checkpoint_dir, arrivals, partial(risk_table.replace, target.empty(STORE_RISK))
    )
    severities = document_severities(
        structured_records(extractions, [INSPECTION_FINDINGS, INCIDENT_REPORTS])
    )
    doc_flags = severities.withColumn(
        "is_severe", F.explode(F.array_distinct(F.array(F.lit(False), "is_severe")))
    )
    summary = (
        deduplicate_stream(doc_flags)
        .groupBy("store_number")
        .agg(
            F.count_if(~F.col("is_severe")).alias("total_docs"),
            F.count_if("is_severe").alias("high_severity_docs"),
        )
    )
    partition_config = (
        {"spark.sql.shuffle.partitions": state_partitions} if state_partitions else {}
    )
    with temporary_settings(spark, ROCKSDB_STATE_CONFIG | partition_config):
        return [
            start_foreach_batch(
                summary,
                lambda batch_df, _: risk_table.upsert(checkpoint(batch_df)),
                checkpoint_path,
                interval,
            )
        ]


def current_store_risk(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the risk summary maintained by ``stream_store_risk``."""
    return Tables(spark, output_dir).read(STORE_RISK)
