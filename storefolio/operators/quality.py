"""Data quality checks: table counts, reconciliation between pipeline stages, and key and domain violations."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefolio.functions import paths
from storefolio.functions.jsontext import is_object
from storefolio.operators.identity import get_chunked_documents, with_chunk_metadata
from storefolio.operators.metrics import TableModel
from storefolio.operators.reshape import (
    TableLayout,
    case_by_doc_type,
    findings_array,
    payload_text,
    table_name,
    with_payload,
)

# A sketch of 2^14 hashes counts exactly up to that number and has a standard error of 0.8% beyond it.
SKETCH_SIZE_LOG2 = 14
PERCENTILE_ACCURACY = 10_000


def chunked_document_count(chunks: DataFrame) -> DataFrame:
    """Return a single row with the exact count of distinct file ids in the chunk metadata."""
    metadata = with_chunk_metadata(chunks.select("metadata").distinct())
    return metadata.select(F.count_distinct("file_id").alias("chunked_docs"))


def ingest_counts(
    staged: DataFrame, chunks: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return a single row with the counts of staged files, chunked documents and registry rows."""
    return chunked_document_count(chunks).select(
        staged.select(F.count("*")).scalar().alias("stage_files"),
        "chunked_docs",
        registry.select(F.count("*")).scalar().alias("registry_rows"),
    )


def rows_per_doc_type(landing: DataFrame) -> DataFrame:
    """Count a landing table's rows per document type, sorted by descending count."""
    return (
        landing.groupBy("doc_type")
        .agg(F.count("*").alias("docs"))
        .orderBy(F.desc("docs"))
    )


def reconcile_stages(
    chunks: DataFrame,
    registry: DataFrame,
    staged: DataFrame,
    classified: DataFrame,
    extracted: DataFrame,
) -> DataFrame:
    """Flag which pipeline stages contain each file id, using a union and a single aggregation instead of joins."""
    registry_paths = registry.join(
        staged, paths.staged_path("doc_id") == F.col("relative_path"), "left"
    )
    is_present = F.lit(True)
    stage_dfs = [
        get_chunked_documents(chunks).select("file_id", is_present.alias("chunked")),
        registry_paths.select(
            paths.file_id_from_registry_id("doc_id").alias("file_id"),
            is_present.alias("registered"),
            F.isnotnull("relative_path").alias("staged"),
        ),
        classified.select("file_id", is_present.alias("classified")),
        extracted.select("file_id", is_present.alias("extracted")),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), stage_dfs
    ).fillna(False)
    flags = (F.bool_or(stage).alias(stage) for stage in combined.columns[1:])
    return combined.where(F.col("file_id") != "").groupBy("file_id").agg(*flags)


def extraction_quality(raw: DataFrame, layouts: Sequence[TableLayout]) -> DataFrame:
    """Count errors, unusable payloads and findings lost to unequal array lengths, per type and model version."""

    def get_array_lengths(layout: TableLayout) -> Column:
        return F.array(
            *(
                F.greatest(F.array_size(findings_array(name)), F.lit(0))
                for name in layout.findings.values()
            )
        )

    payloads = with_payload(raw).withColumn(
        "lengths",
        case_by_doc_type(
            (layout.doc_type, get_array_lengths(layout))
            for layout in layouts
            if layout.findings
        ),
    )
    return payloads.groupBy("doc_type", "model_version").agg(
        F.count("*").alias("row_count"),
        F.count("extract_error").alias("error_rows"),
        F.count_if(~is_object("payload")).alias("unusable_rows"),
        F.count_if(payload_text("store_number").isNull()).alias("storeless_rows"),
        F.zeroifnull(F.sum(F.array_max("lengths") - F.array_min("lengths"))).alias(
            "lost_findings"
        ),
    )


def key_violations(
    records: DataFrame, models: Sequence[TableModel], parts: Sequence[str]
) -> DataFrame:
    """Find declared keys that are duplicated or contain a null in each table; ``parts`` names the key components."""
    key = case_by_doc_type(
        (model.layout.doc_type, F.array(*model.key)) for model in models
    )
    keys = records.withColumn("key", key).select(
        table_name([model.layout for model in models]),
        *(F.get("key", index).alias(part) for index, part in enumerate(parts)),
        F.exists("key", lambda part: part.isNull()).alias("has_null"),
    )
    key_counts = keys.groupBy(keys.columns).agg(F.count("*").alias("row_count"))
    violations = key_counts.where("row_count > 1 OR has_null")
    return violations.select("table_name", *parts, "row_count", "has_null")


def domain_violations(records: DataFrame, models: Sequence[TableModel]) -> DataFrame:
    """Count the rows for each value, including null, that is not among its column's allowed values."""

    def build_check(column: str, allowed_values: Sequence[str]) -> Column:
        return F.struct(
            F.lit(column).alias("column_name"),
            F.col(column).alias("found_value"),
            (F.isnotnull(column) & F.col(column).isin(*allowed_values)).alias(
                "is_allowed"
            ),
        )

    checks = case_by_doc_type(
        (
            model.layout.doc_type,
            F.array(*(build_check(*domain) for domain in model.domains.items())),
        )
        for model in models
        if model.domains
    )
    check_results = records.select(
        table_name([model.layout for model in models]), F.inline(checks)
    )
    return (
        check_results.where(~F.col("is_allowed"))
        .groupBy("table_name", "column_name", "found_value")
        .agg(F.count("*").alias("row_count"))
    )


def approx_document_counts(chunks: DataFrame) -> DataFrame:
    """Return chunk counts and approximate document counts per ingestion day, plus a grand total with a null day.

    Only theta sketches are shuffled. They keep the smallest id hashes, so row order and duplicates do not affect them.
    """
    daily = (
        with_chunk_metadata(chunks)
        .groupBy(F.col("ingested_at").cast("date").alias("ingest_day"))
        .agg(
            F.count("*").alias("chunk_rows"),
            F.theta_sketch_agg(
                F.when(F.isnotnull("file_id"), F.xxhash64("file_id")), SKETCH_SIZE_LOG2
            ).alias("ids"),
        )
    )
    total = daily.select(
        F.lit(None),
        F.zeroifnull(F.sum("chunk_rows")),
        F.theta_union_agg("ids", SKETCH_SIZE_LOG2),
    )
    return daily.union(total).select(
        "ingest_day", "chunk_rows", F.theta_sketch_estimate("ids").alias("approx_docs")
    )


def approx_extraction_delay(classified: DataFrame, extracted: DataFrame) -> DataFrame:
    """Estimate percentiles of the seconds from first classification to first extraction, per document type."""
    first_classified = classified.groupBy("file_id").agg(
        F.min("classify_ts").alias("classified_at")
    )
    first_extracted = extracted.groupBy("file_id", "doc_type").agg(
        F.min("extract_ts").alias("extracted_at")
    )
    delay_seconds = (
        (F.col("extracted_at") - F.col("classified_at"))
        .cast("decimal(20,6)")
        .cast("double")
    )
    percentiles = (50, 95, 99)
    quantiles = F.percentile_approx(
        delay_seconds, [pct / 100 for pct in percentiles], PERCENTILE_ACCURACY
    )
    return (
        first_extracted.join(first_classified, "file_id")
        .groupBy("doc_type")
        .agg(
            F.count("*").alias("docs"),
            *(
                quantiles[index].alias(f"p{pct}_seconds")
                for index, pct in enumerate(percentiles)
            ),
        )
    )
