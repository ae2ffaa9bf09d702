"""Jobs that monitor pipeline progress and the quality of extracted data."""

from pyspark.sql import DataFrame, SparkSession

from storefolio.operators import quality, tasklog
from storefolio.retail.documents import CLASSIFY_TASK
from storefolio.retail.landing import CLASSIFIED_TABLE, EXTRACTED_TABLE
from storefolio.retail.model import MODELS
from storefolio.retail.tables import LAYOUTS, read_records
from storefolio.sources.tables import Tables


def ingest_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Validate a sync by counting staged files, chunked documents and registry rows."""
    source = Tables(spark, input_dir)
    return quality.ingest_counts(
        source.read("staged_files"),
        source.read("docs_chunks"),
        source.read("file_hashes"),
    )


def ingest_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report which pipeline stages contain each document, to find stuck, orphaned and deleted documents."""
    stage_tables = (
        "docs_chunks",
        "file_hashes",
        "staged_files",
        CLASSIFIED_TABLE,
        EXTRACTED_TABLE,
    )
    return quality.reconcile_stages(*map(Tables(spark, input_dir).read, stage_tables))


def classified_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count rows in the classification table by document type."""
    return quality.rows_per_doc_type(Tables(spark, input_dir).read(CLASSIFIED_TABLE))


def extracted_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count rows in the extraction table by document type, including failed extractions."""
    return quality.rows_per_doc_type(Tables(spark, input_dir).read(EXTRACTED_TABLE))


def latest_runs(
    spark: SparkSession, input_dir: str, task_name: str = CLASSIFY_TASK, count: int = 5
) -> DataFrame:
    """Return the latest runs of a task, with the state and error of each."""
    return tasklog.latest_runs(
        Tables(spark, input_dir).read(tasklog.HISTORY), task_name, count
    )


def extraction_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report failed extractions, invalid payloads and dropped findings by document type and model version."""
    return quality.extraction_quality(
        Tables(spark, input_dir).read(EXTRACTED_TABLE), LAYOUTS
    )


def key_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report duplicates and nulls in the declared keys of the structured tables."""
    records = read_records(Tables(spark, input_dir))
    return quality.key_violations(
        records, MODELS, parts=("file_id", "finding_level", "finding_description")
    )


def domain_violations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report extracted values outside their allowed sets, which exact-match filters would silently miss."""
    return quality.domain_violations(read_records(Tables(spark, input_dir)), MODELS)


def approx_document_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the distinct count of chunked documents per ingestion day and overall, without shuffling their IDs."""
    return quality.approx_document_counts(Tables(spark, input_dir).read("docs_chunks"))


def approx_extraction_delay(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate percentiles of classification-to-extraction latency by document type."""
    source = Tables(spark, input_dir)
    return quality.approx_extraction_delay(
        source.read(CLASSIFIED_TABLE), source.read(EXTRACTED_TABLE)
    )
