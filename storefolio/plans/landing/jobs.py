"""Jobs that classify and extract documents, appending to the landing tables in ``output_dir``.

A landing table missing from ``output_dir`` is initialized as a copy of the input table. To update in place, pass the
input directory as ``output_dir``; its landing tables must then be directories rather than single files.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefolio.operators import extract, identity, inference
from storefolio.operators.forms import Form, LabelledField, SectionField
from storefolio.operators.reshape import TableLayout, extracted_values
from storefolio.operators.tasklog import HISTORY, logged_run
from storefolio.retail import tables
from storefolio.retail.documents import CLASSIFY_TASK, EXTRACT_TASKS, FORMS
from storefolio.retail.landing import (
    CLASSIFIED_TABLE,
    DEFAULT_READER,
    EXTRACTED_TABLE,
    DocumentReader,
)
from storefolio.search.embedders import load_hashing_model
from storefolio.session import run_concurrently
from storefolio.sources.tables import Tables

# Extraction schema shared across document types: owner, date, root cause and corrective actions.
FOLLOW_UP_FORM = Form(
    (
        LabelledField("assigned_to", "Assigned To"),
        LabelledField("auditor", "Auditor"),
        LabelledField("doc_date", "Date"),
        SectionField("root_cause", "Root Cause"),
        SectionField("corrective_actions", "Corrective Actions"),
    )
)

HASHING_MODEL = partial(load_hashing_model, max_length=5000)


def run_task_cycle(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    reader: DocumentReader = DEFAULT_READER,
) -> DataFrame:
    """Run one scheduled cycle: classify new documents, extract all four document types, and log each task.

    Returns the added and total row counts per document type. The four extraction tasks share one scan of the staged
    files, so they succeed or fail together; they are skipped if classification fails.
    """
    source = Tables(spark, input_dir)
    target = Tables.for_output(spark, output_dir)
    seed_tables = [CLASSIFIED_TABLE, EXTRACTED_TABLE, HISTORY]
    source.require(
        "docs_chunks",
        "file_hashes",
        "staged_files",
        *([] if target.exists(CLASSIFIED_TABLE) else seed_tables)
    )
    run_concurrently(
        spark, (partial(target.start_from, source, name) for name in seed_tables)
    )
    chunks = source.read("docs_chunks")
    registry = source.read("file_hashes")
    staged = source.read("staged_files")
    with logged_run(target, [CLASSIFY_TASK, *EXTRACT_TASKS]) as task_log:
        with task_log.running(CLASSIFY_TASK):
            new_rows = reader.new_classifications(
                chunks, registry, staged, target.read(CLASSIFIED_TABLE)
            )
            classified = target.append(CLASSIFIED_TABLE, new_rows)
        with task_log.running(*EXTRACT_TASKS):
            new_rows = reader.new_extractions(
                target.read(CLASSIFIED_TABLE), staged, target.read(EXTRACTED_TABLE)
            )
            extracted = target.append(EXTRACTED_TABLE, new_rows)
    return _count_rows_by_doc_type(
        classified_added=classified,
        extracted_added=extracted,
        failed_added=extracted.where(F.isnotnull("extract_error")),
        classified_total=target.read(CLASSIFIED_TABLE),
        extracted_total=target.read(EXTRACTED_TABLE),
    )


def _count_rows_by_doc_type(**named_dfs: DataFrame) -> DataFrame:
    unioned = reduce(
        DataFrame.union,
        (
            df.select("doc_type", F.lit(name).alias("count"))
            for name, df in named_dfs.items()
        ),
    )
    return unioned.groupBy("doc_type").agg(
        *(F.count_if(F.col("count") == name).alias(name) for name in named_dfs)
    )


def unclassified_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the synced documents pending classification."""
    source = Tables(spark, input_dir)
    return identity.find_unclassified_documents(
        source.read("docs_chunks"),
        source.read("file_hashes"),
        source.read(CLASSIFIED_TABLE),
    )


def classify_new_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    reader: DocumentReader = DEFAULT_READER,
) -> DataFrame:
    """Classify pending documents, append them to the classification table, and return the new rows."""
    source = Tables(spark, input_dir)
    target = Tables.for_output(spark, output_dir)
    target.start_from(source, CLASSIFIED_TABLE)
    new_rows = reader.new_classifications(
        source.read("docs_chunks"),
        source.read("file_hashes"),
        source.read("staged_files"),
        target.read(CLASSIFIED_TABLE),
    )
    return target.append(CLASSIFIED_TABLE, new_rows).drop("classify_ts")


def unextracted_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the classified documents pending extraction, with the document type used for routing."""
    source = Tables(spark, input_dir)
    return identity.find_unextracted_documents(
        source.read(CLASSIFIED_TABLE), source.read(EXTRACTED_TABLE), FORMS
    )


def extract_inspections(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    reader: DocumentReader = DEFAULT_READER,
) -> DataFrame:
    """Extract pending inspection reports into the extraction table and return their headers and findings."""
    return _extract_pending_documents(
        spark, input_dir, output_dir, reader, tables.INSPECTION_FINDINGS
    )


def extract_maintenance(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    reader: DocumentReader = DEFAULT_READER,
) -> DataFrame:
    """Extract pending work orders into the extraction table and return their fields."""
    return _extract_pending_documents(
        spark, input_dir, output_dir, reader, tables.MAINTENANCE_ORDERS
    )


def extract_incidents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    reader: DocumentReader = DEFAULT_READER,
) -> DataFrame:
    """Extract pending incident reports into the extraction table and return their fields."""
    return _extract_pending_documents(
        spark, input_dir, output_dir, reader, tables.INCIDENT_REPORTS
    )


def extract_planograms(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    reader: DocumentReader = DEFAULT_READER,
) -> DataFrame:
    """Extract pending planogram audits into the extraction table and return their headers and findings."""
    return _extract_pending_documents(
        spark, input_dir, output_dir, reader, tables.PLANOGRAM_FINDINGS
    )


def _extract_pending_documents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    reader: DocumentReader,
    layout: TableLayout,
) -> DataFrame:
    source = Tables(spark, input_dir)
    target = Tables.for_output(spark, output_dir)
    target.start_from(source, EXTRACTED_TABLE)
    new_rows = reader.new_extractions(
        source.read(CLASSIFIED_TABLE),
        source.read("staged_files"),
        target.read(EXTRACTED_TABLE),
        layout.doc_type,
    )
    return extracted_values(target.append(EXTRACTED_TABLE, new_rows), layout)


def extraction_scores(
    spark: SparkSession, input_dir: str, reader: DocumentReader = DEFAULT_READER
) -> DataFrame:
    """Return per-field extraction scores for pending documents, to identify missing or low-confidence fields."""
    source = Tables(spark, input_dir)
    new_rows = reader.new_extractions(
        source.read(CLASSIFIED_TABLE),
        source.read("staged_files"),
        source.read(EXTRACTED_TABLE),
    )
    return extract.field_scores(new_rows)


def extract_fields(
    spark: SparkSession, input_dir: str, form: Form = FOLLOW_UP_FORM
) -> DataFrame:
    """Extract the fields and sections of a caller-defined schema from every staged file."""
    return extract.extract_fields(
        Tables(spark, input_dir)
        .read_spread("staged_files")
        .select("relative_path", "text"),
        form,
    )


def apply_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    load_model: inference.ModelLoader = HASHING_MODEL,
    output_type: str = "string",
) -> DataFrame:
    """Run a Python model on each staged file's text and write its outputs and per-row errors to ``model_outputs``."""
    scored = inference.apply_model(
        Tables(spark, input_dir).read_spread("staged_files"),
        load_model,
        output_type,
        "text",
    )
    outputs = scored.select("relative_path", "model_output", "model_error")
    saved_outputs = Tables.for_output(spark, output_dir).replace(
        "model_outputs", outputs
    )
    return saved_outputs.select(
        "relative_path", "model_output", F.isnotnull("model_error").alias("failed")
    )
