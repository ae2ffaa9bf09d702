"""Layouts, readers and search text expressions for the four structured tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefolio.operators.reshape import (
    TableLayout,
    case_by_doc_type,
    payload_text,
    stack_tables,
    structured_records,
    with_payload,
)
from storefolio.retail.documents import INCIDENT, INSPECTION, MAINTENANCE, PLANOGRAM
from storefolio.retail.landing import EXTRACTED_TABLE
from storefolio.sources.tables import Tables

INSPECTION_FINDINGS = TableLayout(
    "inspection_findings",
    INSPECTION,
    fields=(
        "store_number",
        "store_location",
        "inspection_date",
        "inspection_type",
        "inspector_name",
        "overall_result",
    ),
    findings={
        "severity": "Severity",
        "finding_description": "Description",
        "corrective_action": "Corrective Action",
    },
    date="inspection_date",
)

MAINTENANCE_ORDERS = TableLayout(
    "maintenance_orders",
    MAINTENANCE,
    fields=(
        "wo_number",
        "store_number",
        "store_location",
        "date_opened",
        "date_closed",
        "priority",
        "category",
        "equipment",
        "problem_description",
        "resolution",
        "cost",
        "status",
    ),
    renamed={"problem_description": "description"},
    date="date_opened",
)

INCIDENT_REPORTS = TableLayout(
    "incident_reports",
    INCIDENT,
    fields=(
        "store_number",
        "store_location",
        "incident_date",
        "incident_type",
        "severity",
        "reported_by",
        "description",
        "root_cause",
        "corrective_actions",
        "estimated_cost",
    ),
    date="incident_date",
)

PLANOGRAM_FINDINGS = TableLayout(
    "planogram_findings",
    PLANOGRAM,
    fields=(
        "store_number",
        "store_location",
        "audit_date",
        "department",
        "planogram_id",
        "overall_compliance",
    ),
    findings={"compliance_status": "Status", "finding_description": "Description"},
    date="audit_date",
)

LAYOUTS = (
    INSPECTION_FINDINGS,
    MAINTENANCE_ORDERS,
    INCIDENT_REPORTS,
    PLANOGRAM_FINDINGS,
)

# SQL expressions for (severity, search text) by document type. Only the column after the dash is optional; a null in
# any other column makes the search text null.
SEARCH_VIEW = {
    INSPECTION: (
        "severity",
        "concat(finding_description, ' — ', ifnull(corrective_action, ''))",
    ),
    MAINTENANCE: (
        "priority",
        "concat(wo_number, ': ', problem_description, ' — ', ifnull(resolution, ''))",
    ),
    INCIDENT: (
        "severity",
        "concat(incident_type, ': ', description, ' — ', ifnull(root_cause, ''))",
    ),
    PLANOGRAM: ("compliance_status", "concat(department, ': ', finding_description)"),
}


def search_text() -> Column:
    """Build the search text expression for unioned records, based on their document type."""
    return case_by_doc_type(
        (doc_type, F.expr(text_sql)) for doc_type, (_, text_sql) in SEARCH_VIEW.items()
    )


def search_corpus(records: DataFrame) -> DataFrame:
    """Build one searchable row per record in the union of the four tables."""
    return records.select(
        "store_number",
        "doc_type",
        case_by_doc_type(
            (doc_type, F.expr(severity_sql))
            for doc_type, (severity_sql, _) in SEARCH_VIEW.items()
        ).alias("severity"),
        search_text().alias("search_text"),
        "file_name",
        case_by_doc_type(
            (layout.doc_type, F.expr(layout.date)) for layout in LAYOUTS
        ).alias("event_date"),
    )


def read_stored_records(
    tables: Tables, layouts: Sequence[TableLayout] = LAYOUTS
) -> DataFrame:
    """Read and union the materialized structured tables in ``tables``."""
    return stack_tables(
        (layout, tables.read_or_empty(layout.name, layout.schema)) for layout in layouts
    )


def read_records(tables: Tables, layouts: Sequence[TableLayout] = LAYOUTS) -> DataFrame:
    """Read unioned structured records from the extraction table, or the materialized tables if only those exist."""
    if not tables.exists(EXTRACTED_TABLE) and all(
        tables.exists(layout.name) for layout in layouts
    ):
        return read_stored_records(tables, layouts)
    read_table = tables.read_spread if len(layouts) == len(LAYOUTS) else tables.read
    return structured_records(read_table(EXTRACTED_TABLE), layouts)


def document_outcomes(
    classified: DataFrame, extracted: DataFrame, records: DataFrame
) -> DataFrame:
    """Return each classified document with its extracted store number and structured and searchable row counts."""
    stores = with_payload(extracted).select(
        "file_id", payload_text("store_number").alias("store_number")
    )
    counts = records.groupBy("file_id").agg(
        F.count("*").alias("derived_rows"),
        F.count(search_text()).alias("searchable_rows"),
    )
    documents = classified.select("file_id", "file_name", "doc_type")
    return (
        documents.join(stores, "file_id", "left")
        .join(counts, "file_id", "left")
        .fillna(0)
    )
