"""Jobs that compute store reports and metrics.

Each job derives the structured records it needs from the extraction table in a single pass. Reports over the structured
tables can also run on a directory containing only those tables, such as the one maintained by ``refresh_tables``.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storefolio.functions.values import store_number
from storefolio.operators import metrics
from storefolio.operators.extract import extract_fields
from storefolio.operators.metrics import MetricRequest, TableModel
from storefolio.operators.ranking import sort_with_salt
from storefolio.retail import history, reports
from storefolio.retail.documents import INSPECTION, INSPECTION_FORM
from storefolio.retail.landing import DEFAULT_READER, EXTRACTED_TABLE
from storefolio.retail.model import INCIDENTS, INSPECTIONS, MODELS, ORDERS, PLANOGRAMS
from storefolio.retail.tables import read_records
from storefolio.sources.tables import Tables

BACKLOG_REPORT_DATE = date(2026, 2, 15)

OVERVIEW_REQUESTS = (
    MetricRequest(
        "inspection_findings",
        ["total findings", "number of inspections"],
        ["type", "level"],
    ),
    MetricRequest(
        "maintenance_orders", ["total orders", "backlog"], ["trade", "urgency"]
    ),
    MetricRequest(
        "incident_reports",
        ["total incidents"],
        ["store", "type"],
        where={"severity": "HIGH"},
    ),
    MetricRequest(
        "planogram_findings", ["number of findings", "violations"], ["aisle", "POG"]
    ),
)


def _load_records(
    spark: SparkSession, input_dir: str, *models: TableModel
) -> DataFrame:
    return read_records(Tables(spark, input_dir), [model.layout for model in models])


def critical_stores_from_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank stores by critical inspection findings, extracted directly from the raw text of the staged files."""
    documents = DEFAULT_READER.classify(
        Tables(spark, input_dir).read_spread("staged_files")
    )
    inspections = extract_fields(
        documents.where(F.col("doc_type") == INSPECTION), INSPECTION_FORM
    )
    store = store_number("store_number")
    severity = F.explode("findings.Severity")
    findings = inspections.select(
        store.alias("store_number"), severity.alias("severity")
    )
    return reports.critical_findings_by_store(findings)


def critical_findings_by_store(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank stores by their critical and major inspection findings."""
    return reports.critical_findings_by_store(
        _load_records(spark, input_dir, INSPECTIONS)
    )


def maintenance_by_store_category(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count work orders by store, category, priority and status."""
    return reports.maintenance_by_store_category(
        _load_records(spark, input_dir, ORDERS)
    )


def incident_types(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count incidents by store, type and severity."""
    return reports.incident_types(_load_records(spark, input_dir, INCIDENTS))


def planogram_compliance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank stores and departments by their non-compliant shelf findings."""
    return reports.planogram_compliance(_load_records(spark, input_dir, PLANOGRAMS))


def critical_with_open_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each store's critical and major findings to its open work orders."""
    findings = _load_records(spark, input_dir, INSPECTIONS)
    orders = _load_records(spark, input_dir, ORDERS)
    return reports.critical_with_open_orders(findings, orders)


def violations_with_open_orders(spark: SparkSession, input_dir: str) -> DataFrame:
    """Join each store's critical findings, major findings and coded violations to its open work orders."""
    findings = _load_records(spark, input_dir, INSPECTIONS)
    orders = _load_records(spark, input_dir, ORDERS)
    return reports.findings_with_open_orders(
        findings, orders, reports.VIOLATION_SEVERITIES
    )


def store_risk_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count total and severe inspections and incidents per store."""
    return reports.store_risk_summary(
        _load_records(spark, input_dir, INSPECTIONS, INCIDENTS)
    )


def non_compliant_findings(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the non-compliant shelf findings with store, department and audit score."""
    return reports.non_compliant_findings(_load_records(spark, input_dir, PLANOGRAMS))


def findings_by_store_date(spark: SparkSession, input_dir: str) -> DataFrame:
    """List inspection findings sorted by store and date. Dates sort lexicographically, so April precedes March."""
    findings = _load_records(spark, input_dir, INSPECTIONS)
    report = findings.select(
        "store_number", "inspection_date", "severity", "finding_description"
    )
    return sort_with_salt(
        report, F.asc_nulls_last("store_number"), F.asc_nulls_last("inspection_date")
    )


def orders_by_priority(spark: SparkSession, input_dir: str) -> DataFrame:
    """List work orders sorted by priority in descending lexicographic order."""
    report = _load_records(spark, input_dir, ORDERS).select(
        "wo_number", "store_number", "category", "priority", "status"
    )
    return sort_with_salt(report, F.desc_nulls_last("priority"))


def incidents_by_severity(spark: SparkSession, input_dir: str) -> DataFrame:
    """List incidents sorted by severity in lexicographic order."""
    report = _load_records(spark, input_dir, INCIDENTS).select(
        "store_number", "incident_type", "severity", "incident_date"
    )
    return sort_with_salt(report, F.asc_nulls_last("severity"))


def metric_query(
    spark: SparkSession,
    input_dir: str,
    requests: Sequence[MetricRequest] = OVERVIEW_REQUESTS,
) -> DataFrame:
    """Aggregate measures by dimensions, resolved by name or synonym, with one row per request, group and measure."""
    requested_models = [
        metrics.find_table_model(request.table, MODELS) for request in requests
    ]
    models = [model for model in MODELS if model in requested_models] or MODELS
    return metrics.metric_query(
        _load_records(spark, input_dir, *models), models, requests
    )


def store_measures(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate all seven declared measures by store."""
    return _compare_store_measures(spark, input_dir, *MODELS)


def inspection_to_maintenance(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate inspection and work order measures by store."""
    return _compare_store_measures(spark, input_dir, INSPECTIONS, ORDERS)


def inspection_to_incidents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate inspection measures and incident counts by store."""
    return _compare_store_measures(spark, input_dir, INSPECTIONS, INCIDENTS)


def maintenance_to_incidents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate work order measures and incident counts by store."""
    return _compare_store_measures(spark, input_dir, ORDERS, INCIDENTS)


def inspection_to_planograms(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate inspection and planogram audit measures by store."""
    return _compare_store_measures(spark, input_dir, INSPECTIONS, PLANOGRAMS)


def _compare_store_measures(
    spark: SparkSession, input_dir: str, *models: TableModel
) -> DataFrame:
    return metrics.store_measures(_load_records(spark, input_dir, *models), models)


def store_timeline(spark: SparkSession, input_dir: str) -> DataFrame:
    """List each store's dated documents of all types in chronological order, with the intervals between them."""
    return history.store_timeline(Tables(spark, input_dir).read(EXTRACTED_TABLE))


def critical_followup_chain(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find the events after each critical inspection: an emergency order, a later incident, and the next inspection."""
    return history.critical_followup_chain(
        _load_records(spark, input_dir, INSPECTIONS, ORDERS, INCIDENTS)
    )


def repeat_incidents(
    spark: SparkSession, input_dir: str, window_days: int = history.REPEAT_WINDOW_DAYS
) -> DataFrame:
    """Flag incidents with a prior incident of the same type at the same store within ``window_days``."""
    return history.repeat_incidents(
        _load_records(spark, input_dir, INCIDENTS), window_days
    )


def open_order_backlog(
    spark: SparkSession, input_dir: str, report_date: date = BACKLOG_REPORT_DATE
) -> DataFrame:
    """Summarize the open maintenance backlog by store and category, including emergency orders and backlog age."""
    return reports.open_order_backlog(
        _load_records(spark, input_dir, ORDERS), report_date
    )


def store_compliance_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare planogram compliance across stores and against the whole chain."""
    return reports.store_compliance_comparison(
        _load_records(spark, input_dir, PLANOGRAMS)
    )


def store_costs(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum repair costs and incident losses by store."""
    return reports.store_costs(_load_records(spark, input_dir, ORDERS, INCIDENTS))
