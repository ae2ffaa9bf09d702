"""Reports over the structured tables. Extracted values are compared exactly, without normalization."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefolio.functions.values import parse_date, dollar_amount, percentage
from storefolio.operators.joins import skew_safe_lookup, many_to_many_join
from storefolio.operators.ranking import sort_with_salt, with_global_position
from storefolio.retail.documents import INCIDENT, MAINTENANCE

# The definition of high severity varies by report.
CRITICAL_SEVERITIES = ("Critical", "Major")
VIOLATION_SEVERITIES = ("Critical", "Major", "Violation 3-501.16", "Violation 4-601.11")
RISK_SEVERITIES = ("Critical", "Major", "HIGH")


def _is_open() -> Column:
    return F.col("status") == "OPEN"


def _is_non_compliant() -> Column:
    return F.col("compliance_status") == "NON-COMPLIANT"


def critical_findings_by_store(findings: DataFrame) -> DataFrame:
    """Count critical and major findings per store, sorted by count descending. Stores with none are omitted."""
    critical_findings = findings.where(F.col("severity").isin(*CRITICAL_SEVERITIES))
    counts = critical_findings.groupBy("store_number").agg(
        F.count("*").alias("critical_findings")
    )
    return sort_with_salt(counts, F.desc("critical_findings"))


def maintenance_by_store_category(orders: DataFrame) -> DataFrame:
    """Count work orders per store, category, priority and status, sorted by store."""
    counts = orders.groupBy("store_number", "category", "priority", "status").agg(
        F.count("*").alias("orders")
    )
    return sort_with_salt(counts, F.asc_nulls_last("store_number"))


def incident_types(incidents: DataFrame) -> DataFrame:
    """Count incidents per store, type and severity, sorted by count descending."""
    counts = incidents.groupBy("store_number", "incident_type", "severity").agg(
        F.count("*").alias("incidents")
    )
    return sort_with_salt(counts, F.desc("incidents"))


def planogram_compliance(findings: DataFrame) -> DataFrame:
    """Count non-compliant findings per store, department and audit score, sorted descending. Includes zero counts."""
    grouped = findings.groupBy("store_number", "department", "overall_compliance")
    return sort_with_salt(
        grouped.agg(F.count_if(_is_non_compliant()).alias("non_compliant")),
        F.desc("non_compliant"),
    )


def non_compliant_findings(findings: DataFrame) -> DataFrame:
    """Every non-compliant shelf finding."""
    return findings.where(_is_non_compliant()).select(
        "store_number",
        "department",
        "overall_compliance",
        "compliance_status",
        "finding_description",
    )


def findings_with_open_orders(
    findings: DataFrame, orders: DataFrame, severities: Sequence[str]
) -> DataFrame:
    """Join findings with the given ``severities`` to open orders at the same store.

    Both sides are deduplicated before the join, so the output is already distinct and needs no further shuffle.
    """
    filtered_findings = findings.where(F.col("severity").isin(*severities)).select(
        "store_number", "severity", "finding_description"
    )
    open_orders = orders.where(_is_open()).select(
        "store_number", "wo_number", "category"
    )
    return many_to_many_join(
        filtered_findings.distinct(), open_orders.distinct(), "store_number"
    )


def critical_with_open_orders(findings: DataFrame, orders: DataFrame) -> DataFrame:
    """Apply ``findings_with_open_orders`` to critical and major findings and add the order status."""
    return findings_with_open_orders(findings, orders, CRITICAL_SEVERITIES).withColumn(
        "status", F.lit("OPEN")
    )


def document_severities(records: DataFrame) -> DataFrame:
    """Select the store, file ID and an ``is_severe`` flag from the union of inspection findings and incidents."""
    is_severe = F.coalesce(F.col("severity").isin(*RISK_SEVERITIES), F.lit(False))
    return records.select("store_number", "file_id", is_severe.alias("is_severe"))


def store_risk_summary(records: DataFrame) -> DataFrame:
    """Count total and high-severity documents per store, sorted by high-severity count descending."""
    documents = (
        document_severities(records)
        .groupBy("store_number", "file_id")
        .agg(F.bool_or("is_severe").alias("severe"))
    )
    agg_exprs = F.count("*").alias("total_docs"), F.count_if("severe").alias(
        "high_severity_docs"
    )
    return sort_with_salt(
        documents.groupBy("store_number").agg(*agg_exprs), F.desc("high_severity_docs")
    )


def open_order_backlog(orders: DataFrame, report_date: date) -> DataFrame:
    """Count open orders per store and category, with the emergency count and the age of the oldest order."""
    backlog = (
        orders.where(_is_open())
        .groupBy("store_number", "category")
        .agg(
            F.count("*").alias("open_orders"),
            F.count_if(F.col("priority") == "EMERGENCY").alias("emergency_orders"),
            F.min(parse_date("date_opened")).alias("oldest_opened"),
        )
    )
    return backlog.withColumn(
        "oldest_age_days", F.datediff(F.lit(report_date), "oldest_opened")
    )


def store_costs(records: DataFrame) -> DataFrame:
    """Sum repair and incident costs per store from the union of orders and incidents, counting duplicates once."""
    items = records.select(
        "doc_type",
        "file_id",
        "store_number",
        F.coalesce("cost", "estimated_cost").alias("text"),
    )

    def sum_costs(doc_type: str) -> Column:
        return F.zeroifnull(
            F.sum(F.when(F.col("doc_type") == doc_type, F.col("amount")))
        ).cast("decimal(28,2)")

    return (
        items.distinct()
        .withColumn("amount", dollar_amount("text").cast("decimal(18,2)"))
        .groupBy("store_number")
        .agg(
            sum_costs(MAINTENANCE).alias("repair_cost"),
            sum_costs(INCIDENT).alias("incident_cost"),
            F.count("amount").alias("priced_items"),
            F.count_if(F.isnull("amount")).alias("unpriced_items"),
        )
    )


def store_compliance_comparison(findings: DataFrame) -> DataFrame:
    """Compute each store's mean and minimum audit score, the chain-wide mean, and its rank (1 is the lowest mean)."""
    audits = findings.select("file_id", "store_number", "overall_compliance").distinct()
    store_scores = (
        audits.select("store_number", percentage("overall_compliance").alias("score"))
        .dropna()
        .groupBy("store_number")
        .agg(
            F.count("*").alias("audits"),
            F.avg("score").alias("mean_compliance"),
            F.min("score").alias("worst_compliance"),
        )
        .withColumn("level", F.round("mean_compliance", 6))
    )
    ordered_scores = with_global_position(store_scores, ["level", "store_number"])
    ranks = ordered_scores.groupBy("level").agg(
        (F.min("position") + 1).alias("worst_rank")
    )
    chain_mean = ordered_scores.select(
        F.sum(F.col("mean_compliance") * F.col("audits")) / F.sum("audits")
    ).scalar()
    return skew_safe_lookup(ordered_scores, ranks, "level").select(
        "store_number",
        "audits",
        "mean_compliance",
        "worst_compliance",
        chain_mean.alias("chain_mean"),
        "worst_rank",
    )
