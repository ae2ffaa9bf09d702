"""Semantic model for the four structured tables.

Defines each table's key, dimensions (with synonyms) and measures, along with the verified questions that map to
predefined reports.
"""

from storefolio.functions.values import dollar_amount, percentage
from storefolio.operators.metrics import NumericMeasure, CountMeasure, TableModel
from storefolio.questions.verified import VerifiedQuestion
from storefolio.retail import documents, reports, tables

COMMON_DIMENSIONS = {
    "file_id": (),
    "file_name": (),
    "store_number": ("store", "store #", "location number"),
    "store_location": ("city", "location"),
}

INSPECTIONS = TableModel(
    tables.INSPECTION_FINDINGS,
    key=("file_id", "severity", "finding_description"),
    dimensions={
        **COMMON_DIMENSIONS,
        "inspection_date": ("date", "inspected on"),
        "inspection_type": ("type", "kind of inspection"),
        "inspector_name": ("inspector", "auditor"),
        "overall_result": ("result", "score", "pass/fail"),
        "severity": ("finding severity", "level"),
        "finding_description": ("finding", "issue", "problem"),
        "corrective_action": ("action", "fix", "remedy"),
    },
    measures=(
        CountMeasure("finding_count", ("number of findings", "total findings")),
        CountMeasure(
            "inspection_count", ("number of inspections",), distinct="file_id"
        ),
    ),
    domains={"severity": documents.FINDING_SEVERITIES},
    nouns={"inspection": "inspection_count", "finding": "finding_count"},
)

ORDERS = TableModel(
    tables.MAINTENANCE_ORDERS,
    key=("file_id",),
    dimensions={
        **COMMON_DIMENSIONS,
        "wo_number": ("work order", "work order number", "WO"),
        "date_opened": ("opened", "created date"),
        "date_closed": ("closed", "completed date"),
        "priority": ("urgency", "priority level"),
        "category": ("maintenance type", "trade"),
        "equipment": ("unit", "asset"),
        "problem_description": ("problem", "issue"),
        "resolution": ("fix", "repair"),
        "cost": ("repair cost", "total cost"),
        "status": ("open/closed", "state"),
    },
    measures=(
        CountMeasure("order_count", ("number of work orders", "total orders")),
        CountMeasure(
            "open_order_count", ("open orders", "backlog"), where=("status", "OPEN")
        ),
    ),
    domains={
        "priority": documents.ORDER_PRIORITIES,
        "category": documents.ORDER_CATEGORIES,
        "status": documents.ORDER_STATUSES,
    },
    nouns=dict.fromkeys(
        ("maintenance", "work order", "order", "repair"), "order_count"
    ),
    amounts=(
        NumericMeasure("repair_cost", ("cost", "spending"), "cost", dollar_amount),
    ),
)

INCIDENTS = TableModel(
    tables.INCIDENT_REPORTS,
    key=("file_id",),
    dimensions={
        **COMMON_DIMENSIONS,
        "incident_date": ("date", "when"),
        "incident_type": ("type", "kind of incident"),
        "severity": ("level", "seriousness"),
        "reported_by": ("reporter", "who reported"),
        "description": ("what happened", "details"),
        "root_cause": ("cause", "why"),
        "corrective_actions": ("actions", "remedy"),
        "estimated_cost": ("cost", "loss"),
    },
    measures=(
        CountMeasure("incident_count", ("number of incidents", "total incidents")),
    ),
    domains={"severity": documents.INCIDENT_SEVERITIES},
    nouns=dict.fromkeys(("incident", "accident"), "incident_count"),
    amounts=(
        NumericMeasure(
            "incident_cost",
            ("estimated cost", "cost", "loss"),
            "estimated_cost",
            dollar_amount,
        ),
    ),
)

PLANOGRAMS = TableModel(
    tables.PLANOGRAM_FINDINGS,
    key=("file_id", "compliance_status", "finding_description"),
    dimensions={
        **COMMON_DIMENSIONS,
        "audit_date": ("date", "audited on"),
        "department": ("aisle", "section"),
        "planogram_id": ("planogram", "POG"),
        "overall_compliance": ("compliance rate", "compliance %"),
        "compliance_status": ("status", "compliant/non-compliant"),
        "finding_description": ("finding", "issue"),
    },
    measures=(
        CountMeasure(
            "finding_count",
            ("number of findings",),
            shared_name="planogram_finding_count",
        ),
        CountMeasure(
            "non_compliant_count",
            ("violations", "non-compliant findings"),
            where=("compliance_status", "NON-COMPLIANT"),
        ),
    ),
    domains={"compliance_status": documents.SHELF_STATUSES},
    nouns={
        **dict.fromkeys(("planogram", "shelf", "audit", "finding"), "finding_count"),
        "compliance": "mean_compliance",
    },
    amounts=(
        NumericMeasure(
            "mean_compliance",
            ("compliance rate", "compliance score"),
            "overall_compliance",
            percentage,
            True,
        ),
    ),
    open_domains=("department",),
)

MODELS = (INSPECTIONS, ORDERS, INCIDENTS, PLANOGRAMS)

VERIFIED_QUESTIONS = (
    VerifiedQuestion(
        reports.critical_findings_by_store,
        reads=((INSPECTIONS,),),
        needs="store most|lead|top|highest|rank critical finding",
        allows="inspection number",
        measures=("critical_findings",),
    ),
    VerifiedQuestion(
        reports.maintenance_by_store_category,
        reads=((ORDERS,),),
        needs="order store category|trade",
        allows="maintenance work",
        measures=("orders",),
    ),
    VerifiedQuestion(
        reports.incident_types,
        reads=((INCIDENTS,),),
        needs="type|kind|sort incident store",
        measures=("incidents",),
    ),
    VerifiedQuestion(
        reports.planogram_compliance,
        reads=((PLANOGRAMS,),),
        needs="store worst|poorest|lowest compliance",
        allows="planogram shelf",
        measures=("non_compliant",),
    ),
    VerifiedQuestion(
        reports.critical_with_open_orders,
        reads=((INSPECTIONS,), (ORDERS,)),
        needs="store critical finding open order",
        allows="inspection maintenance work",
    ),
    VerifiedQuestion(
        reports.store_risk_summary,
        reads=((INSPECTIONS, INCIDENTS),),
        needs="risk store",
        allows="summary summarise summarize overview",
        measures=("total_docs", "high_severity_docs"),
    ),
)
