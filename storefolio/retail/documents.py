"""Classification labels and extraction schemas for the four store document types."""

from storefolio.functions.text import any_of_pattern
from storefolio.functions.values import DATE_PATTERN, DOLLAR_PATTERN
from storefolio.operators.classify import Label
from storefolio.operators.forms import (
    BannerField,
    RepeatingBlocks,
    Form,
    LabelledField,
    KeywordLineField,
    PatternField,
    SectionField,
)

INSPECTION = "INSPECTION"
MAINTENANCE = "MAINTENANCE"
INCIDENT = "INCIDENT"
PLANOGRAM = "PLANOGRAM"

# Classification labels, in order of precedence.
LABELS = (
    Label("Inspection Report", INSPECTION, "inspection"),
    Label("Maintenance Work Order", MAINTENANCE, "work order"),
    Label("Incident Report", INCIDENT, "incident"),
    Label("Planogram Audit", PLANOGRAM, "planogram"),
)

# Task names in the run history.
CLASSIFY_TASK = "TASK_CLASSIFY_DOCS"
EXTRACT_TASKS = (
    "TASK_EXTRACT_INSPECTIONS",
    "TASK_EXTRACT_MAINTENANCE",
    "TASK_EXTRACT_INCIDENTS",
    "TASK_EXTRACT_PLANOGRAMS",
)

# Expected values for categorical fields. Other values are still extracted, but get a lower score.
FINDING_SEVERITIES = (
    "Critical",
    "Major",
    "Minor",
    "Observation",
    "Violation",
    "Compliant",
)
ORDER_PRIORITIES = ("EMERGENCY", "HIGH", "MEDIUM", "LOW")
ORDER_CATEGORIES = ("Refrigeration", "HVAC", "Plumbing", "Electrical")
ORDER_STATUSES = ("OPEN", "CLOSED")
INCIDENT_SEVERITIES = ("HIGH", "MODERATE", "LOW")
SHELF_STATUSES = ("COMPLIANT", "NON-COMPLIANT", "OBSERVATION")


def _enum_field_options(description: str, values: tuple[str, ...]) -> dict[str, str]:
    return {
        "description": f"{description}, one of: {', '.join(values)}",
        "usual": rf"^{any_of_pattern(values)}\b",
    }


def _date_field_options(description: str) -> dict[str, str]:
    return {"description": description, "usual": "^" + DATE_PATTERN}


def _store_fields(label: str) -> tuple[LabelledField, LabelledField]:
    """Build the store number and location fields for a value like ``Store #20013 -- Town, ST``."""
    return (
        LabelledField(
            "store_number",
            label,
            keep="(#[0-9]+)",
            description="The number of the store, shop or branch",
        ),
        LabelledField(
            "store_location",
            label,
            keep=" -- (.*)",
            description="The town and state that the store is in",
        ),
    )


INSPECTION_FORM = Form(
    (
        *_store_fields("Location"),
        LabelledField(
            "inspection_date", "Date", **_date_field_options("The date of the visit")
        ),
        KeywordLineField(
            "inspection_type",
            "inspection",
            description="The title that names the kind of inspection",
        ),
        LabelledField(
            "inspector_name",
            "Inspector",
            description="The person who made the visit and wrote the report",
        ),
        LabelledField(
            "overall_result",
            "Result",
            description="The verdict: a score, or one of: PASS, CONDITIONAL PASS, FAIL",
        ),
        RepeatingBlocks(
            "findings",
            head=r"Finding [0-9]+ -- \[{}\]",
            columns=("Severity", "Description", "Corrective Action"),
            tail_label="Corrective",
            **_enum_field_options(
                "Everything that was found, what is done about it, and its severity",
                FINDING_SEVERITIES,
            ),
        ),
    )
)

MAINTENANCE_FORM = Form(
    (
        BannerField(
            "wo_number",
            "WO-",
            description="The code under which the work order was logged, like WO-123456",
        ),
        *_store_fields("Location"),
        LabelledField(
            "date_opened",
            "Date Opened",
            **_date_field_options("The date on which the order was opened or logged"),
        ),
        LabelledField(
            "date_closed",
            "Date Closed",
            description="The date on which the order was closed or completed",
        ),
        BannerField(
            "priority",
            "WO-",
            "Priority",
            **_enum_field_options("How urgent the order is rated", ORDER_PRIORITIES),
        ),
        LabelledField(
            "category",
            "Category",
            **_enum_field_options(
                "The trade that the work belongs to", ORDER_CATEGORIES
            ),
        ),
        LabelledField(
            "equipment",
            "Equipment",
            description="The item that the order is for, with its tag",
        ),
        SectionField(
            "description",
            "Problem Description",
            description="An account of the problem",
        ),
        SectionField(
            "resolution",
            "Resolution",
            description="An account of the repair, or of what it waits for",
        ),
        SectionField(
            "cost",
            "Cost",
            description="The amount of the bill, or TBD",
            usual=f"{DOLLAR_PATTERN}|^TBD",
        ),
        BannerField(
            "status",
            "WO-",
            "Status",
            **_enum_field_options("Where the order or ticket stands", ORDER_STATUSES),
        ),
    )
)

INCIDENT_FORM = Form(
    (
        *_store_fields("Location"),
        LabelledField(
            "incident_date",
            "Date/Time",
            **_date_field_options("The date and time at which it happened"),
        ),
        LabelledField(
            "incident_type", "Incident Type", description="The kind of incident"
        ),
        LabelledField(
            "severity",
            "Severity",
            keep="^([^ ]*)",
            **_enum_field_options("How great the harm is", INCIDENT_SEVERITIES),
        ),
        LabelledField(
            "reported_by", "Reported By", description="The person who wrote the report"
        ),
        SectionField(
            "description",
            "Incident Description",
            description="An account of what happened",
        ),
        SectionField(
            "root_cause", "Root Cause", description="An account of why it happened"
        ),
        SectionField(
            "corrective_actions",
            "Corrective Actions",
            description="An account of what was done about it",
        ),
        PatternField(
            "estimated_cost",
            DOLLAR_PATTERN,
            description="The amount that was lost or paid",
        ),
    )
)

PLANOGRAM_FORM = Form(
    (
        *_store_fields("Store"),
        LabelledField(
            "audit_date", "Audit Date", **_date_field_options("The date of the visit")
        ),
        LabelledField(
            "department",
            "Department",
            description="The part of the shop that was audited",
        ),
        LabelledField(
            "planogram_id",
            "Planogram",
            description="The code of the shelf layout, like LAY-TEA-25.3",
        ),
        LabelledField(
            "overall_compliance",
            "Compliance",
            description="The verdict, as a percentage",
            usual="^[0-9.]+%",
        ),
        RepeatingBlocks(
            "findings",
            head=r"[0-9]+\. \[{}\]",
            columns=("Status", "Description"),
            **_enum_field_options(
                "Everything that was found on the shelves, and its status",
                SHELF_STATUSES,
            ),
        ),
    )
)

FORMS = {
    INSPECTION: INSPECTION_FORM,
    MAINTENANCE: MAINTENANCE_FORM,
    INCIDENT: INCIDENT_FORM,
    PLANOGRAM: PLANOGRAM_FORM,
}
