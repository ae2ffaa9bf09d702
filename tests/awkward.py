"""Small test tables in which nearly every row is an edge case.

All data is synthetic, including the people, addresses and deliberately malformed files, texts and payloads.
"""

import hashlib
import math
from datetime import timedelta

from tests.helpers import (
    START_TIME,
    make_change,
    chunk,
    make_classification,
    extracted,
    pdf,
    make_request,
    make_staged_file,
)

INSPECTION = """KITCHEN INSPECTION
Location: Store #7 -- Elmford, ZB
Inspector: Ada Birch
Date: March 05, 2025
Result: FAIL
FINDINGS
Finding 1 -- [Critical]
Freezer held 40°F
overnight.
Corrective: Stock
thrown out.
Finding 2 -- [Minor]
Dusty shelf."""

WORK_ORDER = """FACILITY WORK ORDER
WO-100  |  Priority: HIGH  |  Status: OPEN
Location: Store #7 -- Elmford, ZB
Date Opened: March 06, 2025
Date Closed: OPEN
Category: Refrigeration
Equipment: Freezer (FZ-1)
Problem Description
Compressor runs hot.
Resolution
Part on order.
Cost
TBD"""

INCIDENT = """SITE INCIDENT RECORD
Severity: HIGH -- office told
Location: Store #8 -- Oakmere, XN
Date/Time: March 07, 2025, 17:30 AM
Incident Type: Slip
Reported By: Duty Manager
Incident Description
A shopper fell; fees of $3,200.50 and $10 paid.
Root Cause
Wet floor.
Corrective Actions
Cones set out."""

AUDIT = """SHELF PLANOGRAM REVIEW
Store: Store #8 -- Oakmere, XN
Auditor: Range Team
Audit Date: 2025-03-08
Department: Tea
Planogram: LAY-1
Compliance: 87%
FINDINGS
1. [NON-COMPLIANT]
Empty run.
2. [NON-COMPLIANT]
Empty run."""

TEXTS = {
    "plain1": ("INSPECTION", INSPECTION),
    "plain2": ("MAINTENANCE", WORK_ORDER),
    "plain3": ("INCIDENT", INCIDENT),
    "plain4": ("PLANOGRAM", AUDIT),
    "crlf": (
        "INSPECTION",
        "\r\n \t" + INSPECTION.upper().replace("\n", " \r\n\r\n\t") + "\r\n",
    ),
    "gaps": (
        "INSPECTION",
        "incident inspection\nlocation: #x #9 --  Far -- Away\nDate:\nDate: later\nFinding 1 -- []\n"
        "Finding 2 -- [Major] no\nfinding 3 -- [a] [b]\ncorrective:\nCorrective: twice\nFinding 4 -- [Major]\n"
        "Corrective:\nFinding 5 -- [critical]",
    ),
    "breaks": (
        "INSPECTION",
        "Inspection\u2028Location: #1\nInspector: A\rB\u0085C \nFinding 1 -- [Major]\n🧊\u2028x",
    ),
    "bars": (
        "MAINTENANCE",
        "wor\u212a order\nwo-1|status:|STATUS: x||priority:\tlow: now\nWO-2 | Status: y\nCost",
    ),
    "twice": (
        "MAINTENANCE",
        "Work Order\nCost\n$1\nCost\n$2\nResolution\nproblem description\nCosts rose\nResolution: no",
    ),
    "money": (
        "INCIDENT",
        "Incident\nSeverity: A\tB C\n$ 5 $1,23 $4\nCorrective Actions\nRoot Cause\nRoot Cause\nx",
    ),
    "bare": (
        "PLANOGRAM",
        "planogram\nLocation: Store #1 -- X\n1.[A]\n12. [B]\n3. [ C ]\n4. []",
    ),
    "long": (
        "INSPECTION",
        "filler 😀 line\n" * 9000 + INSPECTION + "\nFinding 3 -- [Major]\nagain" * 400,
    ),
    "blank": ("MAINTENANCE", " \r\n\t\n"),
    "empty": ("INCIDENT", ""),
    "null": ("PLANOGRAM", None),
    "notice": ("UNKNOWN", "STAFF NOTICE\nDate: today"),
    **{
        f"size{size}": ("UNKNOWN", "é😀\r" * (size // 3) + "x" * (size % 3))
        for size in (1, 200, 1000, 1001, 1800, 1801)
    },
}


def make_inspection(store, day, *severities, **overrides):
    findings = {
        "Severity": list(severities),
        "Description": [f"Leak by the {level} café door" for level in severities],
        "Corrective Action": [None] * len(severities),
    }
    return {
        "store_number": store,
        "inspection_date": day,
        "inspection_type": "Fire",
        "findings": findings | overrides,
    }


def order(store, day, priority="EMERGENCY", status="OPEN", cost="TBD", **more):
    defaults = {
        "wo_number": "WO-1",
        "category": "HVAC",
        "description": "Leak leak, CAFÉ pipe",
        "cost": cost,
    }
    return (
        {
            "store_number": store,
            "date_opened": day,
            "priority": priority,
            "status": status,
        }
        | defaults
        | more
    )


def incident(store, day, kind="Slip", **more):
    return {
        "store_number": store,
        "incident_date": day,
        "incident_type": kind,
        "severity": "HIGH",
        "description": "Fell",
    } | more


def make_audit(store, score, *statuses):
    findings = {"Status": list(statuses), "Description": ["Empty run"] * len(statuses)}
    return {
        "store_number": store,
        "audit_date": "2025-03-05",
        "department": "Tea",
        "overall_compliance": score,
        "findings": findings,
    }


EXTRACTIONS = [
    *[
        extracted(
            "i1",
            "INSPECTION",
            make_inspection("#7", "March 5, 2025", "Critical", "Critical", "Minor"),
        )
    ]
    * 3,
    extracted(
        "i1",
        "INSPECTION",
        make_inspection("# 8#", "2025-03-05x", "Violation 3-501.16", None),
        name=None,
    ),
    extracted(
        "i2",
        "INSPECTION",
        make_inspection(7, "March 09, 2025", "critical", "Violation"),
    ),
    extracted(
        "i3",
        "INSPECTION",
        make_inspection("7", "March 9, 20251", "Critical", "Major", Description=["?!"]),
    ),
    extracted(
        "i4", "INSPECTION", make_inspection("7", "February 30, 2025", "Critical")
    ),
    extracted(
        "i5",
        "INSPECTION",
        make_inspection(
            "7", "march 5, 2025", "Major", Description='["text"]', Extra=[1, {"a": []}]
        ),
    ),
    extracted("i6", "INSPECTION", make_inspection(None, " 2025-03-05", "Major")),
    extracted("i7", "INSPECTION", make_inspection("9", "2025-13-01")),
    extracted(
        "i8",
        "INSPECTION",
        {
            "store_number": "7",
            "inspection_date": "2024-02-29",
            "findings": [{"Severity": "x"}],
        },
    ),
    extracted(
        "m1", "MAINTENANCE", order("#7", "March 5, 2025", cost="$1,250.005 of which $3")
    ),
    extracted(
        "m1", "MAINTENANCE", order("#7", "March 5, 2025", cost="$1,250.005 of which $3")
    ),
    extracted(
        "m0",
        "MAINTENANCE",
        order("7", "2025-03-05", cost="$999,999,999,999.995", category=None),
    ),
    extracted(
        "m2",
        "MAINTENANCE",
        order(
            "7", "2027-01-01", "low", cost="$12,34.5", wo_number=None, category="Gas"
        ),
    ),
    extracted(
        "m3", "MAINTENANCE", order(" 8", "3/5/25", "HIGH", cost=1250, resolution="")
    ),
    extracted(
        "m4",
        "MAINTENANCE",
        order(None, None, status="open", cost="$999,999,999,999.99"),
    ),
    extracted("m5", "MAINTENANCE", None, error="timed out"),
    extracted("m6", "MAINTENANCE", '{"store_number": "7", "status": "OP'),
    extracted("m7", "MAINTENANCE", '{"store_number": "7"} and more'),
    extracted("m8", "MAINTENANCE", '{"store_number": "7"}]'),
    extracted(
        "m11",
        "MAINTENANCE",
        '{"note": 1, "store_number": "7", "note": 2, "status": "OPEN"}',
    ),
    extracted("m9", "MAINTENANCE", "{'store_number': '7'}"),
    *(
        extracted("m10", "MAINTENANCE", text)
        for text in ("null", "[]", '"7"', "", "{}", '{"STORE_NUMBER": "7"}')
    ),
    extracted(
        "n1",
        "INCIDENT",
        incident(
            "7",
            "March 4, 2025, 25:00 PM",
            corrective_actions=["a", "🧊"],
            estimated_cost="$5",
        ),
    ),
    extracted("n2", "INCIDENT", incident("7", "April 3, 2025", root_cause=True)),
    extracted("n3", "INCIDENT", incident("7", "April 3, 2025", severity="high")),
    extracted("n4", "INCIDENT", incident("7", "April 4, 2025")),
    extracted("n5", "INCIDENT", incident("7", "April 4, 2025", None)),
    extracted("i1", "INCIDENT", incident("", "0000-01-01", severity=None)),
    extracted(
        "p1",
        "PLANOGRAM",
        make_audit("7", "87%", "NON-COMPLIANT", "NON-COMPLIANT", None),
    ),
    extracted("p2", "PLANOGRAM", make_audit("8", 87, "COMPLIANT")),
    extracted("p3", "PLANOGRAM", make_audit("9", " 99.5% ", "non-compliant")),
    *(
        extracted("p4", "PLANOGRAM", make_audit("9", score, "OBSERVATION"))
        for score in ("100.1%", "87 %", "5%\n", ".5", "100")
    ),
    extracted("o1", "Inspection", make_inspection("7", "2025-01-01", "Critical")),
    extracted("", "UNKNOWN", None),
]

CHANGES = [
    make_change(1, "new", "store-7/Inspections/a b&c+(1).PDF", pdf(INSPECTION)),
    make_change(1, "new", "store-7/Inspections/a b&c+(1).PDF", pdf(INSPECTION)),
    make_change(2, "tie", "store-7/first.pdf", pdf(WORK_ORDER), minute=5),
    make_change(3, "tie", "store-7/second.pdf", pdf(INCIDENT, compress=True), minute=5),
    make_change(4, "tie", "store-7/late.pdf", pdf(AUDIT), minute=0),
    make_change(5, "plain1", "store-7/a.pdf", None, deleted=True),
    make_change(6, "plain2", "store-7/renamed.pdf", pdf(AUDIT)),
    make_change(7, "same", "store-7/a.pdf", b"same bytes"),
    make_change(8, "emptied", "store-7/emptied.pdf", pdf(AUDIT)),
    make_change(9, "emptied", "store-7/emptied.pdf", b""),
    make_change(
        10, "_odd", "_drafts/.hidden/x=1/.50%25 [a]*: é#?.pdf", b"%PDF-1.4 cut"
    ),
    make_change(11, "up", "store-7/../outside.pdf", b"x"),
    make_change(12, "gap", "store-7//gap.pdf", b"x"),
    make_change(13, "top", "top.xlsx", b"no archive"),
    make_change(14, "top2", "top.xlsx", b"later on the same path"),
    make_change(15, "with/slash", "store-7/slash.pdf", b"x"),
    make_change(16, "k", "store-7/1_b.pdf", b"smaller id"),
    make_change(17, "k_1", "store-7/b.pdf", b"the same staged path"),
    make_change(18, "a-b", "store-7/c-d.pdf", pdf("x" * 2000)),
    make_change(19, "photo", "store-7/a.pdf.jpg", b"x"),
    make_change(20, "break", "store-7/a.pdf\n", b"x"),
]

CHUNKS = [
    *(
        chunk(chunk_id, f"u{name}.", "store-7/a.pdf", f"refrigeration {name}")
        for chunk_id, name in enumerate(TEXTS, start=100)
    ),
    *[
        chunk(
            1, "A1", "store-7/Inspections/a.pdf", "Refrigeration issues, issues", [1, 0]
        )
    ]
    * 2,
    chunk(2, "A1", "store-7/Inspections/Sealed/b.pdf", "issues", [2, 0]),
    chunk(3, "A1", None, "", [-1, 0]),
    chunk(4, "A_", "store-7/Inspections Old/", "leak", [0, 0]),
    chunk(5, "A%", "store-7/Inspections/Deep/Er/c.pdf", "leak leak", [1, None]),
    chunk(6, "plain1", "store-7/a.pdf", "leak İ ΣΑΣ 四 ½", [math.nan, 1]),
    chunk(7, "plain2", "store-8/a.pdf", None, [1, 1]),
    chunk(8, "B", "store-7/Inspections/d.pdf", "pipe leak", [1, 1, 1]),
    chunk(9, "B", "store-7/Inspections/d.pdf", "pipe", [0.5, -0.25]),
    chunk(10, "", "store-7/a.pdf", "leak", [math.inf, 0]),
    chunk(11, 12, "store-7", "leak", [0, 3]),
    chunk(
        12,
        None,
        "store-7/a.pdf",
        "refrigeration leak",
        [1, 0.5],
        metadata='{"ID": "A1"}',
    ),
    chunk(
        13, None, "store-7/a.pdf", "leak", [], metadata='{"id": "A1", "fullName": "cut'
    ),
]

REQUESTS = [
    make_request(1, "findings", "LEAK leak café", 4),
    make_request(
        2,
        "findings",
        "leak",
        1000,
        {"@eq": {"store_number": "#7"}},
        columns=["file_name", "severity", "file_name"],
    ),
    make_request(3, "findings", "empty door", 2, {"@eq": {"severity": "Critical"}}),
    make_request(4, "findings", "?!"),
    make_request(
        5,
        "findings",
        "door",
        where={"@eq": {"store_number": " 8"}},
        columns=["file_name", "severity"],
    ),
    make_request(6, "findings", "fell", where={"@eq": {"store_number": "#"}}),
    make_request(
        10,
        "chunks",
        "leak issues",
        10,
        {"@contains": {"user_emails": "ADA@stores.example"}},
        [1, 0],
    ),
    make_request(
        11,
        "chunks",
        "leak",
        2,
        {"@contains": {"user_emails": "guest@trades.example"}},
        [-1, 0],
    ),
    make_request(12, "chunks", "leak", 3, None, [1, 1, 0]),
    make_request(
        13,
        "chunks",
        "pipe",
        3,
        {"@contains": {"user_emails": "cy@stores.example"}},
        [0, 0],
    ),
    make_request(14, "chunks", "leak", 3, {"@contains": {"user_emails": ""}}, [1]),
    *(
        make_request(20 + i, "findings", "leak", limit)
        for i, limit in enumerate([0, 1001, "5", 5.0, True, None, 2**40])
    ),
    make_request(30, "findings", 7),
    make_request(31, "Findings", "leak"),
    make_request(32, "findings", "leak", columns=["search_text", None]),
    make_request(33, "findings", "leak", columns="search_text"),
    make_request(34, "findings", "leak", where={}),
    make_request(35, "findings", "leak", where={"@eq": {"store_number": 7}}),
    make_request(
        36, "findings", "leak", where={"@eq": {"store_number": "7", "severity": "HIGH"}}
    ),
    make_request(
        37,
        "findings",
        "leak",
        where={"@contains": {"user_emails": "ada@stores.example"}},
    ),
    make_request(38, "chunks", "leak", where={"@contains": {"user_emails": None}}),
    (39, "findings", "[]", None),
    (40, None, None, None),
]

TABLES = {
    "library_changes": CHANGES,
    "docs_chunks": CHUNKS,
    "doc_extract_raw": EXTRACTIONS,
    "search_requests": REQUESTS,
    "questions": [
        (1, "What is going on at store #7?", "ADA@stores.example", [1, 0]),
        (2, None, None, None),
        (3, "", "", []),
        (4, "How many incidents by store?", None, None),
        (5, "List the open orders", None, None),
        (
            6,
            "Show the top 99999999999999999999 stores not not outside in 0000 #",
            None,
            [math.nan],
        ),
    ],
    "concept_requests": [
        (1, "DRIPS", None, ["Leak by the door.", None]),
        (2, "drips", "#7", None),
        (3, None, "", []),
    ],
    "mailed_letters": [
        (
            1,
            "INCIDENT",
            "A shopper fell at branch 8.\r\n\r\n" + "Wet floor. (\\E [ %s) " * 3000,
        ),
        *[
            (2, None, "No type."),
            (3, "UNKNOWN", "A notice."),
            (4, "INSPECTION", None),
            (5, "PLANOGRAM", "?"),
        ],
    ],
    "letter_reviews": [
        (1, 1, None, "store_number", None, "#8"),
        (2, None, None, "severity", 0, None),
    ]
    * 2,
    "staged_files": [
        make_staged_file(f"{file_id}_a.pdf", text)
        for name, (_, text) in TEXTS.items()
        for file_id in (name, f"u{name}.")
    ],
    "file_hashes": [
        *((f"u{name}.-a.pdf", "00") for name in TEXTS),
        *(
            (doc_id, None)
            for doc_id in (
                "A1-z-z.pdf",
                "A1-z-z.pdf",
                "A10-a.pdf",
                "A_",
                "a%-x",
                "12-n.pdf",
                "-x",
            )
        ),
        ("plain1-a.pdf", "01"),
        ("plain2-a.pdf", "02"),
        ("same-a.pdf", hashlib.sha256(b"same bytes").hexdigest()),
        ("same-old.pdf", "03"),
    ],
    "doc_classify_raw": [
        *(make_classification(name, doc_type) for name, (doc_type, _) in TEXTS.items()),
        make_classification("plain1", "INSPECTION", name=None),
        make_classification("plain1", "INCIDENT", "plain1_z.pdf"),
        make_classification("gone", "UNKNOWN", "a"),
        make_classification("gone", "INCIDENT", "PLAIN3_a.pdf", name=None),
        make_classification("m5", "MAINTENANCE"),
        make_classification("i1", "inspection"),
    ],
    "library_folders": [
        ("store-7", ["team", "team", None]),
        ("store-7/Inspections", ["ring0", "vanished"]),
        ("store-7/Inspections/Sealed", []),
        ("store-7/Inspections/Deep/Er", None),
        ("store-8", None),
        ("", ["team"]),
        ("/rooted", None),
    ],
    "site_groups": [
        *((f"ring{i}", "group", f"ring{(i + 1) % 11}") for i in range(11)),
        ("ring0", "group", "ring5"),
        ("ring3", "group", "ring3"),
        ("ring4", "group", "vanished"),
        ("ring10", "user", "ada"),
        ("ring2", "user", "cy"),
        *[
            ("team", "user", login)
            for login in ("ada", "ada", "twin", "mute", "blank", "stranger", None)
        ],
        ("team", "User", "cy"),
        ("hollow", None, None),
        # Two users whose shared groups exceed the per-cohort group limit and who differ only in their last group.
        *(
            (f"club{i}", "user", login)
            for i in range(70)
            for login in ("keen", "keener")
        ),
        *(("team", "user", login) for login in ("keener", "pair1", "pair2")),
    ],
    "site_users": [
        ("ada", "Ada", "Ada@Stores.example"),
        ("twin", None, "ada@stores.example"),
        ("cy", "Cy", "cy@stores.example"),
        ("mute", "Mute", None),
        ("blank", "Blank", ""),
        *(
            (login, None, f"{login}@stores.example")
            for login in ("keen", "keener", "pair1", "pair2")
        ),
        ("idle", "Idle", " Édith@stores.example"),
    ],
    "docs_perms": [
        ("A1", "GUEST@trades.example"),
        ("A1", "guest@trades.example"),
        ("A1", ""),
        ("A1", None),
        ("B", "ada@stores.example"),
        ("plain2", "cy@stores.example"),
        ("gone", "nobody@trades.example"),
        ("", "ada@stores.example"),
    ],
    "task_history": [
        (
            run,
            "TASK_CLASSIFY_DOCS",
            START_TIME + timedelta(minutes=run // 2),
            None,
            "SCHEDULED",
            None,
            None,
        )
        for run in range(8)
    ],
}
