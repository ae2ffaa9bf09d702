"""Check answers to synthetic natural-language questions against independently computed results."""

import re
from collections import Counter

import pytest

from storefolio.plans.questions import jobs
from tests.helpers import NO_BROADCAST_CONFIG, to_multiset, run_sql

# Maps each question to its expected table, measure, filters and dimensions.
EXPECTED_PARSES = {
    "Which departments have the most non-compliant findings?": "planogram_findings, non_compliant_count, department",
    "NUMBER OF INSPECTIONS at store #10500": "inspection_findings, inspection_count, store_number is 10500",
    "Number of inspection findings not rated minor": "inspection_findings, finding_count, severity is not Minor",
    "What is the backlog per urgency?": "maintenance_orders, open_order_count, priority",
    "How many high or emergency plumbing orders are closed?": (
        "maintenance_orders, order_count, category is Plumbing; priority is EMERGENCY or HIGH; status is CLOSED"
    ),
    "How many work orders are not closed?": "maintenance_orders, order_count, status is not CLOSED",
    "Count orders whose urgency is neither low nor medium, by trade and status": (
        "maintenance_orders, order_count, priority is not LOW or MEDIUM, category | status"
    ),
    "How many incidents happened in March 2025?": "incident_reports, incident_count, month is 2025-03",
    "Incidents in galdrustead during 2025": "incident_reports, incident_count, month is 2025; town is Galdrustead",
    "Shelf findings outside the Skin Care department": "planogram_findings, finding_count, department is not Skin Care",
    "What is the total repair cost by store?": "maintenance_orders, repair_cost, store_number",
    "What is the average compliance rate by store?": "planogram_findings, mean_compliance, store_number",
    "Compare compliance across stores": "planogram_findings, mean_compliance, store_number",
    "How many theft incidents were there?": "incident_reports, incident_count, text has theft",
    "How many orders mention pipe leaks, by category?": "maintenance_orders, order_count, text has pipe leak, category",
    "How many incidents at store 1?": "incident_reports, incident_count, store_number is 1",
    "How many incidents outside store 1?": "incident_reports, incident_count, store_number is not 1",
    "Count incidents at stores 1, 2 and #10500": (
        "incident_reports, incident_count, store_number is 1 or 10500 or 2, store_number"
    ),
    "Count incidents at stores 1 and 2 together": "incident_reports, incident_count, store_number is 1 or 2",
    "Top 2 incident counts by store": "incident_reports, incident_count, store_number",
}

# Questions that no metric can answer, mapped to their unrecognized words.
UNSUPPORTED_QUESTIONS = {
    "Which stores have no incidents?": "no",
    "Which stores do not have critical findings?": "not",
    "How many incidents happened in Denver?": "denver",
    "How many incidents since March 2025?": "since march2025",
    "What is the median repair cost?": "median",
    "What is the average repair cost?": "average",
    "How many serious incidents were there?": "serious",
    "Count the inspections by shoe size": "shoe",
    "Is it raining at store 10500?": "raining",
}

REPORTS_BY_QUESTION = {
    "Which stores have the most critical inspection findings?": "critical_findings_by_store",
    "Show the work orders per store and trade": "maintenance_by_store_category",
    "What kinds of incidents are happening across our stores?": "incident_types",
    "At which stores is planogram compliance worst?": "planogram_compliance",
    "Which stores have both critical findings and open maintenance orders?": "critical_with_open_orders",
    "A risk summary by store, please": "store_risk_summary",
}


def make_questions_df(spark, questions):
    return spark.createDataFrame(
        list(enumerate(questions)), "question_id bigint, question string"
    )


def rows_of(data_dir, query_name):
    columns, rows = run_sql(data_dir, query_name)
    return [dict(zip(columns, row)) for row in rows]


def format_record(row):
    return " | ".join(
        "" if value is None else str(value)
        for name, value in row.items()
        if name != "extract_ts"
    )


@pytest.fixture(scope="module")
def results(spark, sample_dir):
    return jobs.question_to_metrics(
        spark,
        sample_dir,
        make_questions_df(
            spark, [*EXPECTED_PARSES, *UNSUPPORTED_QUESTIONS, *REPORTS_BY_QUESTION]
        ),
    ).collect()


@pytest.fixture
def result(results):
    return lambda prefix: {
        row.dimension_values: row.measure_value
        for row in results
        if row.question.startswith(prefix)
    }


@pytest.mark.parametrize("question", EXPECTED_PARSES)
def test_question_is_parsed_as_expected(results, question):
    assert {
        ", ".join(filter(None, row[3:7])) for row in results if row.question == question
    } == {EXPECTED_PARSES[question]}


@pytest.mark.parametrize("question", UNSUPPORTED_QUESTIONS)
def test_question_with_unrecognized_word_returns_no_metric(results, question):
    rows = [
        (row.kind, row.measure_value, row.unread_words)
        for row in results
        if row.question == question
    ]
    assert rows == [("unclear", None, UNSUPPORTED_QUESTIONS[question])]


def test_counts_match_reference_counts(result, sample_dir):
    critical_counts = run_sql(sample_dir, "critical_findings_by_store")[1]
    assert result("Which stores have the most") == {
        "(none)" if store is None else store: count for store, count in critical_counts
    }

    findings = rows_of(sample_dir, "inspection_findings")
    orders = rows_of(sample_dir, "maintenance_orders")
    assert result("NUMBER") == {
        "": len({row["file_id"] for row in findings if row["store_number"] == "10500"})
    }
    order_counts = Counter(
        (row["priority"], row["category"], row["status"]) for row in orders
    )
    assert result("How many high") == {
        "": order_counts["HIGH", "Plumbing", "CLOSED"]
        + order_counts["EMERGENCY", "Plumbing", "CLOSED"]
    }
    assert result("How many work orders are not") == {
        "": sum(row["status"] not in ("CLOSED", None) for row in orders)
    }
    dates = [
        row["incident_date"] or "" for row in rows_of(sample_dir, "incident_reports")
    ]
    march_count = sum(
        bool(re.match(r"March \d+, 2025|2025-03", date)) for date in dates
    )
    assert march_count and result("How many incidents happened in March") == {
        "": march_count
    }

    def mentions(row, word):
        return row["wo_number"] is not None and re.search(
            rf"(?i)\b{word}s?\b", f"{row['problem_description']} {row['resolution']}"
        )

    leak_counts = Counter(
        "(none)" if row["category"] is None else row["category"]
        for row in orders
        if mentions(row, "pipe") and mentions(row, "leak")
    )
    assert leak_counts and result("How many orders mention") == leak_counts
    assert result("How many incidents at store 1?") == {None: 0}
    incident_counts = Counter(
        row["store_number"] for row in rows_of(sample_dir, "incident_reports")
    )
    assert sorted(result("Top 2").values()) == sorted(incident_counts.values())[-2:]


def test_cost_and_compliance_metrics_match_reports(result, sample_dir):
    for prefix, report, column in (
        ("What is the total repair", "store_costs", "repair_cost"),
        (
            "What is the average compliance",
            "store_compliance_comparison",
            "mean_compliance",
        ),
    ):
        store_rows = (
            row
            for row in rows_of(sample_dir, report)
            if row["store_number"] is not None and row[column]
        )
        expected = {row["store_number"]: float(row[column]) for row in store_rows}
        actual = {
            store: value
            for store, value in result(prefix).items()
            if store != "(none)" and value
        }
        assert actual == pytest.approx(expected)


def test_cross_table_question_returns_stores_matching_both_tables(spark, sample_dir):
    questions = [
        "Which stores have incidents and open orders?",
        "How many incidents and work orders per store?",
    ]
    rows = jobs.question_to_metrics(
        spark, sample_dir, make_questions_df(spark, questions)
    ).collect()
    measures = rows_of(sample_dir, "store_measures")
    expected_stores = {
        row["store_number"]
        for row in measures
        if row["incident_count"] and row["open_order_count"]
    }
    for table in ("incident_reports", "maintenance_orders"):
        actual_stores = {
            row.dimension_values
            for row in rows
            if (row.question_id, row.source_name) == (0, table)
        }
        assert actual_stores - {"(none)"} == expected_stores

    totals = Counter()
    for row in rows:
        totals[row.source_name] += row.measure_value * (row.question_id == 1)
    assert +totals == {
        name: len(rows_of(sample_dir, name))
        for name in ("incident_reports", "maintenance_orders")
    }


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_verified_questions_return_full_reports_and_list_questions_return_matching_rows(
    spark, request, configure, tables
):
    configure(NO_BROADCAST_CONFIG if tables == "awkward_dir" else {})
    data_dir = request.getfixturevalue(tables)
    list_questions = {
        "Show me open maintenance orders": (
            "maintenance_orders",
            lambda row: row["status"] == "OPEN",
        ),
        "List the backlog": ("maintenance_orders", lambda row: row["status"] == "OPEN"),
        "list all incidents": ("incident_reports", lambda row: True),
        "Please list the inspection findings not rated Minor across stores #7 and 10500 together.": (
            "inspection_findings",
            lambda row: row["store_number"] in ("7", "10500")
            and row["severity"] not in ("Minor", None),
        ),
    }
    expected_sources = [
        *((name, lambda row: True) for name in REPORTS_BY_QUESTION.values()),
        *list_questions.values(),
    ]
    unmatched_questions = [
        "How many incidents?",
        "A risk summary for store 7",
        "List the incidents in Denver",
        None,
    ]
    expected = [
        (question_id, name, row["store_number"], format_record(row))
        for question_id, (name, predicate) in enumerate(expected_sources)
        for row in filter(predicate, rows_of(data_dir, name))
    ]
    actual_df = jobs.question_to_records(
        spark,
        data_dir,
        make_questions_df(
            spark, [*REPORTS_BY_QUESTION, *list_questions, *unmatched_questions]
        ),
    )
    assert to_multiset(actual_df.collect()) == to_multiset(expected)


def test_answers_use_expected_tools_and_enforce_read_permissions(spark, sample_dir):
    permission_counts = Counter(
        row["user_email"] for row in rows_of(sample_dir, "read_rights")
    )
    questions = [
        "How many incidents per store?",
        "What did the inspector find about refrigeration at store #10500?",
        "What's going on at store 10500?",
        "Find the report about zeppelins",
        "Tell me a joke",
    ]
    rows = [
        (i, question, permission_counts.most_common(1)[0][0].upper())
        for i, question in enumerate(questions)
    ]
    questions_df = spark.createDataFrame(
        [*rows, (5, questions[1], None), (6, questions[1], "stranger@stores.example")],
        "question_id bigint, question string, user_email string",
    )
    answers = jobs.agent_answers(spark, sample_dir, questions=questions_df).collect()
    per_store, quotes, overview, *unanswered = (
        [row for row in answers if row.question_id == i] for i in range(7)
    )

    incident_counts = Counter(
        row["store_number"] for row in rows_of(sample_dir, "incident_reports")
    )
    assert {
        row.store_number: int(row.answer.rpartition(": ")[2]) for row in per_store
    } == incident_counts
    assert [
        (row.tool, row.store_number, "refrigeration" in row.answer.lower())
        for row in quotes
    ] == [("search", "10500", True)] * 3
    measures = next(
        row
        for row in rows_of(sample_dir, "store_measures")
        if row["store_number"] == "10500"
    )
    metric_values = [
        int(row.answer.rpartition(": ")[2]) for row in overview if row.tool == "metrics"
    ]
    assert sorted(metric_values) == sorted(
        value for name, value in measures.items() if name != "store_number"
    )
    assert Counter(row.tool for row in overview) == {"metrics": 7, "search": 3}
    assert {row.store_number for row in overview} == {"10500"}
    assert [row.answer for (row,) in unanswered] == [
        "Nothing found",
        "Not understood: joke",
        *["Nothing found"] * 2,
    ]


def test_sample_answers_quote_only_authorized_documents(spark, sample_dir):
    question_users_df = spark.read.parquet(f"{sample_dir}/questions.parquet").select(
        "question_id", "user_email"
    )
    quotes = (
        jobs.agent_answers(spark, sample_dir)
        .where("tool = 'search'")
        .join(question_users_df, "question_id")
        .collect()
    )
    paths_by_file_id = {}
    for row in rows_of(sample_dir, "described_chunks"):
        paths_by_file_id.setdefault(row["file_id"], set()).add(row["full_name"])
    permissions = rows_of(sample_dir, "read_rights")
    allowed = {
        (row["user_email"], path)
        for row in permissions
        for path in paths_by_file_id[row["file_id"]]
    }
    assert (
        len(quotes) > 100
        and {(row.user_email.lower(), row.source_name) for row in quotes} <= allowed
    )
