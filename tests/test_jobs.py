"""Run every batch job on sample, edge-case and empty tables, and compare with its reference SQL where available."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from storefolio import plans
from storefolio.cli import STREAMS, get_all_jobs
from tests.helpers import to_multiset, run_sql

JOBS = {
    name: job
    for name, job in get_all_jobs().items()
    if job not in STREAMS and name != "sql"
}
STATEMENTS = {path.stem for path in Path(plans.__file__).parent.glob("*/*.sql")}

# Expected output order per job, as (sort columns, descending). Nulls sort last.
SORT_ORDERS = {
    "classified_counts": (["docs"], True),
    "extracted_counts": (["docs"], True),
    "latest_runs": (["scheduled_time", "run_id"], True),
    "critical_stores_from_text": (["critical_findings"], True),
    "critical_findings_by_store": (["critical_findings"], True),
    "incident_types": (["incidents"], True),
    "planogram_compliance": (["non_compliant"], True),
    "store_risk_summary": (["high_severity_docs"], True),
    "orders_by_priority": (["priority"], True),
    "maintenance_by_store_category": (["store_number"], False),
    "findings_by_store_date": (["store_number", "inspection_date"], False),
    "incidents_by_severity": (["severity"], False),
}


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected jobs. They run concurrently because jobs on tiny tables are mostly idle."""

    def run_job(name, input_dir):
        result_df = JOBS[name](spark, input_dir)
        return result_df.columns, result_df.collect()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_job
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_job, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir", "sample_dir"])
def test_job(request, results, tables, name):
    columns, rows = results[name, tables].result()
    if name in STATEMENTS:
        expected_columns, expected_rows = run_sql(request.getfixturevalue(tables), name)
        assert columns == expected_columns
        assert to_multiset(rows) == to_multiset(expected_rows)
    if tables != "empty_dir":
        assert rows
    if name in SORT_ORDERS:
        sort_columns, descending = SORT_ORDERS[name]
        sort_keys = [
            [
                ((row[column] is None) != descending, row[column])
                for column in sort_columns
            ]
            for row in rows
        ]
        assert sort_keys == sorted(sort_keys, reverse=descending)
