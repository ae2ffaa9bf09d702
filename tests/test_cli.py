"""Tests for the CLI and for SQL queries against the views."""

from storefolio.cli import STREAMS, get_all_jobs, build_parser, main
from storefolio.plans.views import sql
from storefolio.streaming.refresh import current_store_risk
from tests.helpers import assert_matches_sql, run_sql


def test_every_job_has_a_command():
    parser = build_parser()
    for name, job in get_all_jobs().items():
        extra_args = (
            ["out", "state"] if job in STREAMS else ["SELECT 1"] if job is sql else []
        )
        assert parser.parse_args([name, "in", *extra_args]).job is job
    assert (
        parser.parse_args(["refresh_search_index", "in", "out", "state"]).interval
        == "1 hour"
    )


def test_options_are_passed_to_job(spark, awkward_dir, tmp_path):
    main(
        [
            "open_order_backlog",
            awkward_dir,
            "--report-date",
            "2025-03-15",
            "--result-dir",
            str(tmp_path / "result"),
        ]
    )
    assert {
        row.oldest_age_days
        for row in spark.read.parquet(str(tmp_path / "result")).collect()
    } == {10, -657, None}


def test_stream_once_processes_single_file_table(spark, sample_dir, tmp_path):
    main(
        [
            "stream_store_risk",
            sample_dir,
            str(tmp_path / "out"),
            str(tmp_path / "state"),
            "--once",
        ]
    )
    assert_matches_sql(
        current_store_risk(spark, str(tmp_path / "out")),
        sample_dir,
        "store_risk_summary",
    )


def test_sql_reads_json_paths_and_structured_tables(spark, awkward_dir):
    query = """
        SELECT (SELECT count(DISTINCT metadata:id::string) FROM docs_chunks),
            (SELECT count(*) FROM MAINTENANCE_ORDERS),
            (SELECT count(*) FROM search_corpus)
    """
    row_counts = [
        len(run_sql(awkward_dir, name)[1])
        for name in ("maintenance_orders", "search_corpus")
    ]
    ((_, document_count, _),) = run_sql(awkward_dir, "ingest_counts")[1]
    assert sql(spark, awkward_dir, query).first() == (document_count, *row_counts)
