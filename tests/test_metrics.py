"""Tests for the semantic model, table previews and approximate aggregates."""

from dataclasses import replace

import pytest

from storefolio.operators.metrics import MetricRequest
from storefolio.operators.quality import approx_document_counts
from storefolio.plans.monitoring import jobs as monitoring
from storefolio.plans.reports.jobs import OVERVIEW_REQUESTS, metric_query
from storefolio.plans.structured.jobs import preview_table
from storefolio.retail.model import INCIDENTS, INSPECTIONS, MODELS
from tests.helpers import to_multiset, get_final_plan, run_sql


def test_every_dimension_is_a_column_and_every_synonym_resolves():
    for model in MODELS:
        assert set(model.dimensions) == set(model.layout.columns) - {"extract_ts"}
        for name, synonyms in model.dimensions.items():
            assert {model.dimension(term.upper()) for term in (name, *synonyms)} == {
                name
            }
        for measure in model.measures:
            assert {
                model.measure(term) for term in (measure.name, *measure.synonyms)
            } == {measure}


def test_name_resolution_is_scoped_to_table():
    assert (INSPECTIONS.dimension("date"), INCIDENTS.dimension("date")) == (
        "inspection_date",
        "incident_date",
    )
    with pytest.raises(ValueError, match="no measure"):
        INCIDENTS.measure("backlog")
    with pytest.raises(ValueError, match="ambiguous"):
        replace(INCIDENTS, dimensions={"a": ("day",), "b": ("Day",)}).dimension("day")


def test_requests_can_use_different_dimensions(spark, awkward_dir):
    requests = [
        MetricRequest(
            "incident_reports",
            ["total incidents", "incident_count"],
            where={"store": "#7"},
        ),
        MetricRequest(
            "maintenance_orders", ["backlog"], ["trade"], where={"urgency": "low"}
        ),
    ]
    result_df = metric_query(spark, awkward_dir, requests).select(
        "request_number", "dimension_1", "measure_name", "measure_value"
    )
    assert sorted(result_df.collect()) == [
        (1, None, "incident_count", 5),
        (2, "Gas", "open_order_count", 1),
    ]


def test_filter_accepts_multiple_values(spark, awkward_dir):
    filters = {"level": ["Critical", "Major"], "store": ["#7", "9"]}
    request = MetricRequest(
        "inspection_findings", ["finding_count"], ["store"], filters
    )
    result_df = metric_query(spark, awkward_dir, [request])
    expected = [
        row
        for row in run_sql(awkward_dir, "critical_findings_by_store")[1]
        if row[0] in ("7", "9")
    ]
    assert expected and to_multiset(
        result_df.select("dimension_1", "measure_value").collect()
    ) == to_multiset(expected)


def test_requests_share_one_scan_and_have_independent_results(spark, awkward_dir):
    result_df = metric_query(spark, awkward_dir, OVERVIEW_REQUESTS * 3)
    baseline_rows = run_sql(awkward_dir, "metric_query")[1]
    expected = [
        (number + i * len(OVERVIEW_REQUESTS), *rest)
        for i in range(3)
        for number, *rest in baseline_rows
    ]
    assert to_multiset(result_df.collect()) == to_multiset(expected)
    assert get_final_plan(result_df).count("FileScan") == 1


def test_totals_are_zero_for_empty_input(spark, empty_dir):
    requests = [
        MetricRequest("inspection_findings", ["finding_count", "inspection_count"]),
        *OVERVIEW_REQUESTS,
    ]
    result_df = metric_query(spark, empty_dir, requests).select(
        "request_number", "measure_name", "measure_value"
    )
    assert sorted(result_df.collect()) == [
        (1, "finding_count", 0),
        (1, "inspection_count", 0),
    ]


@pytest.mark.parametrize("requests", [[], [MetricRequest("incident_reports", [])]])
def test_query_without_measures_is_rejected(spark, empty_dir, requests):
    with pytest.raises(ValueError, match="must name a measure"):
        metric_query(spark, empty_dir, requests)


def test_preview_returns_rows_from_requested_table(spark, sample_dir):
    preview_rows = preview_table(spark, sample_dir, "incident_reports", 7).collect()
    assert len(preview_rows) == 7 and to_multiset(preview_rows) <= to_multiset(
        run_sql(sample_dir, "incident_reports")[1]
    )
    with pytest.raises(ValueError, match="no table"):
        preview_table(spark, sample_dir, "orders")


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_small_document_counts_are_exact(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    assert to_multiset(
        monitoring.approx_document_counts(spark, input_dir).collect()
    ) == to_multiset(run_sql(input_dir, "exact_document_counts")[1])


def test_large_document_counts_are_within_tolerance_and_ignore_order_and_duplicates(
    spark,
):
    chunks_df = spark.range(120_000, numPartitions=2).selectExpr(
        "to_json(struct(id)) AS metadata",
        "TIMESTAMP_NTZ '2026-01-01' + make_dt_interval(id % 2) AS ingested_at",
    )
    counts, counts_with_duplicates = (
        dict(approx_document_counts(df).drop("chunk_rows").collect())
        for df in (chunks_df, chunks_df.union(chunks_df).repartition(7))
    )
    assert counts == counts_with_duplicates
    assert sorted(counts.values()) == pytest.approx([60_000, 60_000, 120_000], rel=0.05)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_delay_percentiles_are_observed_values_within_rank_tolerance(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    _, exact_delays = run_sql(input_dir, "extraction_delays")
    rows = monitoring.approx_extraction_delay(spark, input_dir).collect()
    assert {row.doc_type for row in rows} == {doc_type for doc_type, _ in exact_delays}
    for doc_type, doc_count, *estimates in rows:
        delays = [
            seconds
            for row_doc_type, seconds in exact_delays
            if row_doc_type == doc_type
        ]
        assert doc_count == len(delays)
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            assert estimate in delays
            assert (
                sum(delay < estimate for delay in delays) / doc_count
                <= quantile + 0.005
            )
            assert (
                sum(delay <= estimate for delay in delays) / doc_count
                >= quantile - 0.005
            )
