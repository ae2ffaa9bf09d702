"""Tests for the physical plan properties that determine whether jobs scale to large tables."""

import re
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from storefolio.cli import get_all_jobs
from storefolio.operators.identity import join_pending_staged_files
from storefolio.search import ranking
from storefolio.sources.tables import Tables
from tests.awkward import make_audit, incident, order
from tests.helpers import (
    NO_BROADCAST_CONFIG,
    append_rows,
    assert_matches_sql,
    chunk,
    extracted,
    get_final_plan,
    make_request,
    count_scanned_rows,
    make_staged_file,
    write_tables,
)


@pytest.fixture
def plan_of(spark, sample_dir, configure):
    configure(NO_BROADCAST_CONFIG | {"spark.sql.maxMetadataStringLength": "2000"})
    return lambda name: get_final_plan(get_all_jobs()[name](spark, sample_dir))


@pytest.mark.parametrize(
    "name",
    [
        "document_groups",
        "permission_audit",
        "critical_with_open_orders",
        "critical_followup_chain",
        "repeat_incidents",
        "store_timeline",
    ],
)
def test_prefix_range_and_next_event_joins_are_equi_joins(plan_of, name):
    assert not re.search("CartesianProduct|NestedLoop", plan_of(name))


@pytest.mark.parametrize(
    "name",
    [
        "critical_findings_by_store",
        "store_risk_summary",
        "key_violations",
        "search_corpus",
    ],
)
def test_payloads_are_read_and_parsed_once(plan_of, name):
    plan = plan_of(name)
    assert plan.count("FileScan") == plan.count("parseJson") == 1
    assert re.search(r"PushedFilters: \[[^\]]*doc_type", plan)
    assert "scores" not in plan


def test_text_classification_and_extraction_use_no_python_udfs(plan_of):
    assert not re.search("Python|Arrow", plan_of("critical_stores_from_text"))


def test_candidates_are_limited_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of("store_briefing"))


@pytest.mark.parametrize(
    "name",
    [
        "orders_by_priority",
        "incidents_by_severity",
        "incident_types",
        "planogram_compliance",
    ],
)
def test_sort_on_skewed_key_produces_balanced_partitions(
    spark, tmp_path, configure, name
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    payload_factories = {
        "MAINTENANCE": partial(order, day=None),
        "INCIDENT": partial(incident, day=None),
    }
    payload_factories["PLANOGRAM"] = lambda store: make_audit(store, "87%", "COMPLIANT")
    rows = [
        extracted("f", doc_type, factory(str(store)))
        for doc_type, factory in payload_factories.items()
        for store in range(2000)
    ]
    result_df = get_all_jobs()[name](
        spark, write_tables(tmp_path, doc_extract_raw=rows)
    )
    partition_sizes = Counter(
        row[0] for row in result_df.select(F.spark_partition_id()).collect()
    )
    assert len(partition_sizes) == 8 and max(partition_sizes.values()) < 2 * 2000 / 8


def test_small_pending_batch_prunes_staged_files_scan(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    for batch_id in range(20):
        append_rows(
            tmp_path,
            "staged_files",
            [make_staged_file(f"{batch_id:02}{i:02}_a.pdf", "text") for i in range(50)],
        )
    pending_df = spark.createDataFrame([("0707_a.pdf",)], "staged_file_path string")
    joined_df = join_pending_staged_files(
        pending_df, Tables(spark, str(tmp_path)).read("staged_files")
    )
    assert [row.text for row in joined_df.collect()] == ["text"]
    assert count_scanned_rows(joined_df, "text") == 50


@pytest.mark.parametrize(
    ("numbers", "n_files"),
    [([*range(20), *range(9980, 10_000)], 2), (range(3000, 3700), 1)],
)
def test_sparse_and_large_pending_batches_skip_files_without_matching_paths(
    spark, tmp_path, numbers, n_files
):
    staged_df = spark.range(10_000, numPartitions=10).selectExpr(
        "format_string('%05d_a.pdf', id) AS relative_path",
        "localtimestamp() AS last_modified",
        "string(id) AS text",
    )
    pending_df = spark.createDataFrame(
        [(f"{number:05}_a.pdf",) for number in numbers], "staged_file_path string"
    )
    joined_df = join_pending_staged_files(
        pending_df, Tables(spark, str(tmp_path)).replace("staged_files", staged_df)
    )
    assert sorted(int(row.text) for row in joined_df.collect()) == list(numbers)
    assert count_scanned_rows(joined_df, "text") == 1000 * n_files


def test_embeddings_are_not_shuffled_for_user_with_full_access(
    spark, tmp_path, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "8k"})
    data_dir = write_tables(
        tmp_path,
        docs_chunks=[
            chunk(n, f"f{n}", f"store-{n % 5}/{n}.pdf", "leak", [n, 1])
            for n in range(3000)
        ],
        library_folders=[(f"store-{number}", ["office"]) for number in range(5)],
        site_groups=[("office", "user", "ada")],
        site_users=[("ada", "Ada", "ada@stores.example")],
        search_requests=[
            make_request(
                1,
                "chunks",
                "leak",
                5,
                {"@contains": {"user_emails": "ada@stores.example"}},
                [1, 1],
            )
        ],
    )
    captured_dfs = []
    original_vector_scores = ranking.vector_scores
    monkeypatch.setattr(
        ranking,
        "vector_scores",
        lambda df, batch: captured_dfs.append(df) or original_vector_scores(df, batch),
    )
    assert_matches_sql(
        get_all_jobs()["secure_chunk_search"](spark, data_dir),
        data_dir,
        "secure_chunk_search",
    )
    assert "Exchange hashpartitioning" not in get_final_plan(captured_dfs[0])
