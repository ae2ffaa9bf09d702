"""Search tests covering persisted indexes, large batches and comparison with brute force."""

import json

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from storefolio.plans.access.jobs import document_permissions
from storefolio.plans.search import jobs
from storefolio.search import ranking, vectors
from storefolio.search.embedders import model_embedder
from storefolio.search.index import IndexSpec, SearchIndex
from storefolio.search.keywords import keyword_scores
from storefolio.search.nearest import CellIndex, exact_neighbours
from storefolio.search.requests import RequestBatch
from storefolio.sources.tables import Tables
from tests import awkward
from tests.helpers import (
    NO_BROADCAST_CONFIG,
    assert_matches_sql,
    to_multiset,
    make_request,
    run_sql,
    write_tables,
)

REQUEST_SCHEMA = "request_id bigint, query_text string, max_hits int, filter_attribute string, filter_value string"


@pytest.fixture(scope="module")
def index_dir(spark, awkward_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("indexes"))
    for build_index in (
        jobs.build_findings_index,
        jobs.build_chunk_index,
        jobs.build_vector_index,
    ):
        build_index(spark, awkward_dir, output_dir)
    return output_dir


@pytest.fixture(scope="module")
def requests_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("requests"), search_requests=awkward.REQUESTS
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.hybrid_search, "hybrid_search"),
        (jobs.secure_chunk_search, "secure_chunk_search"),
        (jobs.approx_chunk_search, "chunk_vector_search"),
    ],
)
def test_non_broadcast_batch_is_served_from_index_only(
    spark, configure, awkward_dir, requests_dir, index_dir, job, statement
):
    configure(NO_BROADCAST_CONFIG)
    assert_matches_sql(job(spark, requests_dir, index_dir), awkward_dir, statement)


def test_responses_contain_requested_columns_of_hits_in_rank_order(
    spark, awkward_dir, requests_dir, index_dir
):
    columns, rows = run_sql(awkward_dir, "hybrid_search")
    hits = [dict(zip(columns, row)) for row in sorted(rows)]
    request_bodies = {request_id: body for request_id, _, body, _ in awkward.REQUESTS}
    responses = jobs.search_responses(spark, requests_dir, index_dir).collect()

    assert sorted(row.request_id for row in responses) == [1, 2, 3, 4, 5, 6]
    for request_id, hit_count, response in responses:
        requested_columns = json.loads(request_bodies[request_id])["columns"]
        expected = [
            {name: hit[name] for name in requested_columns}
            for hit in hits
            if hit["request_id"] == request_id
        ]
        assert (hit_count, json.loads(response)) == (
            len(expected),
            {"results": expected},
        )


def test_rejected_requests_record_rejection_reason(spark, awkward_dir, tmp_path):
    jobs.validate_search_requests(spark, awkward_dir, str(tmp_path))
    reasons = dict(
        Tables(spark, str(tmp_path))
        .read("rejected_requests")
        .drop("service_name")
        .collect()
    )
    assert 1 not in reasons
    assert [
        reasons[request_id].split()[0] for request_id in (20, 30, 31, 32, 34, 39)
    ] == ["limit", "query", "unknown", "columns", "filter", "body"]


def test_rebuild_removes_revoked_permissions(spark, awkward_dir, tmp_path):
    revoked_dir = write_tables(
        tmp_path / "revoked", **awkward.TABLES | {"site_groups": [], "docs_perms": []}
    )
    output = Tables(spark, str(tmp_path / "out"))
    for data_dir in (awkward_dir, revoked_dir):
        jobs.build_chunk_index(spark, data_dir, output.folder)
        document_permissions(spark, data_dir, output.folder)
    assert jobs.secure_chunk_search(spark, awkward_dir, output.folder).isEmpty()
    assert output.read("perms_groups").isEmpty()
    assert output.read("doc_group_perms").where("size(user_emails) > 0").isEmpty()


def test_index_supports_custom_table_and_embedder(spark, tmp_path):
    def count_vowels(text):
        return [text.count("a"), text.count("o")]

    spec = IndexSpec(
        "note",
        columns=("note",),
        attributes=("team",),
        embedder=model_embedder(lambda: count_vowels),
    )
    notes = [("banana", "x"), ("cocoa", "x"), ("cocoa", "y"), ("gym", "x"), (None, "x")]
    index = SearchIndex.build(
        spark.createDataFrame(notes, "note string, team string"),
        spec,
        Tables(spark, str(tmp_path)),
    )
    hits_df = ranking.vector_search(
        index, spark.createDataFrame([(1, "jam", 9, "team", "x")], REQUEST_SCHEMA)
    )
    assert to_multiset(hits_df.collect()) == to_multiset(
        [(1, 1, 1.0, "banana"), (1, 2, 5**-0.5, "cocoa")]
    )


def test_term_frequencies_are_exact_for_any_run_length(spark, tmp_path):
    run_lengths = {
        f"w{length}": length
        for length in (1, 2, 7, 8, 9, 127, 128, 129, 4095, 4096, 4097, 20_000)
    }
    text = " ".join(term for term, length in run_lengths.items() for _ in range(length))
    notes_df = spark.createDataFrame([(text,)], "note string")
    index = SearchIndex.build(
        notes_df, IndexSpec("note", ("note",)), Tables(spark, str(tmp_path))
    )
    assert dict(index.vocabulary().drop("entry_count").collect()) == run_lengths
    assert index.totals().first() == (1, sum(run_lengths.values()))


def test_duplicates_are_indexed_once_but_returned_as_separate_hits(spark, tmp_path):
    notes_df = spark.range(30_000).selectExpr(
        "if(id = 0, 'leak leak', 'a leak') AS note"
    )
    index = SearchIndex.build(
        notes_df, IndexSpec("note", ("note",)), Tables(spark, str(tmp_path))
    )
    hits_df = ranking.keyword_search(
        index, spark.createDataFrame([(1, "leak", 1000, None, None)], REQUEST_SCHEMA)
    )
    assert index.entries.count() == 2
    assert [row.note for row in sorted(hits_df.collect())] == ["leak leak"] + [
        "a leak"
    ] * 999


@pytest.mark.parametrize(
    "settings",
    [{"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}, NO_BROADCAST_CONFIG],
)
def test_nearest_neighbours_match_brute_force_with_ties_and_duplicates(
    spark, configure, monkeypatch, settings
):
    configure(settings)
    monkeypatch.setattr(vectors, "REQUEST_BLOCK_ROWS", 4)
    monkeypatch.setattr(vectors, "ENTRY_BLOCK_ROWS", 100)
    points = np.random.default_rng(3).choice([-1.0, 1.0, 2.0], (310, 3))
    entry_vectors = points[:300]
    query_vectors = points[300:]

    expected = []
    for request_id, vector in enumerate(query_vectors):
        cosines = (
            entry_vectors
            @ vector
            / np.linalg.norm(entry_vectors, axis=1)
            / np.linalg.norm(vector)
        )
        top_ids = np.argsort(-cosines.round(6), kind="stable")[: 5 * request_id + 1]
        expected += [
            (request_id, rank, cosines[entry_id], entry_id)
            for rank, entry_id in enumerate(top_ids, start=1)
        ]

    entries_df = spark.createDataFrame(
        list(enumerate(entry_vectors.tolist())) * 2,
        "entry_id bigint, embedding array<float>",
    )
    requests_df = spark.createDataFrame(
        [(i, 5 * i + 1, vector) for i, vector in enumerate(query_vectors.tolist())],
        "request_id bigint, max_hits int, embedding array<float>",
    )
    assert to_multiset(
        exact_neighbours(entries_df, requests_df).collect()
    ) == to_multiset(expected)


def test_approximate_search_is_deterministic_with_full_hit_count_and_high_recall(
    spark, sample_dir, configure
):
    hits = jobs.approx_chunk_search(spark, sample_dir).collect()
    _, exact_hits = run_sql(sample_dir, "chunk_vector_search")
    assert to_multiset(hit[:2] for hit in hits) == to_multiset(
        hit[:2] for hit in exact_hits
    )

    cosines = {
        (request_id, chunk_id): score
        for request_id, chunk_id, score in run_sql(sample_dir, "chunk_cosines")[1]
    }
    assert all(
        hit.score == pytest.approx(cosines[hit.request_id, hit.chunk_id], abs=1e-6)
        for hit in hits
    )
    cutoff_scores = {
        request_id: score for request_id, _, score, _ in sorted(exact_hits)
    }
    assert (
        np.mean([hit.score >= cutoff_scores[hit.request_id] - 1e-6 for hit in hits])
        >= 0.9
    )

    configure(
        {
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "500",
        }
    )
    assert to_multiset(
        jobs.approx_chunk_search(spark, sample_dir).collect()
    ) == to_multiset(hits)


def test_recall_is_high_for_unclustered_vectors(spark, tmp_path):
    points = np.random.default_rng(6).standard_normal((30_040, 24), np.float32)
    entries_df = spark.createDataFrame(
        pa.table({"entry_id": range(30_000), "embedding": list(points[40:])})
    )
    request_rows = [
        (request_id, 10, vector)
        for request_id, vector in enumerate(points[:40].tolist())
    ]
    requests_df = spark.createDataFrame(
        request_rows, "request_id bigint, max_hits int, embedding array<float>"
    )
    approx_df = CellIndex.build(entries_df, Tables(spark, str(tmp_path))).neighbours(
        requests_df
    )
    exact_df = exact_neighbours(entries_df, requests_df)
    assert approx_df.join(exact_df, ["request_id", "entry_id"]).count() >= 0.9 * 400


def test_cell_count_scales_with_vector_count_per_embedding_size(spark, tmp_path):
    entries_df = spark.range(40_000).selectExpr(
        "id AS entry_id",
        "CAST(if(id = 7, array(1, 2, 3), array(sin(id), cos(id))) AS array<float>) AS embedding",
    )
    requests_df = spark.createDataFrame(
        [(1, 3, [1.0, 2.0, 3.0])],
        "request_id bigint, max_hits int, embedding array<float>",
    )
    index = CellIndex.build(entries_df, Tables(spark, str(tmp_path)))
    cell_counts = dict(index.cells.groupBy(F.size("centre")).count().collect())
    assert cell_counts[3] == 1 and 150 < cell_counts[2] <= 200
    assert to_multiset(index.neighbours(requests_df).collect()) == to_multiset(
        [(1, 1, 1.0, 7)]
    )


def test_vector_index_stores_each_valid_chunk_once_in_balanced_cells(spark, sample_dir):
    sizes = [
        row["size"] for row in jobs.build_vector_index(spark, sample_dir).collect()
    ]
    chunks = Tables(spark, sample_dir).read("docs_chunks").collect()
    valid_ids = {
        row.chunk_id
        for row in chunks
        if row.chunk is not None and any(row.embedding or ())
    }
    assert (
        sum(sizes) == len(valid_ids)
        and len(sizes) > 0.8 * len(valid_ids) ** 0.5
        and max(sizes) < 5 * np.mean(sizes)
    )


def test_probing_all_cells_matches_exact_search(spark, sample_dir):
    assert_matches_sql(
        jobs.approx_chunk_search(spark, sample_dir, probes=10_000),
        sample_dir,
        "chunk_vector_search",
    )


def test_briefing_from_index_matches_briefing_from_chunks(
    spark, awkward_dir, index_dir
):
    assert_matches_sql(
        jobs.store_briefing(spark, awkward_dir, index_dir=index_dir),
        awkward_dir,
        "store_briefing",
    )


def test_hybrid_search_finds_semantic_matches_with_custom_embedder(spark, tmp_path):
    embedder = model_embedder(
        lambda: lambda text: [float("Fell" in text or "tumble" in text)]
    )
    request_rows = [make_request(1, "findings", "tumble", 3)]
    data_dir = write_tables(
        tmp_path, doc_extract_raw=awkward.EXTRACTIONS, search_requests=request_rows
    )
    assert [
        row.doc_type
        for row in jobs.hybrid_search(spark, data_dir, embedder=embedder).collect()
    ] == ["INCIDENT"] * 3


def test_request_specific_index_cannot_be_loaded(spark, tmp_path):
    spec = IndexSpec("note", ("note",))
    tables = Tables(spark, str(tmp_path))
    SearchIndex.build(
        spark.sql("SELECT 'a b' AS note"),
        spec,
        tables,
        only_for=spark.sql("SELECT 'a' AS query_text"),
    )
    with pytest.raises(ValueError, match="only for certain requests"):
        SearchIndex.load(spec, tables)


def test_small_batch_terms_are_broadcast_only_below_threshold(
    spark, tmp_path, configure
):
    notes_df = spark.sql("SELECT 'w1' AS note")
    index = SearchIndex.build(
        notes_df, IndexSpec("note", ("note",)), Tables(spark, str(tmp_path))
    )
    schema = "request_id bigint, query_text string, depth int, scopes array<string>"
    configure({"spark.sql.autoBroadcastJoinThreshold": "4k"})
    for term_count, expect_broadcast in ((2, True), (100, False)):
        terms = [f"w{i}" for i in range(term_count)]
        request_rows = [(1, " ".join(terms), 5, terms)]
        batch = RequestBatch.of(spark.createDataFrame(request_rows, schema))
        scores_df = keyword_scores(index, batch, ranking.attribute_scopes(index.spec))
        assert (
            batch.is_small
            and ("broadcast" in scores_df._jdf.queryExecution().analyzed().toString())
            == expect_broadcast
        )
