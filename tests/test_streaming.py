"""Streaming jobs produce the same rows as their batch equivalents, regardless of batch boundaries or restarts."""

import os
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession

from storefolio.operators import groups
from storefolio.plans.reports.jobs import store_measures
from storefolio.plans.search.jobs import (
    build_findings_index,
    hybrid_search,
    secure_chunk_search,
    update_chunk_access,
)
from storefolio.plans.structured.jobs import maintenance_orders
from storefolio.retail.search import FINDINGS_INDEX, FINDINGS_INDEX_FOLDER
from storefolio.search.index import SearchIndex
from storefolio.sources.keyed import KeyedTable
from storefolio.sources.tables import Tables
from storefolio.streaming import access, intake, landing, refresh
from storefolio.streaming.sinks import await_all
from tests import awkward
from tests.helpers import (
    append_rows,
    assert_matches_sql,
    to_multiset,
    make_change,
    chunk,
    pdf,
    run_sql,
    write_tables,
)


@dataclass
class StreamHarness:
    """Feeds input rows to a streaming job, restarting it from its checkpoint on each run."""

    spark: SparkSession
    input_dir: str
    root: Path

    @property
    def output(self):
        return Tables(self.spark, str(self.root / "out"))

    def deliver(self, job, table, rows, stop_after_writing=None):
        """Append rows to the source table and run the job until it has processed them.

        If ``stop_after_writing`` is set, inject a failure after a batch writes to that table, then restart the job.
        """
        append_rows(self.root / "arrivals", table, rows)
        if stop_after_writing:
            original_append = Tables.append
            original_upsert = KeyedTable.upsert

            def upsert_then_fail(bucketed_table, *args):
                original_upsert(bucketed_table, *args)
                if bucketed_table.name == stop_after_writing:
                    raise OSError("stopped on purpose")

            def append_then_fail(tables, name, *args, **kwargs):
                appended = original_append(tables, name, *args, **kwargs)
                if name == stop_after_writing and kwargs.get("once_for") != "copy":
                    raise OSError("stopped on purpose")
                return appended

            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException, match="on purpose"
            ):
                patch.setattr(Tables, "append", append_then_fail)
                patch.setattr(KeyedTable, "upsert", upsert_then_fail)
                self.catch_up(job, table)
        self.catch_up(job, table)

    def catch_up(self, job, table):
        stream_df = Tables(self.spark, str(self.root / "arrivals")).stream(table)
        await_all(
            job(
                self.spark,
                self.input_dir,
                self.output.folder,
                str(self.root / "state"),
                None,
                stream_df,
            )
        )


@pytest.fixture
def feed(spark, awkward_dir, tmp_path):
    return StreamHarness(spark, awkward_dir, tmp_path)


@pytest.mark.parametrize("is_small", [True, False])
def test_each_document_is_classified_once_regardless_of_table_size(
    spark, awkward_dir, feed, monkeypatch, is_small
):
    monkeypatch.setattr(Tables, "is_small", lambda *_: is_small)
    feed.deliver(landing.incremental_classify, "docs_chunks", awkward.CHUNKS[::2])
    feed.deliver(
        landing.incremental_classify,
        "docs_chunks",
        awkward.CHUNKS,
        stop_after_writing="doc_classify_raw",
    )
    assert_matches_sql(
        landing.added_classifications(spark, awkward_dir, feed.output.folder),
        awkward_dir,
        "added_classifications",
    )


def test_each_document_is_extracted_once_and_each_run_is_logged(
    spark, awkward_dir, feed
):
    rows = awkward.TABLES["doc_classify_raw"]
    feed.deliver(landing.incremental_extract, "doc_classify_raw", rows[1:14])
    feed.deliver(
        landing.incremental_extract,
        "doc_classify_raw",
        rows,
        stop_after_writing="doc_extract_raw",
    )
    assert_matches_sql(
        landing.added_extractions(spark, awkward_dir, feed.output.folder),
        awkward_dir,
        "added_extractions",
    )
    assert [row.state for row in sorted(feed.output.read("task_history").collect())][
        ::4
    ] == ["SUCCEEDED", "FAILED", "SUCCEEDED"]


def test_refresh_recovers_from_interruption_between_table_writes(
    spark, awkward_dir, feed, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(refresh, "LAYOUTS", refresh.LAYOUTS[:2])
        feed.deliver(
            refresh.refresh_tables, "doc_extract_raw", awkward.EXTRACTIONS[::2]
        )
    feed.deliver(refresh.refresh_tables, "doc_extract_raw", awkward.EXTRACTIONS[1::2])
    for layout in refresh.LAYOUTS:
        assert_matches_sql(feed.output.read(layout.name), awkward_dir, layout.name)
    assert_matches_sql(
        refresh.rows_per_document(spark, feed.output.folder),
        awkward_dir,
        "rows_per_document",
    )
    assert_matches_sql(
        store_measures(spark, feed.output.folder), awkward_dir, "store_measures"
    )


def test_incremental_index_refresh_matches_full_rebuild(spark, awkward_dir, feed):
    feed.deliver(
        refresh.refresh_search_index, "doc_extract_raw", awkward.EXTRACTIONS[1::2]
    )
    feed.deliver(
        refresh.refresh_search_index,
        "doc_extract_raw",
        awkward.EXTRACTIONS[::2],
        stop_after_writing="postings",
    )
    index = SearchIndex.load(FINDINGS_INDEX, feed.output.below(FINDINGS_INDEX_FOLDER))
    assert_matches_sql(index.vocabulary(), awkward_dir, "build_findings_index")
    assert_matches_sql(
        hybrid_search(spark, awkward_dir, feed.output.folder),
        awkward_dir,
        "hybrid_search",
    )


def test_chunk_index_refresh_deduplicates_chunks(spark, awkward_dir, feed):
    feed.deliver(refresh.refresh_chunk_index, "docs_chunks", awkward.CHUNKS[::2])
    feed.deliver(
        refresh.refresh_chunk_index,
        "docs_chunks",
        awkward.CHUNKS,
        stop_after_writing="entries",
    )
    update_chunk_access(spark, awkward_dir, feed.output.folder)
    assert_matches_sql(
        secure_chunk_search(spark, awkward_dir, feed.output.folder),
        awkward_dir,
        "secure_chunk_search",
    )


def test_store_risk_counts_redelivered_file_once(spark, awkward_dir, feed):
    minor_extraction = awkward.extracted(
        "i1", "INSPECTION", awkward.make_inspection("7", None, "Minor")
    )
    feed.deliver(
        refresh.stream_store_risk,
        "doc_extract_raw",
        [minor_extraction, *awkward.EXTRACTIONS[3::2]],
    )
    feed.deliver(
        refresh.stream_store_risk,
        "doc_extract_raw",
        awkward.EXTRACTIONS,
        stop_after_writing="store_risk",
    )
    files_before_replay = set(feed.output.read("store_risk").inputFiles())
    feed.deliver(refresh.stream_store_risk, "doc_extract_raw", awkward.EXTRACTIONS)
    assert_matches_sql(
        refresh.current_store_risk(spark, feed.output.folder),
        awkward_dir,
        "store_risk_summary",
    )
    parquet_df = spark.read.parquet(feed.output.path("store_risk")).drop("key_bucket")
    assert_matches_sql(parquet_df, awkward_dir, "store_risk_summary")
    assert set(feed.output.read("store_risk").inputFiles()) == files_before_replay


@pytest.mark.parametrize("first_kind", ["user", "group"])
def test_readers_do_not_depend_on_membership_order(
    spark, awkward_dir, feed, first_kind
):
    rows = awkward.TABLES["site_groups"]
    feed.deliver(
        access.refresh_permissions,
        "site_groups",
        [row for row in rows if row[1] == first_kind],
    )
    remaining_rows = [row for row in rows if row[1] != first_kind]
    feed.deliver(
        access.refresh_permissions,
        "site_groups",
        remaining_rows,
        stop_after_writing="seen_memberships",
    )
    assert_matches_sql(
        access.current_readers(spark, feed.output.folder),
        awkward_dir,
        "document_permissions",
    )


def test_new_files_are_ingested_into_each_table_exactly_once(spark, feed):
    first_batch = [
        make_change(1, "visit", "store-7/visit.pdf", None, deleted=True),
        make_change(2, "visit", "store-7/visit.pdf", pdf(awkward.INSPECTION)),
        make_change(3, "visit", "store-7/edited.pdf", pdf(awkward.AUDIT), minute=0),
        make_change(4, "plain1", "store-7/classified already.pdf", pdf(awkward.AUDIT)),
        make_change(5, "fall", "store-8/fall.docx", b"not synced"),
    ]
    second_batch = [
        make_change(6, "visit", "store-7/edited again.pdf", pdf(awkward.AUDIT)),
        make_change(
            7, "fall", "store-8/fall.PDF", pdf(awkward.INCIDENT, compress=True)
        ),
        *[make_change(8, "repair", "repair.pdf", pdf(awkward.WORK_ORDER))] * 2,
        make_change(
            9, "shelf", "store-8/shelf.pdf", pdf(awkward.AUDIT.partition("FINDINGS")[0])
        ),
        # Synthetic corrupt workbook.
        make_change(10, "torn", "store-8/torn.xlsx", b"PK"),
    ]
    feed.deliver(
        intake.live_add,
        "library_changes",
        first_batch,
        stop_after_writing="doc_classify_raw",
    )
    feed.deliver(
        intake.live_add,
        "library_changes",
        second_batch,
        stop_after_writing="file_hashes",
    )

    assert to_multiset(
        intake.added_documents(spark, feed.output.folder).collect()
    ) == to_multiset(
        [
            ("visit", "visit.pdf", "INSPECTION", "7", 2),
            ("fall", "fall.PDF", "INCIDENT", "8", 1),
            ("repair", "repair.pdf", "MAINTENANCE", "7", 1),
            ("shelf", "shelf.pdf", "PLANOGRAM", "8", 0),
            ("torn", "torn.xlsx", "UNKNOWN", None, 0),
        ]
    )
    expected_counts = {
        "file_hashes": 5,
        "staged_files": 5,
        "doc_extract_raw": 4,
        "decode_failures": 1,
    }
    assert {
        name: feed.output.read(name).count() for name in expected_counts
    } == expected_counts
    first_id = max(row[0] for row in awkward.CHUNKS) + 1
    assert sorted(
        row.chunk_id for row in feed.output.read("docs_chunks").collect()
    ) == [first_id + n for n in range(4)]


def test_files_added_between_runs_are_ingested_regardless_of_mtime(spark, tmp_path):
    def add_file_and_run_stream(name, mtime):
        path = tmp_path / "library" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(name)
        os.utime(path, (mtime, mtime))
        await_all(
            intake.stream_documents(
                spark,
                *(str(tmp_path / part) for part in ("library", "out", "state")),
                None,
            )
        )

    add_file_and_run_stream("a b.pdf", 1_800_000_000)
    add_file_and_run_stream("new/folder/old.XLSX", 1)
    add_file_and_run_stream("photo.jpg", 1_800_000_000)
    ingested_df = (
        Tables(spark, str(tmp_path / "out"))
        .read(intake.LIBRARY_FILES)
        .select("folder", "content")
    )
    assert sorted(ingested_df.collect()) == [
        ("", b"a b.pdf"),
        ("new/folder", b"new/folder/old.XLSX"),
    ]


def test_streams_reuse_batch_output_only_if_built_from_same_input(
    spark, sample_dir, awkward_dir, tmp_path
):
    source_dir = write_tables(tmp_path / "in", doc_extract_raw=awkward.EXTRACTIONS[::2])
    for batch_input_dir, expect_reuse in ((source_dir, True), (sample_dir, False)):
        output = Tables(spark, str(tmp_path / "out"))
        build_findings_index(spark, batch_input_dir, output.folder)
        batch_files = set(
            maintenance_orders(spark, batch_input_dir, output.folder).inputFiles()
        )
        if expect_reuse:
            append_rows(source_dir, "doc_extract_raw", awkward.EXTRACTIONS[1::2])
        for job in (refresh.refresh_search_index, refresh.refresh_tables):
            await_all(
                job(
                    spark, source_dir, output.folder, str(tmp_path / job.__name__), None
                )
            )

        index = SearchIndex.load(FINDINGS_INDEX, output.below(FINDINGS_INDEX_FOLDER))
        assert_matches_sql(index.vocabulary(), awkward_dir, "build_findings_index")
        assert_matches_sql(
            output.read("maintenance_orders"), awkward_dir, "maintenance_orders"
        )
        assert (
            batch_files < set(output.read("maintenance_orders").inputFiles())
        ) == expect_reuse
        assert index.entries.where("segment < 0").isEmpty() != expect_reuse


def test_new_membership_computes_transitive_closure_over_new_edges_only(
    spark, awkward_dir, feed, monkeypatch
):
    rows = awkward.TABLES["site_groups"]
    user = ("ring10", "user", "ada")
    subgroup = ("ring4", "group", "vanished")
    feed.deliver(
        access.refresh_permissions,
        "site_groups",
        [row for row in rows[::2] if row not in (user, subgroup)],
    )
    feed.deliver(
        access.refresh_permissions,
        "site_groups",
        [row for row in rows[1::2] if row not in (user, subgroup)],
    )
    edge_counts = []
    original_closure = groups._closure
    monkeypatch.setattr(
        groups,
        "_closure",
        lambda edges: edge_counts.append(edges.count()) or original_closure(edges),
    )
    feed.deliver(
        access.refresh_permissions,
        "site_groups",
        [user],
        stop_after_writing="current_readers",
    )
    feed.deliver(access.refresh_permissions, "site_groups", [subgroup])

    assert edge_counts == [1]
    assert_matches_sql(
        access.current_readers(spark, feed.output.folder),
        awkward_dir,
        "document_permissions",
    )
    expected_df = groups.resolve_nested_groups(
        Tables(spark, awkward_dir).read("site_groups")
    ).drop("depth")
    assert to_multiset(feed.output.read(access.GROUP_NESTING).collect()) == to_multiset(
        expected_df.collect()
    )


def test_readers_reflect_revocations_moves_and_deletions(
    spark, awkward_dir, feed, tmp_path
):
    def start_access_stream(*args):
        source_tables = Tables(spark, str(tmp_path / "arrivals"))
        return access.follow_access_changes(
            *args, source_tables.stream(access.REVOCATIONS)
        )

    revoked_memberships = [("ring1", "group", "ring2"), ("team", "user", "ada")]
    revocations = [
        ("A1", "Guest@Trades.example", None, None, None, None),
        (None, None, "store-7/Inspections", "vanished", None, None),
        *((None, None, None, *membership) for membership in revoked_memberships),
    ]
    changes = [
        make_change(1, "B", "store-7/Inspections/Sealed/d.pdf", b"x"),
        make_change(2, "B", "store-7/d.pdf", b"x"),
        make_change(3, "plain1", "store-7/a.pdf", None, deleted=True),
        make_change(4, "gone", "store-7/Inspections/new.pdf", b"x"),
        make_change(5, "brief", "store-7/brief.pdf", b"x"),
    ]
    append_rows(tmp_path / "arrivals", access.REVOCATIONS, revocations[::2])
    feed.deliver(start_access_stream, "library_changes", changes[1:])
    append_rows(tmp_path / "arrivals", access.REVOCATIONS, revocations)
    late_changes = [changes[0], make_change(6, "brief", "store-7/brief.docx", b"x")]
    feed.deliver(
        start_access_stream,
        "library_changes",
        late_changes,
        stop_after_writing="current_documents",
    )

    chunks = [row for row in awkward.CHUNKS if '"id": "plain1"' not in row[2]]
    final_tables = {
        "docs_chunks": [
            *chunks,
            chunk(900, "B", "store-7/d.pdf"),
            chunk(901, "gone", "store-7/Inspections/new.pdf"),
        ],
        "docs_perms": [row for row in awkward.TABLES["docs_perms"] if row[0] != "A1"],
        "site_groups": [
            row
            for row in awkward.TABLES["site_groups"]
            if row not in revoked_memberships
        ],
    }
    before, after = (
        {
            row[0]: set(filter(None, row[1].split(",")))
            for row in run_sql(folder, "document_permissions")[1]
        }
        for folder in (
            awkward_dir,
            write_tables(tmp_path / "final", **awkward.TABLES | final_tables),
        )
    )
    expected = []
    for file_id in before | after:
        old = before.get(file_id, set())
        new = after.get(file_id, set())
        expected.append(
            (
                file_id,
                file_id in after,
                ",".join(sorted(new)),
                len(new),
                len(old - new),
                len(new - old),
            )
        )
    assert to_multiset(
        access.access_changes(spark, feed.output.folder).collect()
    ) == to_multiset(expected)
    assert spark.read.parquet(feed.output.path(access.CURRENT_READERS)).count() == len(
        after
    )

    append_rows(
        tmp_path / "arrivals",
        access.REVOCATIONS,
        [(None, None, "store-7/Inspections", "ring0", None, None)],
    )
    feed.catch_up(start_access_stream, "library_changes")
    assert (
        access.current_readers(spark, feed.output.folder)
        .where("file_id = 'A%'")
        .first()
        .reader_count
        == 0
    )


def test_stream_does_not_overwrite_table_from_another_writer(
    spark, awkward_dir, tmp_path
):
    append_rows(tmp_path / "out", "store_risk", [("7", 1, 1)])
    with pytest.raises(ValueError, match="another writer"):
        refresh.stream_store_risk(
            spark, awkward_dir, str(tmp_path / "out"), str(tmp_path / "state"), None
        )
    assert refresh.current_store_risk(spark, str(tmp_path / "out")).collect() == [
        ("7", 1, 1)
    ]
