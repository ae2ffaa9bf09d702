"""End-to-end tests that chain the jobs from an empty state through to reports and search results."""

import pytest
from pyspark.errors import StreamingQueryException
from storefolio.plans.landing.jobs import run_task_cycle
from storefolio.plans.monitoring.jobs import latest_runs
from storefolio.plans.reports.jobs import critical_with_open_orders
from storefolio.plans.search.jobs import (
    hybrid_search,
    secure_chunk_search,
    update_chunk_access,
)
from storefolio.plans.structured.jobs import rebuild_derived
from storefolio.retail.search import FINDINGS_INDEX, FINDINGS_INDEX_FOLDER
from storefolio.retail.tables import LAYOUTS
from storefolio.search.index import SearchIndex
from storefolio.sources.tables import Tables
from storefolio.streaming import intake
from storefolio.streaming.sinks import await_all
from tests.awkward import AUDIT, INCIDENT, INSPECTION, WORK_ORDER
from tests.helpers import pdf, make_request, write_tables


def test_ingested_file_is_searchable_by_authorized_users_until_access_is_revoked(
    spark, tmp_path, monkeypatch
):
    # The users are synthetic.
    base_tables = {
        "library_folders": [("store-7", ["team"]), ("store-8", [])],
        "site_users": [("ada", "Ada", "ada@stores.example")],
        "search_requests": [
            make_request(1, "findings", "compressor"),
            make_request(
                2,
                "chunks",
                "compressor",
                where={"@contains": {"user_emails": "ada@stores.example"}},
            ),
            make_request(
                3,
                "chunks",
                "compressor",
                where={"@contains": {"user_emails": "cy@stores.example"}},
            ),
        ],
    }
    granted_dir = write_tables(
        tmp_path / "granted", **base_tables, site_groups=[("team", "user", "ada")]
    )
    library_dir = tmp_path / "library"
    output = Tables(spark, str(tmp_path / "out"))

    def ingest_files(files):
        for name, content in files.items():
            (library_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (library_dir / name).write_bytes(content)
        await_all(
            intake.folder_to_search(
                spark,
                str(library_dir),
                output.folder,
                str(tmp_path / "state"),
                None,
                granted_dir,
            )
        )

    def get_hits(job, column):
        return sorted(
            (row.request_id, row[column])
            for row in job(spark, granted_dir, output.folder).collect()
        )

    ingest_files(
        {
            "store-8/shelf.pdf": pdf(AUDIT),
            "store-7/torn.pdf": b"not a PDF, made up for the test",
        }
    )
    assert (
        get_hits(hybrid_search, "file_name")
        == get_hits(secure_chunk_search, "full_name")
        == []
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="division"
    ):
        patch.setattr(intake, "classification_rows", lambda _: 1 / 0)
        ingest_files(
            {
                "store-7/Repairs/ours.pdf": pdf(WORK_ORDER),
                "store-8/theirs.pdf": pdf(WORK_ORDER),
            }
        )
    ingest_files({})
    assert get_hits(hybrid_search, "file_name") == [(1, "ours.pdf"), (1, "theirs.pdf")]
    assert get_hits(secure_chunk_search, "full_name") == [
        (2, "store-7/Repairs/ours.pdf")
    ]
    assert sorted(
        len(row.user_emails) for row in output.read("document_readers").collect()
    ) == [0, 0, 1, 1]
    assert [
        output.read(name).count() for name in ("decode_failures", "maintenance_orders")
    ] == [1, 2]

    update_chunk_access(
        spark,
        write_tables(tmp_path / "revoked", **base_tables),
        output.folder,
        chunks_dir=output.folder,
    )
    assert get_hits(secure_chunk_search, "full_name") == []
