"""Tests for sync output and change propagation to downstream tables."""

import hashlib
import json

import pytest
from storefolio.plans.search.jobs import build_findings_index
from storefolio.plans.structured.jobs import propagate_library_changes
from storefolio.retail.search import FINDINGS_INDEX, FINDINGS_INDEX_FOLDER
from storefolio.retail.tables import LAYOUTS
from storefolio.search.index import SearchIndex
from storefolio.sources.tables import Tables
from tests.awkward import INSPECTION, WORK_ORDER
from tests.helpers import (
    NO_BROADCAST_CONFIG,
    to_multiset,
    make_change,
    chunk,
    make_classification,
    extracted,
    pdf,
    count_table_scans,
    write_tables,
)

SYNCED_TABLES = ("file_hashes", "staged_files", "docs_chunks")

CHANGES = [
    make_change(1, "L_1", "store-1/renamed.pdf", pdf("x" * 1001)),
    make_change(2, "gone", "store-1/last name.pdf", None, deleted=True),
    # Synthetic sign-in page in place of a PDF.
    make_change(3, "bad", "store-2/bad.pdf", b"<html>"),
]


def collect_tables(spark, folder, table_names=SYNCED_TABLES):
    return {
        name: to_multiset(Tables(spark, str(folder)).read(name).collect())
        for name in table_names
    }


@pytest.fixture
def odd_ids_dir(tmp_path):
    """Input tables with hyphenated or null IDs for changed files, plus duplicate and incomplete existing rows."""
    content = pdf(WORK_ORDER)
    digest = hashlib.sha256(content).hexdigest()
    file_ids = ("same-1", "edited-1", "edited", None)
    return write_tables(
        tmp_path / "in",
        library_changes=[
            make_change(n, file_id, "store-7/a.pdf", content)
            for n, file_id in enumerate(file_ids)
        ]
        * 2,
        file_hashes=[
            *[("same-1-a.pdf", digest), ("idle-a.pdf", None)] * 2,
            ("edited-1-a.pdf", "earlier"),
            ("edited-a.pdf", None),
            (None, digest),
        ],
        doc_classify_raw=[
            make_classification(file_id, "INCIDENT")
            for file_id in (*file_ids, "idle", "idle", "")
        ],
    )


def test_change_propagation_reuses_scans_across_steps(
    spark, odd_ids_dir, tmp_path, configure
):
    configure(NO_BROADCAST_CONFIG)
    scan_counts = count_table_scans(
        spark,
        lambda: propagate_library_changes(
            spark, odd_ids_dir, str(tmp_path / "out")
        ).collect(),
    )
    assert scan_counts["in/file_hashes"] == 2
    assert scan_counts["out/doc_classify_raw"] == 0
    # One scan per table, one for the index, and one to build their shared file list.
    assert scan_counts["out/doc_extract_raw"] == len(LAYOUTS) + 2
