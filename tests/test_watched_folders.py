"""Tests for listing and reading directory trees on executors. All test files are synthetic."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from storefolio.sources.files import read_files, scan_files, walk_files
from storefolio.sources.tables import Tables
from storefolio.streaming import intake
from storefolio.streaming.folders import WatchedFolder
from storefolio.streaming.sinks import await_all, start_foreach_batch
from tests.helpers import to_multiset, pdf


def add_files(root, *names, content=b"bytes"):
    for name in names:
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return str(root)


def catches_up_without_driver_listing(queries):
    await_all(queries)
    return "FileStreamSource" not in queries[0].lastProgress.sources[0].description


def test_walk_files_matches_scan_files(spark, tmp_path):
    visible_files = [
        "a b.pdf",
        "x/y/z/ü#?.XLSX",
        "%5Fa%3A.pdf",
        "k=v/100%.pdf",
        "_k=v/a.pdf",
        "dir.pdf/[1].pdf",
    ]
    root = add_files(
        tmp_path / "a b",
        *visible_files,
        ".a.pdf",
        "_b/c.pdf",
        "d._COPYING_/e.pdf",
        "f.jpg",
        "pdf"
    )
    add_files(tmp_path / "a b", "empty.pdf", content=b"")
    walked_rows = read_files(walk_files(spark, root), root).collect()
    assert len(walked_rows) == len(visible_files)
    assert to_multiset(walked_rows) == to_multiset(scan_files(spark, root).collect())


def test_retried_batch_replays_same_files_before_processing_new_files(spark, tmp_path):
    source = WatchedFolder(
        spark, add_files(tmp_path / "in", "a.pdf"), str(tmp_path / "state")
    )
    batches = []

    def process_batch(batch_df, batch_id):
        batches.append((batch_id, [row.full_name for row in batch_df.collect()]))
        if len(batches) == 1:
            raise RuntimeError("stopped")

    with pytest.raises(StreamingQueryException):
        await_all([source.start(process_batch, None)])
    add_files(tmp_path / "in", "b.pdf")
    for _ in range(2):
        await_all([source.start(process_batch, None)])
        assert batches == [(0, ["a.pdf"]), (0, ["a.pdf"]), (1, ["b.pdf"])]


def test_resumes_from_file_source_checkpoint(spark, tmp_path):
    source = WatchedFolder(
        spark, add_files(tmp_path / "in", "a.pdf"), str(tmp_path / "state")
    )
    names_per_batch = []

    def process_batch(batch_df, _):
        names_per_batch.append(batch_df.select(F.collect_list("full_name")).first()[0])

    await_all(
        [
            start_foreach_batch(
                source.file_source(), process_batch, source.checkpoint_dir, None
            )
        ]
    )
    add_files(tmp_path / "in", "b.pdf")
    await_all([source.start(process_batch, None)])
    assert names_per_batch == [["a.pdf"], ["b.pdf"]]


def test_files_are_indexed_without_driver_listing(spark, empty_dir, tmp_path):
    root = add_files(tmp_path / "in", "a.pdf", content=pdf("A note"))
    output = Tables(spark, str(tmp_path / "out"))
    queries = intake.folder_to_search(
        spark, root, output.folder, str(tmp_path / "state"), None, empty_dir
    )
    assert catches_up_without_driver_listing(queries)
    assert [
        row.chunk for row in output.below("chunk_index").read("entries").collect()
    ] == ["A note"]


def test_files_are_ingested_without_driver_listing(spark, tmp_path):
    root = add_files(tmp_path / "in", "a.pdf")
    output = Tables(spark, str(tmp_path / "out"))
    queries = intake.stream_documents(
        spark, root, output.folder, str(tmp_path / "state"), None
    )
    assert catches_up_without_driver_listing(queries)
    assert output.read(intake.LIBRARY_FILES).select(
        "full_name", "content"
    ).collect() == [("a.pdf", b"bytes")]
