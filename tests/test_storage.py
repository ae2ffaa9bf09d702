"""Tests for table storage, directory trees and the shared work directory."""

import shutil
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from storefolio.session import get_shared_dir, new_work_dir
from storefolio.sources import files
from storefolio.sources.folders import Location
from storefolio.sources.keyed import KeyedTable
from storefolio.sources.tables import Tables
from tests.helpers import append_rows, to_multiset, get_final_plan


@pytest.fixture
def tables(spark, tmp_path):
    return Tables(spark, str(tmp_path / "tables"))


def ids(df):
    return sorted(row.id for row in df.collect())


def test_append_returns_only_appended_rows(spark, tables):
    tables.append("t", spark.range(2))
    assert ids(tables.append("t", spark.range(1, 3))) == [1, 2]
    assert ids(tables.read("t")) == [0, 1, 1, 2]


def test_append_with_batch_id_is_idempotent(spark, tables):
    tables.append("t", spark.range(2), once_for=7)
    assert ids(tables.append("t", spark.range(5), once_for=7)) == []
    assert ids(tables.read("t")) == [0, 1]


def test_interrupted_append_is_invisible_until_committed(
    spark, tables, tmp_path, monkeypatch
):
    tables.append("t", spark.range(1))
    with monkeypatch.context() as patch:
        patch.setattr(Location, "move_parts_to", lambda *_: [])
        tables.append("t", spark.range(10, 14, numPartitions=4), once_for="batch")
        tables.append("t", spark.range(100, 102))
    assert ids(tables.read("t")) == [0]

    table_dir = tmp_path / "tables" / "t.parquet"
    shutil.move(next((table_dir / "_append-batch").glob("part-*")), table_dir)
    tables.append("t", spark.range(10, 14), once_for="batch")
    assert ids(tables.read("t")) == [0, 10, 11, 12, 13]


def test_start_from_is_idempotent_and_skips_self_copy(spark, tables, tmp_path):
    append_rows(tmp_path / "in", "file_hashes", [("a", None), ("a", None)])
    source = Tables(spark, str(tmp_path / "in"))
    for target in (tables, tables, source):
        target.start_from(source, "file_hashes")
        assert target.read("file_hashes").count() == 2


def test_require_reports_missing_table_or_column(spark, tables):
    with pytest.raises(FileNotFoundError, match="file_hashes"):
        tables.require("file_hashes")
    tables.replace("file_hashes", spark.sql("SELECT 'a' AS doc_id"))
    with pytest.raises(ValueError, match="sha256"):
        tables.require("file_hashes")


def test_file_names_and_contents_round_trip(spark, tmp_path):
    names = [
        "a.pdf",
        "_x/.y/z:1.PDF",
        "%5F%25%.pdf",
        "a b/é+&#?[1]*{x}.xlsx",
        "k=v/n\nl.pdf",
        "a._COPYING_/b.pdf",
        "c.gz",
    ]
    root = tmp_path / "a root"
    rows = [
        (name, name.encode())
        for name in [*names, "../escaped.pdf", "/rooted.pdf", "a/./b.pdf"]
    ]
    for _ in range(2):
        files.write_files(
            spark.createDataFrame(rows, "name string, content binary"),
            "name",
            str(root),
        )
    (root / "_SUCCESS").write_text("marker")
    (root / ".half.pdf").write_text("temporary")

    listing_df = files.list_files(spark, str(root))
    assert dict(listing_df.collect()) == {name: len(name.encode()) for name in names}
    assert "content" not in get_final_plan(listing_df)
    scanned_df = files.scan_files(spark, str(root)).select("full_name", "content")
    assert dict(scanned_df.collect()) == {name: name.encode() for name in names[:-1]}
    assert [
        row.full_name for row in files.scan_files(spark, str(root), ["GZ"]).collect()
    ] == ["c.gz"]
    assert [path.name for path in tmp_path.iterdir()] == ["a root"]


def test_work_dirs_are_unique_and_under_shared_dir(spark):
    assert new_work_dir(spark) != new_work_dir(spark)
    assert new_work_dir(spark).startswith(spark.conf.get("spark.checkpoint.dir"))


def test_cluster_requires_configured_shared_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_upsert_replaces_and_deletes_by_key_and_is_idempotent(spark, tables):
    def make_df(*rows):
        return spark.createDataFrame(list(rows), "doc_id string, sha256 string")

    table = KeyedTable(tables, "file_hashes", F.col("doc_id"))
    table.replace(make_df(("a", "1"), ("a", "2"), ("b", "3"), ("c", "4"), (None, "5")))
    for _ in range(2):
        table.upsert(make_df(("a", "6"), (None, "7"), ("d", "8")))
    table.upsert(make_df(), make_df(("b", None)).select("doc_id"))

    expected = [("a", "6"), ("c", "4"), ("d", "8"), (None, "7")]
    assert to_multiset(
        spark.read.parquet(tables.path("file_hashes")).drop("key_bucket").collect()
    ) == to_multiset(expected)
    assert table.rows_of(make_df(("c", None)).select("doc_id")).collect() == [
        ("c", "4")
    ]
    with pytest.raises(ValueError, match="kept by key"):
        tables.append("file_hashes", make_df())
