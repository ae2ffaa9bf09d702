"""Tests for the corpus queries: parity with reference SQL, empty input, shuffle loss recovery and the CLI."""

import runpy
import sys
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from storefolio.cli import collect_jobs
from storefolio.llm import queries
from storefolio.llm.corpus import CORPUS_SCHEMAS
from storefolio.llm.statements import corpus_sql
from storefolio.sources.tables import Tables
from tests.helpers import to_multiset, connect_duckdb
from tests.llm.samples import EDGE_CASE_TEXTS

QUERIES = collect_jobs(queries)


def write_corpus(spark, data_dir, **table_rows):
    for name, schema in CORPUS_SCHEMAS.items():
        Tables(spark, str(data_dir)).replace(
            name, spark.createDataFrame(table_rows.get(name, []), schema).coalesce(1)
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    return write_corpus(spark, tmp_path_factory.mktemp("odd"), documents=rows)


@pytest.mark.parametrize("name", ["quality_rules", "line_dedup", "jaccard_join"])
@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_query_matches_reference_sql(spark, request, tables, name):
    data_dir = request.getfixturevalue(tables)
    result = QUERIES[name](spark, data_dir)
    with connect_duckdb(data_dir) as conn:
        expected = conn.sql(corpus_sql(name))
        assert result.columns == expected.columns
        assert to_multiset(result.collect()) == to_multiset(expected.fetchall())


def test_all_queries_return_no_rows_for_empty_corpus(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path)
    with ThreadPoolExecutor() as pool:
        assert (
            list(
                pool.map(
                    lambda query: query(spark, data_dir).collect(), QUERIES.values()
                )
            )
            == [[]] * 10
        )


def test_results_are_unchanged_after_shuffle_output_loss(spark, sample_dir):
    def run_query(query):
        return to_multiset(query(spark, sample_dir).collect())

    with ThreadPoolExecutor(len(QUERIES)) as pool:
        start_time = time.perf_counter()
        baseline = list(pool.map(run_query, QUERIES.values()))
        failure_interval = (time.perf_counter() - start_time) / 5
        results = pool.map(run_query, QUERIES.values())
        for _ in range(3):
            time.sleep(failure_interval)
            # Simulate executor loss by dropping its map outputs, as the scheduler does. Local mode has one executor.
            spark_env = spark.sparkContext._jsc.sc().env()
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        assert list(results) == baseline


def test_cli_writes_query_result(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(
        sys,
        "argv",
        ["llm", "token_counts", odd_dir, "--result-dir", str(tmp_path / "counts")],
    )
    runpy.run_module("storefolio.llm", run_name="__main__")
    rows = spark.read.parquet(str(tmp_path / "counts")).collect()
    assert len(rows) == 2 * len(EDGE_CASE_TEXTS) and all(
        sum(row.section_tokens) == row.n_tokens for row in rows
    )
