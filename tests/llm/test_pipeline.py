"""Per-stage and end-to-end tests for the corpus pipeline."""

from collections import Counter

import corpus_pipeline
from storefolio.llm.corpus import CORPUS_SCHEMAS
from storefolio.sources.tables import Tables
from tests.helpers import to_multiset
from tests.llm.samples import documents, make_edge_case_rows, generate_text


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    passage = generate_text(60, seed=1000)
    texts = {doc_id: generate_text(120, seed=doc_id) for doc_id in range(100, 160)}
    texts |= {
        1: "too short",
        2: texts[100].upper(),
        200: texts[100],
        201: f"{texts[101]} again",
    }
    texts |= {
        202: f"{generate_text(30, seed=202)}\n{passage}",
        203: f"{generate_text(30, seed=203)}\n{passage}",
    }
    rows = [
        (doc_id, text, "en", "large" if doc_id % 6 else "small", len(text))
        for doc_id, text in texts.items()
    ]
    tables = Tables(spark, str(tmp_path))
    docs = input_docs = tables.replace(
        "documents", spark.createDataFrame(rows, CORPUS_SCHEMAS["documents"])
    )
    results = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_docs.dtypes
        docs = tables.replace(name, stage(spark, docs, str(tmp_path)))
        results.append(docs.collect())

    filtered, line_deduped, doc_deduped, mixed, encoded = (
        Counter(row.doc_id for row in result) for result in results
    )
    assert texts.keys() - filtered.keys() == {1, 2}
    assert filtered - line_deduped == {200: 1}
    assert {row.text for row in results[1] if row.doc_id == 203} == {
        generate_text(30, seed=203)
    }
    assert all(row.n_chars == len(row.text) for row in results[1])
    assert line_deduped - doc_deduped == {201: 1}
    assert all(doc_id % 6 for doc_id in doc_deduped - mixed) and {
        doc_id % 6 for doc_id in mixed - doc_deduped
    } == {0}
    assert encoded == mixed and all(row.is_lossless for row in results[-1])
    assert to_multiset(
        corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect()
    ) == to_multiset(results[-1])


def test_stages_handle_edge_case_rows_and_column_name_collisions(spark):
    docs = documents(
        spark,
        [(*row, None, None, None) for row in make_edge_case_rows()],
        CORPUS_SCHEMAS["documents"],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, "unused")
        assert result.dtypes == docs.dtypes
        assert result.count() > 0 and not to_multiset(result.collect()) - to_multiset(
            docs.collect()
        )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    Tables(spark, str(tmp_path)).replace(
        "documents", spark.createDataFrame([], CORPUS_SCHEMAS["documents"])
    )
    assert corpus_pipeline.run_pipeline(spark, str(tmp_path)).collect() == []
