"""Tests for toxicity scoring.

The block-max index and TF-IDF cosine similarities are checked against dense matrix references, and the scores
against held-out labels.
"""

import math
import re
from collections import Counter

import numpy as np
import pytest

from storefolio.llm import queries
from storefolio.llm.batches import Ragged, lengths_to_offsets
from storefolio.llm.block_max import BlockMaxIndex, SparseRows
from storefolio.llm.corpus import read_corpus_table
from storefolio.llm.toxicity import STEM_LENGTHS, fit_toxicity, score_toxicity
from tests.llm.samples import documents, make_edge_case_rows, generate_text

LABEL_SCHEMA = "doc_id bigint, toxic int"
# Made-up words that stand in for insults.
INSULTS = ["Grumblewort!", "snarp", "(zibbet)"]


def to_sparse_rows(matrix):
    return SparseRows(
        Ragged(np.nonzero(matrix)[1], lengths_to_offsets((matrix > 0).sum(1))),
        matrix[matrix > 0],
    )


def make_text(doc_id):
    insults = [
        insult
        for bit, insult in enumerate(INSULTS)
        if doc_id % 5 == 0 and (doc_id % 7 + 1) >> bit & 1
    ]
    return " ".join([generate_text(40, doc_id), *insults, *insults[:1] * (doc_id % 3)])


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, [(doc_id, make_text(doc_id)) for doc_id in range(600)])


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    edge_cases = [*labels[:9], (None, 1), (401, None), (9999, 1)]
    return fit_toxicity(
        corpus, spark.createDataFrame([*labels, *edge_cases], LABEL_SCHEMA)
    )


@pytest.mark.parametrize(("n_rows", "k"), [(0, 3), (2, 5), (64, 1), (3000, 7)])
def test_index_returns_exact_top_k_with_ties(n_rows, k):
    rng = np.random.default_rng(n_rows)
    vectors, query_vectors = (
        rng.integers(1, 5, (n, 30)) * (rng.random((n, 30)) < 0.1) / 4
        for n in (n_rows, 300)
    )
    dot_products = np.pad(query_vectors @ vectors.T, ((0, 0), (0, k)))
    top_k = np.argsort(-dot_products, axis=1, kind="stable")[:, :k]
    scores = np.take_along_axis(dot_products, top_k, axis=1)
    actual_ids, actual_scores = BlockMaxIndex(to_sparse_rows(vectors), 30).nearest(
        to_sparse_rows(query_vectors), k
    )
    assert (actual_ids == np.where(scores > 0, top_k, -1)).all() and (
        actual_scores == scores
    ).all()


def test_evidence_contains_exact_top_k_cosine_similarities(corpus, model):
    vocab = set(model.space.terms.to_pylist())
    term_counts = []
    for doc_id in range(600):
        words = re.findall(r"\w+", make_text(doc_id).lower())
        stems = [
            word[:length] + "-"
            for word in words
            for length in STEM_LENGTHS
            if len(word) > length
        ]
        term_counts.append(Counter(term for term in words + stems if term in vocab))
    idf = {
        term: 1 + math.log(601 / (1 + sum(term in tf for tf in term_counts)))
        for term in vocab
    }
    vectors = np.array(
        [
            [tf[term] and (1 + math.log(tf[term])) * idf[term] for term in vocab]
            for tf in term_counts
        ]
    )
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    for row in score_toxicity(corpus, model).collect():
        cosines = vectors[:400] @ vectors[row.doc_id]
        top_cosines = sorted(cosines[cosines > 0], reverse=True)[: model.neighbours]
        assert [example.cosine for example in row.evidence] == pytest.approx(
            top_cosines
        )
        assert [cosines[example.doc_id] for example in row.evidence] == pytest.approx(
            top_cosines
        )
        assert all(
            example.toxic == (example.doc_id % 5 == 0) for example in row.evidence
        )
        assert (row.score >= 0.5) == (row.doc_id % 5 == 0)


def test_short_and_long_stems_generalize_to_unseen_suffixes(spark):
    # Two made-up insults, and a non-toxic word that shares a prefix with the second. Each text has a unique suffix.
    stems = ["zib", "grumblew", *["grumblet"] * 8]
    docs = documents(
        spark,
        [
            (doc_id, f"{generate_text(20, doc_id)} {stems[doc_id % 10]}{doc_id}")
            for doc_id in range(900)
        ],
    )
    labels = docs.where("doc_id % 3 > 0").selectExpr(
        "doc_id", "int(doc_id % 10 < 2) AS toxic"
    )
    scored = score_toxicity(
        docs.where("doc_id % 3 = 0"), fit_toxicity(docs, labels)
    ).collect()
    assert {row.doc_id for row in scored if row.score >= 0.5} == {
        n for n in range(0, 900, 3) if n % 10 < 2
    }


def test_edge_case_rows_score_low_and_scores_depend_only_on_text(spark, model):
    rows = [*make_edge_case_rows(), (500, make_text(5)), (5, make_text(5))]
    *non_toxic, duplicate, labelled = score_toxicity(
        documents(spark, rows), model
    ).collect()
    assert len(non_toxic) == len(make_edge_case_rows()) and all(
        0 < row.score < 0.1 for row in non_toxic
    )
    assert duplicate[1:] == labelled[1:]


def test_max_examples_limits_indexed_examples(spark, corpus):
    labels = corpus.selectExpr("doc_id", "int(doc_id % 5 = 0) AS toxic")
    assert 0 < len(fit_toxicity(corpus, labels, max_examples=100).doc_ids) < 50


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)], [(1, 1), (2, 1), (3, 1)]])
def test_single_class_or_empty_labels_give_constant_score(spark, corpus, labels):
    model = fit_toxicity(corpus, spark.createDataFrame(labels, LABEL_SCHEMA))
    (score,) = {row.score for row in score_toxicity(corpus, model).collect()}
    assert (score >= 0.5) == any(toxic for _, toxic in labels)


def test_empty_corpus_returns_no_rows(spark):
    empty = documents(spark, [])
    assert (
        score_toxicity(
            empty, fit_toxicity(empty, spark.createDataFrame([(1, 1)], LABEL_SCHEMA))
        ).collect()
        == []
    )


def test_sample_corpus_held_out_scores_are_accurate_and_calibrated(spark, sample_dir):
    scored = queries.toxicity(spark, sample_dir).where("held_out")
    rows = scored.join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    scores, toxic = np.array([(row.score, row.toxic) for row in rows]).T
    assert np.mean((scores >= 0.5) == toxic) > max(0.92, 1 - toxic.mean())
    assert np.mean((scores - toxic) ** 2) < toxic.var() / 2
