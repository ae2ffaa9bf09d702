"""Test the Jaccard join, blocking keys, signature trees and connected components against brute-force results."""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from storefolio.llm import jaccard, queries, signature_tree
from storefolio.llm.batches import Ragged
from storefolio.llm.components import connected_components, union_labels
from storefolio.llm.corpus import WORD_PATTERN, read_corpus_table
from storefolio.llm.jaccard import remove_near_duplicates, find_similar_groups
from storefolio.llm.shingles import SimilarityConfig
from tests.helpers import NO_BROADCAST_CONFIG, to_multiset
from tests.llm.samples import (
    documents,
    find_connected_components,
    make_edge_case_rows,
    generate_text,
)


def make_shingles(text, width):
    words = re.findall(WORD_PATTERN.encode(), (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def are_similar(left, right, percent):
    passes_length_filter = 100 * min(len(left), len(right)) >= percent * max(
        len(left), len(right), 1
    )
    return passes_length_filter and 100 * len(left & right) >= percent * len(
        left | right
    )


def brute_force_clusters(sets, percent):
    return find_connected_components(
        sets,
        [
            (a, b)
            for a, b in combinations(sets, 2)
            if are_similar(sets[a], sets[b], percent)
        ],
    )


def expected_rows(rows, similarity):
    sets = {doc_id: make_shingles(text, similarity.words) for doc_id, text in rows}
    components = brute_force_clusters(
        {key: shingles for key, shingles in sets.items() if key is not None},
        similarity.percent,
    )
    return to_multiset(
        (doc_id, len(sets[doc_id]), components.get(doc_id)) for doc_id, _ in rows
    )


def make_near_duplicate_texts(seed):
    """Generate (doc_id, text) rows by successive small edits, so many pairs fall near any similarity threshold."""
    rng, texts = random.Random(seed), []
    for n_words in (1, 2, 4, 7, 12, 20, 33, 35, 66, 68, 130, 260):
        variants = [generate_text(n_words, rng.random()).split()]
        for _ in range(24):
            words = list(rng.choice(variants))
            for _ in range(rng.randint(0, 1 + n_words // 40)):
                pos = rng.randint(0, len(words))
                words[pos : pos + rng.randint(0, 3)] = generate_text(
                    rng.randint(0, 3), rng.random()
                ).split()
            variants.append(words)
        texts += [rng.choice([" ", "\n", " \t"]).join(words) for words in variants]
    return list(
        zip(
            rng.sample(range(100, 10_000), len(texts)),
            [text.title() for text in texts[:9]] + texts[9:],
        )
    )


@pytest.mark.parametrize("percent", [30, 80, 90, 100])
def test_similar_sets_meet_minimum_key_overlap(percent):
    rng = np.random.default_rng(percent)
    similarity = SimilarityConfig(percent=percent)
    for _ in range(3000):
        union = rng.integers(0, 2**64, rng.integers(1, 150), np.uint64)
        n_unshared = len(union) * (100 - percent) // 100
        n_right_only = rng.choice([0, rng.integers(n_unshared + 1)])
        left = np.sort(union[n_right_only:])
        right = np.sort(union[: len(union) - n_unshared + n_right_only])
        size_class = similarity.size_classes(max(len(left), len(right)))[0]
        assert size_class in similarity.size_classes(min(len(left), len(right)))
        shared_keys = np.intersect1d(
            similarity.keys(left, size_class), similarity.keys(right, size_class)
        )
        assert len(shared_keys) >= similarity.least_shared(size_class)


@pytest.mark.parametrize("most_words", [100, signature_tree.TREE_WORDS])
def test_signature_tree_matches_brute_force(monkeypatch, most_words):
    monkeypatch.setattr(signature_tree, "TREE_WORDS", most_words)
    monkeypatch.setattr(signature_tree, "STEP_WORDS", most_words)
    rng = random.Random(0)
    starts = (rng.randrange(0, 100, 10) for _ in range(130))
    sets = dict(
        enumerate(
            set(rng.sample(range(start, start + 14), rng.randint(1, 14)))
            for start in starts
        )
    )
    ragged = Ragged.of([np.array(list(elements)) for elements in sets.values()])
    labels = np.arange(len(sets))
    pairs = {
        frozenset(pair)
        for batch in signature_tree.find_similar_pairs(ragged, labels, 70)
        for pair in zip(*batch)
    }
    assert pairs == {
        frozenset((a, b))
        for a, b in combinations(sets, 2)
        if are_similar(sets[a], sets[b], 70)
    }
    for batch in signature_tree.find_similar_pairs(ragged, labels, 70):
        union_labels(labels, *batch)
    assert dict(enumerate(labels)) == brute_force_clusters(sets, 70)


@pytest.mark.parametrize(
    ("similarity", "block_shingles"),
    [
        (SimilarityConfig(3, 90), 1 << 20),
        (SimilarityConfig(5, 80), 1024),
        (SimilarityConfig(1, 60), 1),
    ],
)
def test_jaccard_join_matches_brute_force(spark, configure, similarity, block_shingles):
    configure(NO_BROADCAST_CONFIG)
    rows = [
        *make_edge_case_rows(),
        *make_near_duplicate_texts(similarity.words),
        (-5, "ONE"),
        (50, "ÉCOLE"),
        (51, "école"),
    ]
    result_df = find_similar_groups(documents(spark, rows), similarity, block_shingles)
    assert to_multiset(result_df.collect()) == expected_rows(rows, similarity)


def test_direct_link_counts_match_brute_force(spark):
    rows = [*make_edge_case_rows(), *make_near_duplicate_texts(seed=2)]
    sets = {
        doc_id: make_shingles(text, 2) for doc_id, text in rows if doc_id is not None
    }
    n_links = {
        key: sum(
            are_similar(sets[key], sets[other], 75) for other in sets if other != key
        )
        for key in sets
    }
    result_df = find_similar_groups(
        documents(spark, rows),
        SimilarityConfig(2, 75),
        block_shingles=5000,
        count_links=True,
    )
    assert result_df.columns == ["doc_id", "n_shingles", "component_id", "n_links"]
    assert to_multiset(result_df.select("doc_id", "n_links").collect()) == to_multiset(
        (key, n_links.get(key, 0)) for key, _ in rows
    )


@pytest.fixture
def tile_sizes(monkeypatch):
    """Record the number of documents in each tile joined during the test."""
    sizes, join_tiles = [], jaccard._join_tiles

    def join_tiles_spy(tiles_df, *args):
        sizes.extend(row["count"] for row in tiles_df.groupBy("tile").count().collect())
        return join_tiles(tiles_df, *args)

    monkeypatch.setattr(jaccard, "_join_tiles", join_tiles_spy)
    return sizes


def test_large_near_duplicate_cluster_and_shared_passage_scale_linearly(
    spark, tile_sizes
):
    original = generate_text(200, seed=0)
    passage = generate_text(60, seed=1)
    rows = [
        (n, f"{original} {n}" if n < 1000 else f"{passage} {generate_text(140, n)}")
        for n in range(2000)
    ]
    clusters_df = find_similar_groups(
        documents(spark, rows), block_shingles=50 * 256
    ).select("doc_id", "component_id")
    assert dict(clusters_df.collect()) == {
        doc_id: 0 if doc_id < 1000 else doc_id for doc_id in range(2000)
    }
    assert max(tile_sizes) < 150 and sum(tile_sizes) < 3000


def test_templated_pages_scale_linearly_and_keep_links(spark, tile_sizes):
    template = generate_text(160, seed=0)
    rows = [
        (n, f"{template} {generate_text(25 + n % 2 * 20, n)}") for n in range(1, 1000)
    ] + [(1000, template)]
    clusters_df = find_similar_groups(documents(spark, rows), block_shingles=50 * 256)
    # The template alone covers 86% of an even page's shingles and 78% of an odd page's; no two pages match directly.
    assert dict(clusters_df.drop("n_shingles").collect()) == {
        n: n if n % 2 else 2 for n in range(1, 1001)
    }
    assert max(tile_sizes) < 200 and sum(tile_sizes) < 5 * len(rows)


def test_edited_copy_of_templated_page_matches_original(spark):
    rng = random.Random(0)
    template = generate_text(172, seed=0)
    similarity = SimilarityConfig(3, 90)
    rows = [(n, f"{template} {generate_text(30, n)}") for n in range(1, 401)]
    for doc_id, text in rows[100:180]:
        words = text.split()
        for pos in rng.sample(range(172), 3):
            words[pos] = f"edit{doc_id}"
        rows.append((1000 + doc_id, " ".join(words)))
    result_df = find_similar_groups(
        documents(spark, rows), similarity, block_shingles=50 * 256
    )
    assert to_multiset(result_df.collect()) == expected_rows(rows, similarity)


def test_deduplication_keeps_one_unchanged_row_per_cluster(spark):
    text = generate_text(100, seed=7)
    docs_df = documents(
        spark,
        [
            *make_edge_case_rows(),
            (60, text),
            (61, text.upper()),
            (62, f"{text} more"),
            (None, text),
            (63, ""),
        ],
    )
    deduped_df = remove_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert to_multiset(deduped_df.collect()) == to_multiset(
        row for row in docs_df.collect() if row.doc_id not in (61, 62)
    )


def test_texts_sharing_doc_id_merge_clusters(spark):
    first = generate_text(100, seed=1)
    second = generate_text(100, seed=2)
    docs_df = documents(
        spark, [(1, f"{first} a"), (2, first), (2, second), (3, f"{second} b")]
    )
    assert [
        row[2:] for row in find_similar_groups(docs_df, count_links=True).collect()
    ] == [(1, 1)] * 4


def test_empty_input_returns_no_rows(spark):
    assert find_similar_groups(documents(spark, [])).collect() == []


def test_sample_corpus_clusters_match_brute_force(spark, sample_dir):
    rows = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert to_multiset(
        queries.jaccard_join(spark, sample_dir).collect()
    ) == expected_rows(rows, SimilarityConfig(3, 90))


def test_connected_components_handles_long_chain_and_star_graph(spark):
    chain = random.Random(0).sample(range(-100, 200), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 1500)),
        (7000, 7000),
        (None, 1),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint").orderBy(F.xxhash64("a"))
    )
    expected = {
        **dict.fromkeys(range(-99, 200), -100),
        **dict.fromkeys([*range(1001, 1500), 5000], 1000),
    }
    assert to_multiset(components_df.collect()) == to_multiset(expected.items())
