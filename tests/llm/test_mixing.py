"""Tests for temperature sampling weights and the mixing schedule's token budgets."""

import math
import re
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from storefolio.llm.mixing import (
    MixConfig,
    mix_sources,
    build_mixing_schedule,
    compute_source_weights,
)
from tests.helpers import NO_BROADCAST_CONFIG, to_multiset, get_final_plan
from tests.llm.samples import documents, make_edge_case_rows, generate_text

SCHEMA = "doc_id bigint, text string, source string"
SIZES = [("web", 900_000), ("books", 90_000), ("code", 9000), ("letters", 1000)]


def compute_weights(spark, config):
    return compute_source_weights(
        spark.createDataFrame(SIZES, "source string, source_tokens bigint"), config
    ).collect()


def entropy(weights):
    return -sum(weight * math.log(weight, len(weights)) for weight in weights)


@pytest.fixture(scope="module")
def corpus(spark):
    sources = ["web"] * 14 + ["books"] * 4 + ["", None]
    rows = [
        (doc_id, generate_text(5 + doc_id % 7, doc_id), sources[doc_id % 20])
        for doc_id in range(2000)
    ]
    return documents(spark, rows, SCHEMA)


def test_exponent_achieves_target_entropy(spark):
    rows = compute_weights(spark, MixConfig(target_entropy=0.7, max_epochs=1000))
    raw_weights = [row.source_tokens**row.exponent for row in rows]
    assert [row.weight for row in rows] == pytest.approx(
        [weight / sum(raw_weights) for weight in raw_weights]
    )
    assert entropy([row.weight for row in rows]) == pytest.approx(0.7, abs=1e-5)
    assert sum(row.budget for row in rows) == pytest.approx(1_000_000, abs=len(rows))


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    rows = compute_weights(
        spark, MixConfig(target_entropy=1, max_epochs=3, total_tokens=500_000)
    )
    assert 2.99 < max(row.budget / row.source_tokens for row in rows) <= 3
    assert sum(row.budget for row in rows) == pytest.approx(500_000, abs=len(rows))


@pytest.mark.parametrize(("target", "exponent"), [(0, 1), (1, 0)])
def test_exponent_stays_between_zero_and_one(spark, target, exponent):
    assert {
        row.exponent
        for row in compute_weights(
            spark, MixConfig(target_entropy=target, max_epochs=1000)
        )
    } == {exponent}


def test_rejects_budget_exceeding_max_epochs(spark):
    with pytest.raises(ValueError, match="cannot fill"):
        compute_weights(spark, MixConfig(max_epochs=2, total_tokens=2_000_001))


def test_schedules_each_source_in_blocks_up_to_its_budget(spark, corpus, configure):
    config = MixConfig(block_tokens=100)
    rows = build_mixing_schedule(corpus, config).collect()
    by_source = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.source_offset):
        by_source[row.source].append(row)
    n_documents = Counter(row.source for row in corpus.collect())
    assert by_source.keys() == n_documents.keys()
    for source, source_rows in by_source.items():
        *offsets, total = accumulate((row.n_tokens for row in source_rows), initial=0)
        assert [row.source_offset for row in source_rows] == offsets
        assert offsets[-1] < source_rows[0].budget <= total
        assert [row.epoch for row in source_rows] == [
            i // n_documents[source] for i in range(len(source_rows))
        ]
        assert len({(row.doc_id, row.epoch) for row in source_rows}) == len(source_rows)
        assert [row.progress for row in source_rows] == sorted(
            row.progress for row in source_rows
        )
        assert sum(
            row.n_tokens for row in source_rows if row.progress < 0.5
        ) == pytest.approx(total / 2, abs=250)
    first_epoch, second_epoch = (
        [row.block for row in by_source[None] if row.epoch == epoch] for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)

    configure(NO_BROADCAST_CONFIG)
    assert to_multiset(
        build_mixing_schedule(corpus.repartition(5), config).collect()
    ) == to_multiset(rows)


def test_mixing_upsamples_and_downsamples_whole_rows(spark):
    rows = [
        (*row, "large" if i % 4 else None)
        for i, row in enumerate(make_edge_case_rows())
    ]
    docs = documents(spark, rows + rows[7:9], SCHEMA)
    token_count = F.least(F.zeroifnull(F.length("text")), F.lit(10))
    schedule = build_mixing_schedule(docs, MixConfig(total_tokens=400), token_count)
    sample_counts = Counter((row.doc_id, row.source) for row in schedule.collect())
    mixed = mix_sources(docs, MixConfig(total_tokens=400), token_count)
    assert mixed.columns == docs.columns
    assert to_multiset(mixed.collect()) == to_multiset(
        row
        for row in docs.collect()
        for _ in range(sample_counts[row.doc_id, row.source])
    )
    assert (
        sample_counts[0, None] == sample_counts[1, "large"] == 0
        and sample_counts[None, "large"] > 0
    )
    assert not re.search("Python|Arrow", get_final_plan(mixed))


def test_single_source_and_empty_input_are_unchanged(spark, corpus):
    books = corpus.where("source = 'books'")
    assert to_multiset(mix_sources(books).collect()) == to_multiset(books.collect())
    assert mix_sources(documents(spark, [], SCHEMA)).collect() == []
