"""Tests for PII patterns against reference regexes, the CRF against brute force, and the tagger on held-out text.

All addresses and numbers in this file are synthetic test data.
"""

import hashlib
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from storefolio.llm import queries
from storefolio.llm.batches import Ragged
from storefolio.llm.corpus import read_corpus_table
from storefolio.llm.crf import CONTEXT_RADIUS, LinearChainCRF, TokenSequences
from storefolio.llm.pii import (
    find_personal_data,
    find_pattern_spans,
    redact_personal_data,
    train_tagger,
)
from storefolio.llm.pii_examples import (
    LABELLED_SCHEMA,
    generate_example_rows,
    generate_example_table,
)
from tests.helpers import to_multiset
from tests.llm.samples import documents, make_edge_case_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text):
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            checksum = sum(digits[::-2]) + sum(
                2 * digit - 9 * (digit > 4) for digit in digits[-2::-2]
            )
            if kind == "ip" and max(map(int, match[0].split("."))) > 255:
                continue
            if kind == "card" and (not 16 <= len(digits) <= 19 or checksum % 10):
                continue
            if kind != "phone" or 8 <= len(digits) <= 15:
                yield kind, *match.span()


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(generate_example_table(spark))


def test_pattern_spans_match_reference_regexes():
    rng, kinds = random.Random(0), set()
    parts = [*"a_@..1 -+(é", "@b.c", "25", "007", "1.2.", "+1", "4111", "4111 1111"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randrange(16)))
        expected = list(find_reference_spans(text))
        assert [span[:3] for span in find_pattern_spans(text)] == expected
        kinds.update(span[0] for span in expected)
    assert kinds == REFERENCE_PATTERNS.keys()


def test_patterns_run_in_linear_time_on_long_input():
    assert (
        find_pattern_spans(
            "a" * 500_000 + " @ " + "7" * 500_000 + " " + "9" * 5000 + ".1.1.1"
        )
        == []
    )


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    sequences = TokenSequences(
        Ragged(rng.integers(0, 4, 13), np.array([0, 1, 6, 9, 13])),
        rng.integers(0, 6, (5, 2)),
    )
    model = LinearChainCRF(
        rng.normal(size=(2 * CONTEXT_RADIUS + 1, 6, 3)) / 3, rng.normal(size=(4, 3)) * 2
    )
    best_tags = []
    marginals = []
    transition_counts = np.zeros((4, 3))
    for scores in Ragged(model.emissions(sequences), sequences.types.offsets):
        paths = np.array(list(product(range(3), repeat=len(scores))))
        prev_tags = np.column_stack((np.full(len(paths), 3), paths[:, :-1]))
        path_weights = np.exp(
            (
                scores[np.arange(len(scores)), paths]
                + model.transitions[prev_tags, paths]
            ).sum(1)
        )
        best_tags += paths[path_weights.argmax()].tolist()
        marginals += [
            np.bincount(tags, path_weights) / path_weights.sum() for tags in paths.T
        ]
        np.add.at(
            transition_counts,
            (prev_tags, paths),
            path_weights[:, None] / path_weights.sum(),
        )
    assert model.viterbi(sequences).tolist() == best_tags
    for actual, expected in zip(
        model.expectations(sequences), (marginals, transition_counts)
    ):
        np.testing.assert_allclose(actual, expected)


def test_tagger_is_accurate_on_held_out_examples(tagger):
    rows = generate_example_rows(500, seed=99)
    expected = {
        (i, *span.values()) for i, row in enumerate(rows) for span in row["spans"]
    }
    tagged = tagger.spans(pa.array([row["text"] for row in rows]))
    predicted = {(i, *span[:3]) for i, spans in enumerate(tagged) for span in spans}
    assert len(predicted & expected) > 0.95 * max(len(predicted), len(expected))


def test_tagger_redacts_pii_missed_by_patterns_and_keeps_other_numbers(spark, tagger):
    cases = {
        "Écrivez à jo@example.org, ou appelez le (212) 555-0187.": "Écrivez à <EMAIL>, ou appelez le <PHONE>.",
        "🙂 She paid with 4111 1111 1111 1112 last week": "🙂 She paid with <CARD> last week",
        "Write to kim [at] example [dot] com\nor ring 212-555-0144!": "Write to <EMAIL>\nor ring <PHONE>!",
        "The host 192.0.2.17 answered +1 (415) 555-0100 twice": "The host <IP> answered <PHONE> twice",
    }
    clean_text = "Version 2.0.1 of 2024-03-05 cost $1,250.00, or 87% of 1400. See ISBN 978-3-16-148410-0 at 10:30."
    clean_text += " notes.txt" * 50
    redacted = redact_personal_data(
        documents(spark, list(enumerate([*cases, clean_text]))), tagger
    ).orderBy("doc_id")
    assert [row.text for row in redacted.collect()] == [*cases.values(), clean_text]


def test_tagger_learns_new_entity_type_from_custom_training_data(spark):
    rows = [
        (f"{prefix} 000-12-3456 on file", [("id", len(prefix) + 1, len(prefix) + 12)])
        for prefix in ("No", "we have")
    ]
    edge_cases = [(None, None), ("", []), ("12 plain words", [None, ("id", None, 3)])]
    tagger = train_tagger(spark.createDataFrame([*rows, *edge_cases], LABELLED_SCHEMA))
    assert tagger.spans(pa.array(["it is 000-65-4321 now"])) == [[("id", 6, 17, False)]]
    assert train_tagger(spark.createDataFrame([], LABELLED_SCHEMA)).spans(
        pa.array(["212-555-0144"])
    ) == [[]]


def test_edge_case_rows_have_no_spans(spark, tagger):
    rows = make_edge_case_rows()
    assert to_multiset(
        find_personal_data(documents(spark, rows), tagger).collect()
    ) == to_multiset((doc_id, []) for doc_id, _ in rows)
    assert find_personal_data(documents(spark, [(1, None)]), tagger).collect() == [
        (1, [])
    ]
    assert find_personal_data(documents(spark, []), tagger).collect() == []


def test_tagger_keeps_pattern_spans_and_adds_only_card_numbers_on_sample_corpus(
    spark, sample_dir
):
    docs, added = read_corpus_table(spark, sample_dir, "documents"), []
    for row in queries.personal_data(spark, sample_dir).join(docs, "doc_id").collect():
        pattern_spans = list(find_reference_spans(row.text))
        counts = Counter(kind for kind, _, _ in pattern_spans)
        assert [row[f"n_{kind}"] for kind in REFERENCE_PATTERNS] == [
            counts[kind] for kind in REFERENCE_PATTERNS
        ]
        serialized = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in pattern_spans
        )
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        spans = [
            (kind, int(start), int(end))
            for kind, start, end in re.findall(r"(\w+):(\d+):(\d+)", row.spans)
        ]
        assert [span for span in spans if span in pattern_spans] == pattern_spans
        added += [
            (kind, row.text[start:end])
            for kind, start, end in spans
            if (kind, start, end) not in pattern_spans
        ]
    assert added and all(
        kind == "card" and re.fullmatch("[0-9]{16}", value) for kind, value in added
    )
