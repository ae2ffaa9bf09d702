"""Tests for quality metrics against a pure-Python reference, and for rule ordering and short-circuiting."""

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from storefolio.llm import queries
from storefolio.llm.corpus import WORD_PATTERN, read_corpus_table
from storefolio.llm.quality import (
    DEFAULT_RULES,
    TOO_SHORT,
    Rule,
    Step,
    apply_cascade,
    filter_by_quality,
    order_rules,
    plan_cascade,
)
from tests.helpers import to_multiset, get_final_plan
from tests.llm.samples import documents, make_edge_case_rows, generate_text

DEFAULT_ORDER_STEPS = [Step(rule, 1, 0) for rule in DEFAULT_RULES]


def compute_reference_metrics(text):
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(0)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "\n"], k=rng.randrange(40)))
        for _ in range(200)
    ]
    rows = [*make_edge_case_rows(), *enumerate(repetitive_texts, start=100)]
    result = apply_cascade(
        documents(spark, rows), DEFAULT_ORDER_STEPS, report=queries.BASE_METRICS
    )
    expected = [(doc_id, *compute_reference_metrics(text)) for doc_id, text in rows]
    assert to_multiset(
        result.select("doc_id", *queries.BASE_METRICS).collect()
    ) == to_multiset(expected)


def test_each_rule_rejects_matching_low_quality_text(spark):
    clean_text = generate_text(200, seed=1)
    texts = {
        None: clean_text,
        "too_short": "only three words",
        "repeated_phrases": f"{clean_text} {clean_text}",
        "repeated_lines": clean_text + "\nmenu" * 5,
        "many_symbols": clean_text.replace(" ", " | "),
        "odd_word_length": " ".join(word * 12 for word in clean_text.split()),
        "shouting": clean_text.upper(),
        "mostly_digits": " ".join(map(str, range(1000, 1100))),
    }
    result = apply_cascade(
        documents(spark, list(enumerate(texts.values()))), DEFAULT_ORDER_STEPS
    ).orderBy("doc_id")
    assert [(row.rejected_by, row.kept) for row in result.collect()] == [
        (name, name is None) for name in texts
    ]


def test_rules_are_ordered_by_marginal_rejections_per_cost():
    rules = [Rule(name, None) for name in ("costly", "cheap", "overlapping", "idle")]
    outcomes = [
        ([True, False, False, False], 30),
        ([False, True, True, False], 20),
        ([False] * 4, 50),
    ]
    steps = order_rules(rules, [10, 1, 2, 3], outcomes)
    assert [step.rule.name for step in steps] == [
        "cheap",
        "costly",
        "overlapping",
        "idle",
    ]
    assert [step.rejected_share for step in steps] == [0.2, 0.3, 0, 0]


def test_plan_cascade_puts_cheaper_equivalent_rule_first(spark):
    docs = documents(
        spark,
        [(doc_id, generate_text(5 + doc_id % 2 * 50, doc_id)) for doc_id in range(200)],
    )
    slow_rule = Rule(
        "slow",
        lambda cols: (F.sha2(F.repeat(cols["text"], 5000), 512) != "")
        & (cols["n_words"] < 10),
    )
    steps = plan_cascade(docs, [slow_rule, TOO_SHORT])
    assert [(step.rule, step.rejected_share) for step in steps] == [
        (TOO_SHORT, 0.5),
        (slow_rule, 0),
    ]


def test_cascade_short_circuits_on_first_rejection(spark):
    divides_by_zero = Rule(
        "ratio", lambda cols: cols["word_chars"] / cols["n_words"] > 100
    )
    cascade = [Step(TOO_SHORT, 1, 0), Step(divides_by_zero, 1, 0)]
    assert (
        apply_cascade(documents(spark, [(1, "")]), cascade).first().rejected_by
        == "too_short"
    )


def test_filter_preserves_columns_and_passing_rows(spark):
    docs = documents(spark, make_edge_case_rows())
    filtered = filter_by_quality(docs)
    passing_texts = {
        row.text
        for row in apply_cascade(docs, DEFAULT_ORDER_STEPS[::-1])
        .where("kept")
        .collect()
    }
    assert filtered.columns == docs.columns
    assert to_multiset(filtered.collect()) == to_multiset(
        row for row in docs.collect() if row.text in passing_texts
    )
    assert not re.search("Python|Arrow|Exchange", get_final_plan(filtered))
    assert filter_by_quality(documents(spark, [])).collect() == []


def test_filter_results_agree_with_quality_labels(spark, sample_dir):
    labelled = queries.quality_rules(spark, sample_dir).join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    )
    outcomes = Counter(
        (row.quality, row.base_failed, row.kept) for row in labelled.collect()
    )
    assert (
        outcomes[0, True, True]
        == outcomes[1, True, True]
        == outcomes[1, False, False]
        == 0
    )
    assert outcomes[0, False, True] < 0.1 * outcomes[0, False, False]
