"""Tests for winnowing-based line deduplication against a brute-force pairwise reference."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from storefolio.llm.corpus import WHITE_SPACE, WORD_PATTERN
from storefolio.llm.line_dedup import (
    BOILERPLATE_THRESHOLDS,
    DedupThresholds,
    deduplicate_lines,
    remove_repeated_lines,
)
from storefolio.session import get_shared_dir
from tests.helpers import (
    NO_BROADCAST_CONFIG,
    to_multiset,
    get_final_plan,
    measure_shuffle_bytes,
)
from tests.llm.samples import documents, make_edge_case_rows, generate_text


def brute_force_removed_lines(texts, thresholds):
    """Return the line numbers to remove from each text by matching every position against all earlier ones."""
    non_blank_lines = [
        [
            (line_no, line.strip(WHITE_SPACE))
            for line_no, line in enumerate(text.split("\n"))
            if line.strip(WHITE_SPACE)
        ]
        for text in texts
    ]
    suffixes = [
        (doc_id, lines[start:])
        for doc_id, lines in enumerate(non_blank_lines)
        for start in range(len(lines))
    ]
    removed = [set() for _ in texts]
    for i, (doc_id, later) in enumerate(suffixes):
        for _, earlier in suffixes[:i]:
            length = 0
            while (
                length < min(len(later), len(earlier))
                and later[length][1] == earlier[length][1]
            ):
                length += 1
            n_words = sum(
                len(re.findall(WORD_PATTERN, line)) for _, line in later[:length]
            )
            if length >= thresholds.lines or n_words >= thresholds.words:
                stop = (
                    later[length][0]
                    if length < len(later)
                    else texts[doc_id].count("\n") + 1
                )
                removed[doc_id].update(range(later[0][0], stop))
    return [sorted(line_numbers) for line_numbers in removed]


@pytest.mark.parametrize(
    "least", [DedupThresholds(1, 50), DedupThresholds(3, 6), DedupThresholds(4, 50)]
)
def test_removed_lines_match_brute_force(spark, configure, least):
    configure(NO_BROADCAST_CONFIG)
    rng = random.Random(least.lines)
    lines = ["a", "b", " b\r", "c c", "d d d", "e e e e e e", "", " "]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(60)]
    expected = [
        (
            doc_id,
            "\n".join(
                line
                for line_no, line in enumerate(text.split("\n"))
                if line_no not in removed
            ),
            removed,
        )
        for doc_id, (text, removed) in enumerate(
            zip(texts, brute_force_removed_lines(texts, least))
        )
    ]
    result = remove_repeated_lines(documents(spark, list(enumerate(texts))), least)
    assert to_multiset(
        result.select("doc_id", "text", "removed_lines").collect()
    ) == to_multiset(expected)


def test_removes_long_duplicate_passage_and_keeps_common_short_line(spark):
    passage = generate_text(60, seed=0)
    rows = [
        (doc_id, f"Thank you.\n{generate_text(20, doc_id)}\n{passage}")
        for doc_id in range(1, 300)
    ]
    texts = dict(
        remove_repeated_lines(documents(spark, rows)).select("doc_id", "text").collect()
    )
    assert texts == {
        doc_id: text if doc_id == 1 else text.removesuffix(f"\n{passage}")
        for doc_id, text in rows
    }


def test_removes_single_duplicate_lines_unless_short_and_rare(spark):
    footers = ["All rights are reserved."] * 2 + ["Yes."] * 2 + ["Read more"] * 5
    rows = [
        (doc_id, f"{generate_text(20, doc_id)}\n{footer}")
        for doc_id, footer in enumerate(footers)
    ]
    texts = dict(
        remove_repeated_lines(documents(spark, rows), BOILERPLATE_THRESHOLDS)
        .select("doc_id", "text")
        .collect()
    )
    assert texts == {
        doc_id: text if doc_id in (0, 2, 3, 4) else generate_text(20, doc_id)
        for doc_id, text in rows
    }


def test_removes_duplicate_passage_starting_and_ending_mid_line(spark):
    a, b, c = (f"{generate_text(20, seed)}." for seed in range(3))
    texts = [
        f"One. {a} {b} {c} Two.",
        f"Three! {a} {b} {c} Four.",
        f"Five. {a}\n{b}\n\n{c} Six.",
        f"Seven. {a} {b}",
    ]
    rows = [(doc_id, text, len(text)) for doc_id, text in enumerate(texts)]
    docs = documents(
        spark, [*rows, rows[1]], "doc_id bigint, text string, n_chars bigint"
    )
    expected = [
        *enumerate([texts[0], "Three! Four.", "Five. \nSix.", texts[3]]),
        (1, "Three! Four."),
    ]
    result = deduplicate_lines(docs, length_column="n_chars").select(
        "doc_id", "text", "n_chars"
    )
    assert to_multiset(result.collect()) == to_multiset(
        (doc_id, text, len(text)) for doc_id, text in expected
    )


def test_preserves_edge_case_rows_and_drops_fully_duplicated_documents(spark):
    rows = make_edge_case_rows()
    duplicates = [(100, generate_text(50, seed=1)), (None, generate_text(50, seed=1))]
    docs = documents(spark, [*rows, *duplicates])
    result = deduplicate_lines(docs)
    assert result.columns == docs.columns
    assert to_multiset(result.collect()) == to_multiset(
        row for row in docs.collect() if row.doc_id != 100
    )
    assert not re.search("Python|Arrow", get_final_plan(result))


def test_texts_sharing_doc_id_keep_one_copy_of_duplicate_lines(spark):
    result = remove_repeated_lines(
        documents(spark, [(1, "x\na\nb\nc"), (1, "a\nb\nc\ny")])
    )
    assert sorted(len(row.removed_lines) for row in result.collect()) == [0, 3]


def test_empty_input_returns_no_rows(spark):
    assert deduplicate_lines(documents(spark, [])).collect() == []


def test_passage_matching_ignores_whitespace_around_sentences(spark):
    a, b, c = (f"{generate_text(17, seed)}." for seed in range(3))
    texts = [
        f"One. {a} {b} {c} Two.",
        f"Three!\t{a}  {b}\f{c} \tFour.\r",
        f"  {a} {b} \n\t\n{c}\r\nFive",
    ]
    result = remove_repeated_lines(documents(spark, list(enumerate(texts)))).select(
        "doc_id", "text", "removed_lines"
    )
    assert sorted(result.collect()) == [
        (0, texts[0], []),
        (1, "Three!\tFour.\r", []),
        (2, "Five", [0, 1, 2]),
    ]


def remove_duplicate_passages(texts, min_words):
    """Return each text as a string, dropping previously seen sentence runs of at least ``min_words`` words.

    Each input text is a list of (line number, sentence) pairs.
    """
    seen, results = set(), []
    for text in texts:
        sentences = tuple(sentence for _, sentence in text)
        removed = set()
        lines = {}
        for first in range(len(text)):
            n_words = 0
            for last in range(first, len(text)):
                n_words += len(sentences[last].split())
                if n_words >= min_words and sentences[first : last + 1] in seen:
                    removed.update(range(first, last + 1))
                seen.add(sentences[first : last + 1])
        for i, (line_no, sentence) in enumerate(text):
            if i not in removed:
                lines[line_no] = f"{lines.get(line_no, '')}{sentence} "
        results.append("\n".join(lines.values()))
    return results


@pytest.mark.parametrize(
    "n_words, lengths",
    [(1, [1, 3]), (50, [1, 2, 5, 5, 9, 24, 49, 50]), (200, [1, 1, 1, 2])],
)
def test_passage_dedup_matches_brute_force(spark, n_words, lengths):
    rng, texts = random.Random(n_words), []
    sentence_pool = [
        generate_text(rng.choice(lengths), seed) + rng.choice("...!?")
        for seed in range(500)
    ]
    for doc_id in range(12):
        text, line_no = [(0, f"Opening{doc_id}.")], 0
        for start in rng.sample(range(400), 2):
            for sentence in sentence_pool[start : start + rng.randrange(220)]:
                if rng.random() < 0.005:
                    line_no += 1
                    text.append((line_no, f"Opening{doc_id}x{line_no}."))
                text.append((line_no, sentence))
        texts.append(text)
    inputs = remove_duplicate_passages(texts, 10**6)
    expected = remove_duplicate_passages(texts, n_words)
    doc_ids = [*range(12), 5, 8, 11]
    docs = documents(spark, [(doc_id, inputs[doc_id]) for doc_id in doc_ids])
    result = remove_repeated_lines(docs, DedupThresholds(passage_words=n_words)).select(
        "doc_id", "text"
    )
    assert expected != inputs
    assert to_multiset(result.collect()) == to_multiset(
        (doc_id, expected[doc_id]) for doc_id in doc_ids
    )


def test_long_lines_are_shuffled_without_adjacent_lines(spark, configure):
    configure(NO_BROADCAST_CONFIG)
    texts = [
        "\n".join(f"line {line_no} of text {doc_id}" for line_no in range(200))
        for doc_id in range(100)
    ]
    docs = documents(spark, list(enumerate(texts * 2))).select("doc_id", "text")
    rows, shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: deduplicate_lines(docs).collect()
    )
    assert sorted(rows) == list(enumerate(texts))
    assert shuffle_bytes < 170 * 200 * docs.count()


@pytest.mark.parametrize(
    "n_words, lengths", [(1, [1, 3]), (50, [1]), (50, [1, 1, 2, 9, 60])]
)
def test_intra_document_passage_dedup_matches_brute_force(spark, n_words, lengths):
    rng, texts = random.Random(len(lengths)), []
    # Synthetic data: sentence cycles of varying period, each interrupted by a unique sentence, sometimes on a new line.
    sentence_pool = [
        f"{generate_text(rng.choice(lengths), seed)}{seed}!" for seed in range(80)
    ]
    for doc_id, period in enumerate([1, 7, 32, 45, 7]):
        text, line_no = [(0, f"Opening{doc_id}.")], 0
        for i in range(rng.randrange(380, 420)):
            if i == 200 + 30 * doc_id:
                line_no += rng.randrange(2)
                text.append((line_no, f"Stray{doc_id}x{i}."))
            text.append((line_no, sentence_pool[(doc_id + i) % period]))
        texts.append(text)
    inputs = remove_duplicate_passages(texts, 10**6)
    expected = remove_duplicate_passages(texts, n_words)
    result = remove_repeated_lines(
        documents(spark, list(enumerate(inputs))),
        DedupThresholds(passage_words=n_words),
    )
    assert sorted(result.select("doc_id", "text").collect()) == list(
        enumerate(expected)
    )


def test_intra_document_duplicates_write_few_intermediate_rows(spark):
    # Synthetic data: each text repeats a passage of 60 one-word sentences 100 times.
    passages = ["".join(f"w{doc_id}x{i}! " for i in range(60)) for doc_id in range(20)]
    docs = documents(
        spark, [(doc_id, passage * 100) for doc_id, passage in enumerate(passages)]
    )
    shared_dir = Path(get_shared_dir(spark))
    old_files = set(shared_dir.rglob("part-*.parquet"))
    assert sorted(deduplicate_lines(docs.select("doc_id", "text")).collect()) == list(
        enumerate(passages)
    )
    n_written = sum(
        pq.read_metadata(path).num_rows
        for path in set(shared_dir.rglob("part-*.parquet")) - old_files
    )
    assert 0 < n_written < 60 * 100 * len(passages) // 5
