"""Tests for token encoding, counting and storage against reference tokenizers run on whole texts."""

import base64
import hashlib
import os
import random
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from storefolio.llm import queries
from storefolio.llm.byte_bpe import decode_documents, encode_documents, read_ranks
from storefolio.llm.corpus import read_corpus_table
from storefolio.llm.encoders import SPLIT_PATTERN
from storefolio.llm.grammar import re_pair
from storefolio.llm.token_counts import (
    SENTENCE_END,
    SPANS_TYPE,
    BoundaryPolicy,
    count_tokens,
    join_fields,
)
from storefolio.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from tests.helpers import to_multiset, count_scanned_rows
from tests.llm.samples import documents, make_edge_case_rows, generate_text


def get_tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def load_tiktoken_encoding(path=None):
    ranks = {token: rank for rank, token in enumerate(read_ranks(path))}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@pytest.fixture(scope="module")
def encode_whole():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    parts = [
        " ",
        " ",
        "\n",
        "\t",
        "\r",
        " ",
        " ",
        "'",
        "s",
        "ll",
        "The",
        "é",
        "語",
        "1",
        "٣",
        ".",
        "_",
        "“",
        "🙂",
    ]
    random_texts = (
        "".join(rng.choices(parts, k=rng.randrange(12))) for _ in range(1500)
    )
    return [*make_edge_case_rows(), *enumerate(random_texts, start=100)]


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_and_round_trips(spark, rows, name):
    path = get_tokenizer_path(name)
    encode = load_tiktoken_encoding(path).encode_ordinary
    encoded = encode_documents(documents(spark, rows), path)
    expected = [(doc_id, encode(text or "")) for doc_id, text in rows]
    assert to_multiset(encoded.collect()) == to_multiset(
        (doc_id, len(ids), ids, True) for doc_id, ids in expected
    )
    assert to_multiset(decode_documents(encoded, path).collect()) == to_multiset(
        (doc_id, (text or "").encode()) for doc_id, text in rows
    )


def test_encoder_uses_token_unreachable_by_merges(spark, tmp_path):
    tokens = [*(bytes([byte]) for byte in range(256)), b"abc"]
    ranks_path = tmp_path / "ranks"
    ranks_path.write_bytes(
        b"".join(
            b"%b %d\n" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    ids = (
        encode_documents(documents(spark, [(1, "abc.abcd")]), str(ranks_path))
        .first()
        .ids
    )
    assert (
        ids
        == load_tiktoken_encoding(str(ranks_path)).encode_ordinary("abc.abcd")
        == [256, *b".abcd"]
    )


def test_null_ids_decode_to_empty_bytes(spark):
    encoded = spark.createDataFrame(
        [(1, None), (2, [None, 64])], "doc_id bigint, ids array<int>"
    )
    assert dict(decode_documents(encoded).collect()) == {1: b"", 2: b"a"}


def test_sample_corpus_digests_match_reference(spark, sample_dir):
    encode = load_tiktoken_encoding().encode_ordinary
    expected = []
    for row in read_corpus_table(spark, sample_dir, "documents").collect():
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (pack_token_ids(encode(row.text)), row.text.encode())
        )
        expected.append((row.doc_id, len(encode(row.text)), *digests))
    assert to_multiset(queries.byte_bpe(spark, sample_dir).collect()) == to_multiset(
        expected
    )


def allocate_tokens(token_spans, sections, policy):
    """Return per-section token counts, then the counts of tokens that overlap multiple sections and no section."""
    counts = [0] * len(sections)
    n_crossing = 0
    n_outside = 0
    for start, end in token_spans:
        overlaps = {
            i: min(end, high) - max(start, low)
            for i, (_, low, high) in enumerate(sections)
        }
        overlaps = {i: overlap for i, overlap in overlaps.items() if overlap > 0}
        n_crossing = n_crossing + (len(overlaps) > 1)
        n_outside = n_outside + (not overlaps)
        for i, overlap in overlaps.items():
            counts[i] += {
                BoundaryPolicy.FIRST: i == min(overlaps),
                BoundaryPolicy.LAST: i == max(overlaps),
                BoundaryPolicy.LARGEST_OVERLAP: i == max(overlaps, key=overlaps.get),
                BoundaryPolicy.PROPORTIONAL: overlap / sum(overlaps.values()),
            }[policy]
    return [*counts, n_crossing, n_outside]


@pytest.mark.parametrize("rule", BoundaryPolicy)
def test_token_allocation_matches_reference_tokenizer_offsets(
    spark, rows, encode_whole, rule
):
    rng = random.Random(1)
    texts = [text for _, text in rows[:400]]
    spans = [
        [("any", rng.randrange(-2, 12), rng.randrange(20)) for _ in range(n % 4)]
        for n in range(400)
    ]
    docs = documents(
        spark,
        list(zip(range(400), texts, spans)),
        f"doc_id bigint, text string, parts {SPANS_TYPE}",
    )
    result = count_tokens(docs, F.col("parts"), rule).orderBy("doc_id").collect()
    for row, text, doc_spans in zip(result, texts, spans, strict=True):
        offsets = encode_whole(text).offsets
        assert row.n_tokens == len(offsets)
        counts = [
            *(section.n_tokens for section in row.sections),
            row.n_crossing,
            row.n_outside,
        ]
        assert counts == pytest.approx(allocate_tokens(offsets, doc_spans, rule))


def test_sentences_cover_text_and_token_counts_sum_to_total(spark, rows):
    counts = count_tokens(
        documents(spark, [*rows, (-1, "It is 3.5 m. Really?\n\nYes")]), SENTENCE_END
    ).collect()
    assert len(counts) == len(rows) + 1
    assert all(
        row.n_outside == 0
        and sum(section.n_tokens for section in row.sections) == row.n_tokens
        for row in counts
    )
    (example,) = (row for row in counts if row.doc_id == -1)
    assert [section[1:] for section in example.sections] == [
        (0, 13, 7),
        (13, 22, 4),
        (22, 25, 1),
    ]
    assert example.n_crossing == 1


def test_field_tokens_are_counted_in_concatenated_text(spark):
    records = spark.createDataFrame(
        [(1, "foot", None, "ball game")],
        "doc_id bigint, a string, b string, text string",
    )
    (row,) = count_tokens(
        join_fields(records, ["a", "b", "text"], ""), F.col("sections"), "proportional"
    ).collect()
    assert [(section.name, section.n_tokens) for section in row.sections] == [
        ("a", 0.5),
        ("b", 0),
        ("text", 1.5),
    ]


def test_null_sections_get_no_tokens(spark):
    rows = [
        (1, "two words", None),
        (2, "two words", [None, ("a", None, 9), ("b", 0, None), (None, 0, 3)]),
    ]
    docs = spark.createDataFrame(
        rows, f"doc_id bigint, text string, parts {SPANS_TYPE}"
    ).coalesce(1)
    counts = count_tokens(docs, F.col("parts")).select(
        "doc_id", "n_outside", "sections.n_tokens"
    )
    assert to_multiset(counts.collect()) == to_multiset(
        [(1, 2, []), (2, 1, [0, 0, 0, 1])]
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            documents(spark, []), tokenizer_path=get_tokenizer_path("word_bpe_49k.json")
        )


@settings(deadline=None)
@given(st.lists(st.integers(0, 3), max_size=60), st.integers(1, 9), st.data())
def test_grammar_expands_any_range_to_original_ids(ids, repeats, data):
    ids = ids * repeats
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert re_pair(np.array(ids, "<u4")).expand(start, stop).tolist() == ids[start:stop]


@pytest.mark.parametrize("unit", [[7], list(range(100))])
def test_repeated_sequences_compress_to_nested_rules(unit):
    grammar = re_pair(np.array(unit * 1000, "<u4"))
    assert len(grammar.sequence) < 20 and len(grammar.lefts) < len(unit) + 30
    assert grammar.lengths.max() > 100 * len(unit)


def test_token_files_store_documents_in_order_and_support_random_access(
    spark, rows, encode_whole, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    path = str(tmp_path / "tokens")
    write_token_files(documents(spark, rows[::-1]), path, end_id=2, shard_bytes=500)
    encoded = sorted(
        (doc_id, [*encode_whole(text).ids, 2])
        for doc_id, text in rows
        if doc_id is not None
    )
    starts = accumulate((len(ids) for _, ids in encoded), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids)), pack_token_ids(ids))
        for (doc_id, ids), start in zip(encoded, starts)
    ]
    assert to_multiset(read_token_files(spark, path).collect()) == to_multiset(expected)

    stream = [token for _, ids in encoded for token in ids]
    for start, stop in [
        (0, 1),
        (9, 9),
        (20_000, 20_010),
        (len(stream) - 5000, len(stream) + 5),
    ]:
        chunks = sorted(read_token_range(spark, path, start, stop).collect())
        assert [token for chunk in chunks for token in chunk.ids] == stream[start:stop]


def test_short_range_read_skips_grammars_in_other_files(
    spark, encode_whole, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    path = str(tmp_path / "tokens")
    texts = [generate_text(100, seed) for seed in range(80)]
    write_token_files(
        documents(spark, list(enumerate(texts))), path, end_id=2, shard_bytes=1
    )
    stream = [token for text in texts for token in (*encode_whole(text).ids, 2)]
    start = len(stream) * 9 // 16
    result = read_token_range(spark, path, start, start + 5)
    assert [
        token for chunk in sorted(result.collect()) for token in chunk.ids
    ] == stream[start : start + 5]
    assert 0 < count_scanned_rows(result, "sequence") <= len(texts) / 5
    assert read_token_range(spark, path, len(stream), len(stream) + 5).collect() == []


def test_duplicate_documents_compress_well(spark, encode_whole, tmp_path):
    text = generate_text(2000, seed=3)
    write_token_files(
        documents(spark, [(doc_id, text) for doc_id in range(64)]),
        str(tmp_path / "tokens"),
        end_id=2,
    )
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*.parquet"))
        < 64 * len(encode_whole(text).ids) / 5
    )


def test_sample_corpus_checksums_match_reference(spark, sample_dir, encode_whole):
    expected, start = [], 0
    for row in (
        read_corpus_table(spark, sample_dir, "documents").orderBy("doc_id").collect()
    ):
        ids = [*encode_whole(row.text).ids, 2]
        expected.append((row.doc_id, start, len(ids), zlib.crc32(pack_token_ids(ids))))
        start += len(ids)
    assert to_multiset(queries.token_files(spark, sample_dir).collect()) == to_multiset(
        expected
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    empty = documents(spark, [])
    write_token_files(empty, str(tmp_path / "tokens"), end_id=2)
    assert read_token_files(spark, str(tmp_path / "tokens")).collect() == []
    assert (
        count_tokens(empty).collect()
        == decode_documents(encode_documents(empty)).collect()
        == []
    )


def test_compresses_shard_too_large_for_packed_sort():
    ids = np.tile(np.array([1 << 23, 5, 6], "<u4"), 50_000)
    grammar = re_pair(ids)
    assert len(grammar.sequence) < 20 and (grammar.expand(0, len(ids)) == ids).all()
