"""PII detection with strict regex patterns, plus a conditional random field (CRF) over word shapes.

The patterns match well-formed values. The CRF tagger adds malformed or obfuscated ones, such as a phone number without
its country code, a mistyped card number or an email address written with "[at]".
"""

import re
import string
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storefolio.llm.batches import (
    Ragged,
    to_ragged_bytes,
    to_binary_array,
    slice_text_batches,
)
from storefolio.llm.corpus import select_ids_and_texts
from storefolio.llm.crf import LinearChainCRF, TokenSequences, fit_crf
from storefolio.llm.pii_examples import generate_example_table

MAX_TRAINING_ROWS = 5000


def passes_luhn(digits: str) -> bool:
    """Return whether a card number passes the Luhn checksum."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


# The regex and validator for each PII kind. The lookbehinds do not affect the matches: they prevent a failed
# attempt from being retried at every character of a long run.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
VALIDATORS = {
    "email": lambda value: True,
    "ip": lambda value: all(float(octet) <= 255 for octet in value.split(".")),
    "card": lambda value: 16 <= len(_digits(value)) <= 19
    and passes_luhn(_digits(value)),
    "phone": lambda value: 8 <= len(_digits(value)) <= 15,
}
KINDS = tuple(PATTERNS)

# Word shapes map lowercase and non-ASCII letters to x, uppercase letters to X and digits to d; punctuation is kept.
BYTE_TO_SHAPE = bytes.maketrans(
    (
        string.ascii_lowercase + string.ascii_uppercase + string.digits + "\t\v\f\r"
    ).encode()
    + bytes(range(128, 256)),
    b"x" * 26 + b"X" * 26 + b"d" * 10 + b" " * 4 + b"x" * 128,
)
# Matches the core of a word shape, which excludes leading and trailing punctuation.
SHAPE_CORE_PATTERN = re.compile(r"(?:\+(?=d)|\((?=d+\)))?[xXd](?:.*[xXd])?|$")
SENTENCE_END = re.compile(r"\n|[.!?] ")
N_SHAPE_FEATURES = 6

SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "by_pattern": pa.bool_(),
        }
    )
)
SPANS_SCHEMA = "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"


class Span(NamedTuple):
    """A PII span from code point ``start`` (inclusive) to ``end`` (exclusive)."""

    kind: str
    start: int
    end: int
    by_pattern: bool


class ShapedWords:
    """The words of a concatenated batch of texts, including trailing whitespace, with dictionary-encoded shapes."""

    def __init__(self, texts: pa.Array):
        self.text = to_ragged_bytes(texts)
        shape_bytes = np.frombuffer(
            self.text.values.tobytes().translate(BYTE_TO_SHAPE), np.uint8
        )
        is_start = np.zeros(len(shape_bytes) + 1, bool)
        is_start[1:-1] = (shape_bytes[:-1] <= ord(" ")) & (shape_bytes[1:] > ord(" "))
        is_start[self.text.offsets] = True
        self.starts = np.flatnonzero(is_start)
        encoded = to_binary_array(shape_bytes, self.starts).dictionary_encode()
        self.types = encoded.indices.to_numpy()
        self.shapes = encoded.dictionary.cast(pa.string()).to_pylist()

    def chains(self, vocabulary: Mapping[str, int]) -> TokenSequences:
        """Build one CRF sequence per sentence. Feature 0 is out-of-vocabulary and 1 is sentence boundary padding."""
        features = [
            [vocabulary.get(name, 0) for name in shape_features(shape)]
            for shape in self.shapes
        ]
        ends_sentence = np.array(
            [bool(SENTENCE_END.search(shape)) for shape in self.shapes], bool
        )
        is_boundary = np.append(True, ends_sentence[self.types])
        is_boundary[np.searchsorted(self.starts, self.text.offsets)] = True
        return TokenSequences(
            Ragged(self.types, np.flatnonzero(is_boundary)),
            np.array([*features, [1] * N_SHAPE_FEATURES]),
        )

    def cores(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each given word's text index and the (start, end) code point offsets of its core in that text."""
        core_spans = np.array(
            [SHAPE_CORE_PATTERN.search(shape).span() for shape in self.shapes], np.int64
        ).reshape(-1, 2)
        text_indices = (
            np.searchsorted(self.text.offsets, self.starts[word_indices], side="right")
            - 1
        )
        offsets = np.column_stack(
            (
                self.text.offsets[text_indices],
                self.starts[word_indices, None] + core_spans[self.types[word_indices]],
            )
        )
        offsets -= np.searchsorted(
            np.flatnonzero(self.text.values & 0xC0 == 0x80), offsets
        )
        return text_indices, offsets[:, 1:] - offsets[:, :1]


@dataclass(frozen=True)
class Tagger:
    """A trained BIO tagger. Tag 0 is outside, ``2k + 1`` begins a span of ``kinds[k]`` and ``2k + 2`` continues it."""

    kinds: tuple[str, ...]
    vocabulary: Mapping[str, int]
    model: LinearChainCRF

    def spans(self, texts: pa.Array) -> list[list[Span]]:
        """Predict the PII spans in each text."""
        words = ShapedWords(texts)
        spans_by_text = [[] for _ in range(len(texts))]
        tags = self.model.viterbi(words.chains(self.vocabulary))
        tagged_indices = np.flatnonzero(tags)
        text_indices, core_spans = words.cores(tagged_indices)
        for word_idx, text_idx, (start, end) in zip(
            tagged_indices, text_indices, core_spans.tolist()
        ):
            kind = self.kinds[(tags[word_idx] - 1) // 2]
            text_spans = spans_by_text[text_idx]
            if (
                tags[word_idx] % 2 == 0
                and tags[word_idx - 1]
                and text_spans
                and text_spans[-1].kind == kind
            ):
                text_spans[-1] = text_spans[-1]._replace(
                    end=end if start < end else text_spans[-1].end
                )
            elif start < end:
                text_spans.append(Span(kind, start, end, False))
        return spans_by_text


def shape_features(shape: str) -> tuple[str, ...]:
    """Extract fine-to-coarse features from a word shape, so that an unseen shape still has known features."""
    match = SHAPE_CORE_PATTERN.search(shape)
    core = match[0]
    letter_flag = "x" * ("x" in match[0].lower())
    punctuation = re.sub("[xXd]", "", core)
    return (
        "digits in place " + re.sub(r"([xX])\1+", r"\1", core),
        "runs " + re.sub(r"(.)\1+", r"\1", core.lower()),
        f"digit count {min(core.count('d'), 20)}{letter_flag}",
        f"marks {punctuation}{letter_flag}",
        f"kinds of mark {''.join(sorted(set(punctuation)))}{letter_flag}",
        f"between {shape[: match.start()].strip()[-1:]} {shape[match.end() :].strip()[:1]}",
    )


def train_tagger(labelled_df: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Tagger:
    """Train a tagger on short ``text`` values labelled with ``spans`` of (kind, start, end). Any kinds are allowed.

    At most ``max_rows`` rows are sampled by hash. Rows with null text and spans containing a null are ignored.
    Training data without spans produces a tagger that detects nothing.
    """
    valid_df = labelled_df.select("text", "spans").dropna(subset="text")
    rows = valid_df.orderBy(F.xxhash64("text", "spans")).limit(max_rows).collect()
    spans = [
        [span for span in row.spans or [] if span and None not in tuple(span)]
        for row in rows
    ]
    kinds = tuple(sorted({span.kind for text_spans in spans for span in text_spans}))
    words = ShapedWords(pa.array([row.text for row in rows], pa.string()))
    tags = np.zeros(len(words.types), np.int64)
    text_indices, core_spans = words.cores(np.arange(len(tags)))
    for text_idx, text_spans in enumerate(spans):
        word_indices = np.arange(
            *np.searchsorted(text_indices, [text_idx, text_idx + 1])
        )
        for span in text_spans:
            span_words = word_indices[
                (core_spans[word_indices, 0] < span.end)
                & (core_spans[word_indices, 1] > span.start)
            ]
            tags[span_words] = (
                2 * kinds.index(span.kind) + 1 + (np.arange(len(span_words)) > 0)
            )
    feature_names = sorted(
        {name for shape in words.shapes for name in shape_features(shape)}
    )
    vocabulary = {
        name: feature_id for feature_id, name in enumerate(feature_names, start=2)
    }
    model = fit_crf(
        words.chains(vocabulary),
        tags,
        n_features=len(feature_names) + 2,
        n_tags=2 * len(kinds) + 1,
    )
    return Tagger(kinds, vocabulary, model)


def find_pattern_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping regex matches for each PII kind, dropping those that fail validation."""
    if not any(char in text for char in "@0123456789"):
        return []
    matches = (
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in regex.finditer(pattern, text)
    )
    return [
        Span(kind, *match.span(), True)
        for kind, match in matches
        if VALIDATORS[kind](match[0])
    ]


def find_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` of each full text, in code points, sorted by ``KINDS`` order, then start.

    All regex spans are kept; a tagger span is added only if it overlaps none of them. The default tagger is trained
    on ``generate_example_table``. Rows are processed independently, including duplicates and rows with null ids. Null
    text has no spans. Other columns are not read.
    """
    tagger = tagger or train_tagger(generate_example_table(docs.sparkSession))

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            spans = pa.array(_find_all_spans(tagger, batch["text"]), SPANS_TYPE)
            yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans})

    return select_ids_and_texts(docs).mapInArrow(find_spans, SPANS_SCHEMA)


def redact_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Return ``doc_id`` and ``text`` with each ``find_personal_data`` span masked as ``<KIND>``; null becomes empty."""
    tagger = tagger or train_tagger(generate_example_table(docs.sparkSession))

    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            texts = map(
                _redact_spans,
                batch["text"].to_pylist(),
                _find_all_spans(tagger, batch["text"]),
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "text": pa.array(texts, pa.string())}
            )

    return select_ids_and_texts(docs).mapInArrow(redact, "doc_id bigint, text string")


def _find_all_spans(tagger: Tagger, texts: pa.Array) -> list[list[Span]]:
    kind_order = (*KINDS, *tagger.kinds)
    spans_by_text = []
    for text, predicted_spans in zip(texts.to_pylist(), tagger.spans(texts)):
        spans, is_matched = find_pattern_spans(text), np.zeros(len(text), bool)
        for span in spans:
            is_matched[span.start : span.end] = True
        spans += (
            span
            for span in predicted_spans
            if not is_matched[span.start : span.end].any()
        )
        spans_by_text.append(
            sorted(spans, key=lambda span: (kind_order.index(span.kind), span.start))
        )
    return spans_by_text


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= cursor:
            parts += text[cursor : span.start], f"<{span.kind.upper()}>"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
