"""Token counts per field or section, from a single tokenization of the whole document.

Tokenizing each section separately would count tokens that the model never sees, because tokens can cross section
boundaries. Instead, each token is mapped to its character span, the spans are joined to the sections they overlap, and
tokens that cross a boundary are allocated by an explicit policy.
"""

import re
from collections.abc import Iterator, Sequence
from enum import StrEnum

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storefolio.llm.batches import (
    Ragged,
    to_ragged_bytes,
    lengths_to_offsets,
    concat_ranges,
)
from storefolio.llm.corpus import select_ids_and_texts, or_empty
from storefolio.llm.encoders import tokenizers_encoder

# Section delimiter patterns. A delimiter belongs to the section it terminates.
LINE_END = r"\n"
SENTENCE_END = r"[.!?\n](?:(?<=\n)|\s)\s*"

SPANS_TYPE = "array<struct<name: string, start: bigint, end: bigint>>"
COUNTS_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_crossing bigint, n_outside bigint, "
    "sections array<struct<name: string, start: bigint, end: bigint, n_tokens: double>>"
)


class BoundaryPolicy(StrEnum):
    """How to allocate a token that overlaps multiple sections. Sections are ranked in the order they are listed."""

    FIRST = "first"
    LAST = "last"
    LARGEST_OVERLAP = "largest_overlap"
    PROPORTIONAL = "proportional"


def join_fields(
    df: DataFrame, fields: Sequence[str], separator: str = "\n"
) -> DataFrame:
    """Return ``doc_id``, the fields concatenated with ``separator`` as ``text``, and their spans as ``sections``."""
    spans, start = [], F.lit(0)
    for field in fields:
        end = start + F.length(or_empty(field))
        spans.append(
            F.struct(F.lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    text = F.concat_ws(separator, *map(or_empty, fields))
    return df.select("doc_id", text.alias("text"), F.array(*spans).alias("sections"))


def count_tokens(
    docs: DataFrame,
    sections: Column | str = LINE_END,
    policy: BoundaryPolicy = BoundaryPolicy.LARGEST_OVERLAP,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Return each document's ``n_tokens``, and its ``sections`` with the number of tokens allocated to each.

    ``sections`` is either an array of (name, start, end) in code points, end exclusive, or a delimiter regex that
    splits the text into unnamed sections. ``n_crossing`` counts tokens that overlap multiple sections; these are
    allocated by ``policy``, with ties going to the first section. ``n_outside`` counts tokens that overlap no section;
    it and the section counts sum to ``n_tokens``. A token containing part of a character spans that whole character.

    Rows are processed independently, including duplicates and rows with null ids. Null text and null section arrays
    are treated as empty. Spans may overlap and are clipped to the text; a span that is null, has a null endpoint or
    ends before it starts gets no tokens. Other columns are not read.
    """
    encoder, policy = tokenizers_encoder(
        docs.sparkSession, tokenizer_path
    ), BoundaryPolicy(policy)
    pattern = re.compile(sections) if isinstance(sections, str) else None
    input_df = (
        select_ids_and_texts(docs)
        if pattern
        else select_ids_and_texts(docs, sections.cast(SPANS_TYPE).alias("sections"))
    )

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, token_ids in encoder().encode_slices(batches):
            spans = (
                _split_sections(pattern, batch["text"])
                if pattern
                else batch["sections"]
            )
            counts = _allocate_tokens(
                to_ragged_bytes(batch["text"]),
                token_ids,
                encoder().byte_offsets(token_ids.values),
                spans,
                policy,
            )
            yield pa.record_batch({"doc_id": batch["doc_id"], **counts})

    return input_df.mapInArrow(count_batch_tokens, COUNTS_SCHEMA)


def _split_sections(pattern: re.Pattern, texts: pa.Array) -> pa.ListArray:
    starts, ends, counts = [], [], []
    for text in texts.to_pylist():
        boundaries = list(
            dict.fromkeys(
                [0, *(match.end() for match in pattern.finditer(text)), len(text)]
            )
        )
        starts += boundaries[:-1]
        ends += boundaries[1:]
        counts.append(len(boundaries) - 1)
    columns = [
        pa.nulls(len(starts), pa.string()),
        pa.array(starts, pa.int64()),
        pa.array(ends, pa.int64()),
    ]
    return pa.ListArray.from_arrays(
        lengths_to_offsets(counts),
        pa.StructArray.from_arrays(columns, ["name", "start", "end"]),
    )


def _allocate_tokens(
    text: Ragged,
    token_ids: Ragged,
    byte_offsets: np.ndarray,
    spans: pa.ListArray,
    policy: BoundaryPolicy,
) -> dict:
    """Compute a batch's token counts with a single interval join over its concatenated texts."""
    char_offsets = lengths_to_offsets(text.values & 0xC0 != 0x80)
    token_starts = char_offsets[byte_offsets[:-1] + 1] - 1
    token_ends = char_offsets[byte_offsets[1:]]

    n_sections = pc.list_value_length(spans).fill_null(0).to_numpy()
    names, starts, ends = spans.flatten().flatten()
    text_offsets = char_offsets[text.offsets]
    text_starts = np.repeat(text_offsets[:-1], n_sections)
    text_lengths = np.repeat(np.diff(text_offsets), n_sections)
    section_starts = text_starts + np.clip(
        starts.fill_null(len(text.values)).to_numpy(), 0, text_lengths
    )
    section_ends = text_starts + np.clip(ends.fill_null(0).to_numpy(), 0, text_lengths)

    # Token starts and ends are both sorted, so the tokens overlapping a section form a contiguous range.
    first_tokens = np.searchsorted(token_ends, section_starts, side="right")
    n_overlapping = np.where(
        section_starts < section_ends,
        np.searchsorted(token_starts, section_ends) - first_tokens,
        0,
    )
    token_idx = concat_ranges(first_tokens, n_overlapping)
    section_idx = np.repeat(np.arange(len(section_starts)), n_overlapping)
    sections_per_token = np.bincount(token_idx, minlength=len(token_ids.values))
    is_crossing = sections_per_token[token_idx] > 1
    token_idx = token_idx[is_crossing]
    section_idx = section_idx[is_crossing]
    overlap = np.minimum(token_ends[token_idx], section_ends[section_idx]) - np.maximum(
        token_starts[token_idx], section_starts[section_idx]
    )
    overcount = np.bincount(
        section_idx,
        1 - _allocation_weights(token_idx, section_idx, overlap, policy),
        minlength=len(section_starts),
    )

    counts = pa.array(n_overlapping - overcount, pa.float64())
    section_structs = pa.StructArray.from_arrays(
        [names, starts, ends, counts], ["name", "start", "end", "n_tokens"]
    )
    return {
        "n_tokens": np.diff(token_ids.offsets),
        "n_crossing": _count_per_text(sections_per_token > 1, token_ids),
        "n_outside": _count_per_text(sections_per_token == 0, token_ids),
        "sections": pa.ListArray.from_arrays(
            lengths_to_offsets(n_sections), section_structs
        ),
    }


def _allocation_weights(
    token_idx: np.ndarray,
    section_idx: np.ndarray,
    overlap: np.ndarray,
    policy: BoundaryPolicy,
) -> np.ndarray:
    """Return the allocation weight of each (token, section) pair. Each token's weights sum to 1."""
    if policy == BoundaryPolicy.PROPORTIONAL:
        return overlap / np.bincount(token_idx, overlap)[token_idx]
    sort_key = {
        BoundaryPolicy.FIRST: section_idx,
        BoundaryPolicy.LAST: -section_idx,
        BoundaryPolicy.LARGEST_OVERLAP: -overlap,
    }[policy]
    order = np.lexsort((section_idx, sort_key, token_idx))
    weights = np.zeros(len(token_idx))
    weights[order[np.unique(token_idx[order], return_index=True)[1]]] = 1
    return weights


def _count_per_text(mask: np.ndarray, token_ids: Ragged) -> np.ndarray:
    return np.diff(np.searchsorted(np.flatnonzero(mask), token_ids.offsets))
