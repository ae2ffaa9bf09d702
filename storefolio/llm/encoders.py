"""Byte-level BPE encoding of whole texts, passing each distinct word to the library at most once per batch.

Regardless of context, the split pattern starts a new match after a run of letters and at the last whitespace before a
word. Splitting a text at these boundaries and encoding each part yields exactly the same ids as encoding it whole.
"""

import json
import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from storefolio.llm.batches import (
    SLICE_BYTES,
    Ragged,
    to_ragged_bytes,
    to_binary_array,
    lengths_to_offsets,
    cache_per_worker,
    slice_text_batches,
)

# Pre-tokenization pattern: byte-level BPE encodes each match separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID_TYPE = np.dtype("<u4")
SPACE, LINE_FEED = 0x20, 0x0A

# Lookup table of the leading UTF-8 bytes of control characters and all whitespace.
MAY_START_WHITESPACE = np.isin(
    np.arange(256), [*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)

# Larger batches have a lower proportion of distinct words, but encoding needs about 15 times the batch size in memory.
BATCH_BYTES = 2 << 20
WORDS_PER_TEXT = 256
# Size limit of the per-worker cache of words and their ids. It keeps the first words seen, which are mostly common.
MEMORY_BYTES = 16 << 20


def byte_alphabet() -> str:
    """Return the standard byte alphabet: visible bytes map to themselves, the rest to code points from U+0100 up."""
    spare_code_points = iter(range(0x100, 0x200))
    return "".join(
        chr(
            byte
            if chr(byte).isprintable() and byte != SPACE
            else next(spare_code_points)
        )
        for byte in range(256)
    )


def read_tokenizer_file(path: str | None, default_name: str) -> bytes:
    """Read the file at ``path``, defaulting to ``default_name`` in the ``TOKENIZER_DIR`` directory."""
    return (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], default_name)
    ).read_bytes()


class Encoder:
    """Encodes texts to token ids with the library call ``encode_text``, and decodes ids to bytes using ``pieces``."""

    def __init__(
        self, encode_text: Callable[[str], Iterable[int]], pieces: Sequence[str]
    ):
        char_to_byte = {
            ord(character): byte for byte, character in enumerate(byte_alphabet())
        }
        self._encode_text = encode_text
        self._tokens = pa.array(
            [piece.translate(char_to_byte).encode("latin-1") for piece in pieces],
            pa.large_binary(),
        )
        self._token_lengths = np.diff(to_ragged_bytes(self._tokens).offsets)
        self._known_words = self._known_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        text_bytes = to_ragged_bytes(texts)
        boundaries = _find_word_starts(text_bytes)
        words = to_binary_array(text_bytes.values, boundaries).dictionary_encode()
        packed = to_ragged_bytes(self._packed_ids(words.dictionary).take(words.indices))
        offsets = (
            packed.offsets[np.searchsorted(boundaries, text_bytes.offsets)]
            // ID_TYPE.itemsize
        )
        return Ragged(packed.values.view(ID_TYPE), offsets)

    def encode_slices(
        self, batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
    ) -> Iterator[tuple[pa.RecordBatch, Ragged]]:
        """Yield row slices of about ``slice_bytes`` bytes of ``text``, each paired with its token ids."""
        for batch in slice_text_batches(batches, max(slice_bytes, BATCH_BYTES)):
            ids, row_offset = self.encode(batch["text"]), 0
            for batch_slice in slice_text_batches([batch], slice_bytes):
                yield batch_slice, ids.slice(
                    row_offset, row_offset + batch_slice.num_rows
                )
                row_offset += batch_slice.num_rows
            pa.default_memory_pool().release_unused()

    def decode(self, ids: Ragged) -> pa.Array:
        """Decode each list of token ids to bytes."""
        tokens = to_ragged_bytes(self._tokens.take(ids.values))
        return to_binary_array(tokens.values, tokens.offsets[ids.offsets])

    def byte_offsets(self, ids: np.ndarray) -> np.ndarray:
        """Return each token's start offset in the decoded bytes, followed by the end offset of the last token."""
        return lengths_to_offsets(self._token_lengths.take(ids))

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word, using the cache where possible. ``words`` must be distinct."""
        indices = pc.index_in(self._known_words, words)
        is_new = np.ones(len(words), bool)
        is_new[indices.drop_null().to_numpy()] = False
        new_words = words.filter(is_new)
        cached_ids = self._known_ids.filter(indices.is_valid())
        new_ids = self._encode_words(to_ragged_bytes(new_words))
        if self._known_words.nbytes + self._known_ids.nbytes < MEMORY_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        order = np.argsort(np.append(indices.drop_null(), np.flatnonzero(is_new)))
        return pa.concat_arrays([cached_ids, new_ids]).take(order)

    def _encode_words(self, words: Ragged) -> pa.Array:
        """Encode words, concatenating those with a leading space to avoid most library calls."""
        starts = words.offsets[:-1]
        second_bytes = words.values[np.minimum(starts + 1, words.offsets[1:] - 1)]
        is_text_start = (words.values[starts] != SPACE) | MAY_START_WHITESPACE[
            second_bytes
        ]
        is_text_start[::WORDS_PER_TEXT] = True
        texts = to_binary_array(
            words.values, np.append(starts[is_text_start], len(words.values))
        ).to_pylist()
        ids = np.fromiter(
            chain.from_iterable(self._encode_text(text.decode()) for text in texts),
            ID_TYPE,
        )
        return to_binary_array(
            ids.view(np.uint8),
            np.searchsorted(self.byte_offsets(ids), words.offsets) * ID_TYPE.itemsize,
        )


def tokenizers_encoder(
    spark: SparkSession, path: str | None = None
) -> Callable[[], Encoder]:
    """Return a per-worker encoder loader for a ``tokenizers`` JSON file. Special tokens are encoded as plain text."""
    definition = read_tokenizer_file(path, DEFAULT_TOKENIZER).decode()
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    uses_standard_split = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    has_added_words = any(
        not token["special"] for token in config.get("added_tokens", [])
    )
    if (
        not uses_standard_split
        or pre_tokenizer.get("add_prefix_space")
        or config.get("normalizer")
        or has_added_words
    ):
        raise ValueError(
            "The tokenizer must be byte-level, without a normalizer, a prefix space or added words"
        )
    return cache_per_worker(spark, _load_tokenizer, definition)


def _load_tokenizer(definition: str) -> Encoder:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_text(text: str) -> list[int]:
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    vocab_size = tokenizer.get_vocab_size(with_added_tokens=False)
    return Encoder(
        encode_text,
        [tokenizer.id_to_token(token_id) or "" for token_id in range(vocab_size)],
    )


def _find_word_starts(text_bytes: Ragged) -> np.ndarray:
    """Return the offsets of text boundaries and of split-pattern match starts detectable from ASCII bytes alone."""
    data = text_bytes.values
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_bytes.offsets] = True
    whitespace_idx = np.flatnonzero((data[:-1] == SPACE) | (data[:-1] == LINE_FEED))
    last_whitespace_idx = whitespace_idx[
        ~(
            MAY_START_WHITESPACE[data[whitespace_idx + 1]]
            | is_boundary[whitespace_idx + 1]
        )
    ]
    is_boundary[last_whitespace_idx] = True
    # A space belongs to the following word, whereas a line feed is a separate match.
    is_boundary[last_whitespace_idx[data[last_whitespace_idx] == LINE_FEED] + 1] = True
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    return np.flatnonzero(is_boundary)
