"""Byte-level BPE from a rank file, using a sentencepiece model built directly from the vocabulary.

Both algorithms merge the adjacent pair that forms the highest-priority token, taking the leftmost on a tie. A model
whose pieces are the tokens in a byte alphabet, scored by negative rank, with identity normalisation, therefore encodes
each pre-token exactly as rank-based BPE does. No training is needed.
"""

import base64
import codecs
import struct
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from storefolio.llm.batches import Ragged, cache_per_worker
from storefolio.llm.corpus import select_ids_and_texts
from storefolio.llm.encoders import (
    SPLIT_PATTERN,
    Encoder,
    byte_alphabet,
    read_tokenizer_file,
)

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

# Field numbers and enum values of the sentencepiece model protobuf.
MODEL_PIECE = 1
MODEL_TRAINER = 2
MODEL_NORMALIZER = 3
PIECE_TEXT = 1
PIECE_SCORE = 2
PIECE_TYPE = 3
UNKNOWN_TYPE = 2
TRAINER_MODEL_TYPE, BPE_TYPE = 3, 2
NORMALIZER_NAME = 1
ADD_DUMMY_PREFIX = 3
REMOVE_EXTRA_WHITESPACES = 4
ESCAPE_WHITESPACES = 5


def read_ranks(path: str | None = None) -> list[bytes]:
    """Read a rank file (one base64 token and its rank per line) and return the tokens in rank order."""
    lines = read_tokenizer_file(path, DEFAULT_RANKS).splitlines()
    by_rank = {
        int(rank): base64.b64decode(token)
        for token, rank in (line.split() for line in lines if line)
    }
    if (
        by_rank.keys() != set(range(len(by_rank)))
        or sum(len(token) == 1 for token in by_rank.values()) != 256
    ):
        raise ValueError(
            "Ranks must count from 0 without gaps, and every byte must be a token"
        )
    return [by_rank[rank] for rank in range(len(by_rank))]


def build_sentencepiece_model(tokens: Sequence[bytes]) -> bytes:
    """Build a serialised BPE model in which each token's id is its rank. The unknown piece is last and never used."""
    alphabet = byte_alphabet()
    # The format forbids empty pieces. A space is a safe placeholder: it is not in the alphabet, so it never matches.
    texts = (token.decode("latin-1").translate(alphabet) or " " for token in tokens)
    pieces = [
        {PIECE_TEXT: text.encode(), PIECE_SCORE: float(-rank)}
        for rank, text in enumerate(texts)
    ]
    pieces.append({PIECE_TEXT: b"<no piece>", PIECE_TYPE: UNKNOWN_TYPE})
    normalizer = {
        NORMALIZER_NAME: b"identity",
        ADD_DUMMY_PREFIX: 0,
        REMOVE_EXTRA_WHITESPACES: 0,
        ESCAPE_WHITESPACES: 0,
    }
    settings = {
        MODEL_TRAINER: _encode_message({TRAINER_MODEL_TYPE: BPE_TYPE}),
        MODEL_NORMALIZER: _encode_message(normalizer),
    }
    return b"".join(
        _encode_message({MODEL_PIECE: _encode_message(piece)}) for piece in pieces
    ) + _encode_message(settings)


def sentencepiece_encoder(
    spark: SparkSession, ranks_path: str | None = None
) -> Callable[[], Encoder]:
    """Return a function that tasks call to get the encoder for a rank file, cached per worker."""
    return cache_per_worker(
        spark, _load_model, build_sentencepiece_model(read_ranks(ranks_path))
    )


def encode_documents(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, the token ``ids`` and ``is_lossless`` (whether they decode back to the text).

    No special tokens are used. Each row is encoded in full and independently, including duplicate rows and rows with
    a null id. A null text yields no tokens. Other columns are not read.
    """
    get_encoder = sentencepiece_encoder(docs.sparkSession, ranks_path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, ids in get_encoder().encode_slices(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": np.diff(ids.offsets),
                    "ids": ids.to_arrow(pa.int32()),
                    "is_lossless": pc.equal(
                        get_encoder().decode(ids), batch["text"].cast(pa.large_binary())
                    ),
                }
            )

    return select_ids_and_texts(docs).mapInArrow(
        encode, "doc_id bigint, n_tokens bigint, ids array<int>, is_lossless boolean"
    )


def decode_documents(encoded: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Return ``doc_id`` and the ``decoded`` bytes of each ``ids`` array. Nulls yield no bytes; unknown ids raise."""
    get_encoder = sentencepiece_encoder(encoded.sparkSession, ranks_path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            decoded = get_encoder().decode(Ragged.from_arrow(batch["ids"]))
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "decoded": decoded.cast(pa.binary())}
            )

    token_ids = encoded.select(
        F.col("doc_id").cast("bigint"), F.array_compact("ids").alias("ids")
    )
    return token_ids.mapInArrow(decode, "doc_id bigint, decoded binary")


def round_trip(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Encode documents as ``encode_documents`` does and decode them in the same pass.

    Returns ``doc_id``, ``packed_ids`` (little-endian unsigned 32-bit integers) and the bytes ``decoded`` from them.
    """
    get_encoder = sentencepiece_encoder(docs.sparkSession, ranks_path)

    def encode_and_decode(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, ids in get_encoder().encode_slices(batches):
            packed = pa.array([token_ids.tobytes() for token_ids in ids], pa.binary())
            decoded = get_encoder().decode(ids).cast(pa.binary())
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "packed_ids": packed, "decoded": decoded}
            )

    return select_ids_and_texts(docs).mapInArrow(
        encode_and_decode, "doc_id bigint, packed_ids binary, decoded binary"
    )


def _load_model(model: bytes) -> Encoder:
    processor = SentencePieceProcessor(model_proto=model)
    pieces = [
        piece.strip(" ")
        for piece in processor.id_to_piece(list(range(processor.unk_id())))
    ]
    ranks = {piece: rank for rank, piece in enumerate(pieces)}
    split = regex.compile(SPLIT_PATTERN).findall
    alphabet = byte_alphabet()

    def encode_text(text: str) -> Iterator[int]:
        pre_tokens = [
            codecs.charmap_decode(match.encode(), "strict", alphabet)[0]
            for match in split(text)
        ]
        encoded = zip(pre_tokens, processor.encode(pre_tokens, num_threads=1))
        # A pre-token in the vocabulary encodes to a single token, even if no sequence of merges produces it.
        return chain.from_iterable(
            [ranks[pre_token]] if len(ids) > 1 and pre_token in ranks else ids
            for pre_token, ids in encoded
        )

    return Encoder(encode_text, pieces)


def _encode_message(fields: dict[int, int | float | bytes]) -> bytes:
    parts = []
    for field_number, value in fields.items():
        if isinstance(value, bytes):
            parts += (
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(value)),
                value,
            )
        elif isinstance(value, float):
            parts += _encode_varint(field_number << 3 | 5), struct.pack("<f", value)
        else:
            parts += _encode_varint(field_number << 3), _encode_varint(value)
    return b"".join(parts)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )
