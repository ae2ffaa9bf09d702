"""Store token ids compressed with a Re-Pair grammar per shard, with support for full scans and range reads.

A shard holds consecutive whole documents and is one row of ``SHARD_SCHEMA`` in a Parquet file, so that Spark commits
the files and a failed task leaves no partial output. ``part`` is the id of the partition that wrote the shard, and
``part_offset`` is its token offset within that partition. Each binary column is a Zstandard frame of byte-shuffled
little-endian integers (all first bytes, then all second bytes and so on):

- ``doc_ids`` (64 bits) and ``doc_lengths`` (32 bits) list the documents,
- ``lefts``, ``rights``, ``lengths`` and ``sequence`` (32 bits) are the rules, their expansion lengths and the
  compressed ids, as in ``Grammar``.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storefolio.llm.batches import Ragged, lengths_to_offsets
from storefolio.llm.corpus import select_ids_and_texts
from storefolio.llm.encoders import tokenizers_encoder
from storefolio.llm.grammar import Grammar, re_pair

SHARD_TEXT_BYTES = 1 << 20
GRAMMAR_ARRAYS = ("lefts", "rights", "lengths", "sequence")
SHARD_SCHEMA = (
    "part_offset bigint, n_tokens bigint, first_rule bigint, doc_ids binary, doc_lengths binary, "
    "lefts binary, rights binary, lengths binary, sequence binary"
)

# Rows are large, so the writer must check its buffer sizes after every row.
WRITER_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    shard_bytes: int = SHARD_TEXT_BYTES,
) -> None:
    """Tokenize each full text, append ``end_id``, and write the ids in ``doc_id`` order to the new directory ``path``.

    A shard covers about ``shard_bytes`` of text. A null text is treated as empty and stored as just ``end_id``. Rows
    with a null ``doc_id`` cannot be ordered and are dropped. Rows with duplicate ids are all written, ordered by
    text hash. Other columns are not read.
    """
    encoder = tokenizers_encoder(docs.sparkSession, tokenizer_path)

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        part_offset = 0
        for batch, encoded in encoder().encode_slices(batches, shard_bytes):
            token_ids = np.insert(encoded.values, encoded.offsets[1:], end_id)
            grammar = re_pair(token_ids)
            shard = {
                "part_offset": part_offset,
                "n_tokens": len(token_ids),
                "first_rule": grammar.first_rule,
                "doc_ids": _pack(batch["doc_id"].to_numpy(), "<i8"),
                "doc_lengths": _pack(np.diff(encoded.offsets) + 1),
                **{name: _pack(getattr(grammar, name)) for name in GRAMMAR_ARRAYS},
            }
            part_offset += len(token_ids)
            yield pa.RecordBatch.from_pylist([shard])

    # Identical rows can be in any order, so the source partition id salts the key to spread duplicates across tasks.
    salted = select_ids_and_texts(docs, F.spark_partition_id().alias("origin")).dropna(
        subset="doc_id"
    )
    sort_keys = ("doc_id", F.xxhash64("text"), "origin")
    sorted_docs = salted.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    shards = sorted_docs.mapInArrow(compress_partition, SHARD_SCHEMA).withColumn(
        "part", F.spark_partition_id()
    )
    shards.write.options(**WRITER_OPTIONS).parquet(path)


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Return ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``ids_crc32`` and ``packed_ids`` per document.

    The ids are little-endian unsigned 32-bit integers, and include the end id. If ``with_ids`` is false, they are
    decompressed only to compute the checksum and ``packed_ids`` is omitted.
    """

    def decompress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            ids = Ragged(
                _decode_grammar(shard).expand(0, shard["n_tokens"]),
                lengths_to_offsets(_unpack(shard["doc_lengths"])),
            )
            columns = {
                "doc_id": _unpack(shard["doc_ids"], "<i8"),
                "start": shard["start"] + ids.offsets[:-1],
                "n_tokens": np.diff(ids.offsets),
                "ids_crc32": list(map(zlib.crc32, ids)),
            }
            yield pa.record_batch(
                columns | {"packed_ids": [doc.tobytes() for doc in ids]}
                if with_ids
                else columns
            )

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint"
    return _read_shards_with_offsets(spark, path).mapInArrow(
        decompress_partition, f"{schema}, packed_ids binary" if with_ids else schema
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Return the token ids at corpus positions ``[start, stop)``, as one (``start``, ``ids``) row per shard.

    The overlapping shards are first located from token counts alone. Their bounds are then pushed down to the scan,
    so grammars are read only from the row groups that hold the range. Positions outside the corpus return no ids.
    """

    def decompress_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _iter_rows(batches):
            local_start = max(start - shard["start"], 0)
            local_stop = min(stop - shard["start"], shard["n_tokens"])
            ids = pa.array(
                [_decode_grammar(shard).expand(local_start, local_stop)],
                pa.list_(pa.int32()),
            )
            yield pa.record_batch({"start": [shard["start"] + local_start], "ids": ids})

    overlaps = F.greatest("start", F.lit(start)) < F.least(
        F.col("start") + F.col("n_tokens"), F.lit(stop)
    )
    shards = _read_shards_with_offsets(spark, path).where(overlaps)
    return shards.where(_shard_range_predicate(shards)).mapInArrow(
        decompress_range, "start bigint, ids array<int>"
    )


def _shard_range_predicate(shards: DataFrame) -> Column:
    """Build a Parquet pushdown predicate for the inclusive range from the first to the last of ``shards``."""
    part, offset = F.col("part"), F.col("part_offset")
    first, last = shards.select(
        F.min(F.struct(part, offset)), F.max(F.struct(part, offset))
    ).first()
    if first is None:
        return F.lit(False)
    lower_bound = (part > first.part) | (offset >= first.part_offset)
    upper_bound = (part < last.part) | (offset <= last.part_offset)
    return part.between(first.part, last.part) & lower_bound & upper_bound


def _read_shards_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read the shards and add their global ``start``. Partition offsets are broadcast to avoid shuffling the shards."""
    shards = spark.read.schema(f"{SHARD_SCHEMA}, part int").parquet(path)
    sizes = shards.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    offsets = sizes.select(
        "part",
        (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias(
            "part_start"
        ),
    )
    return shards.join(F.broadcast(offsets), "part").withColumn(
        "start", F.col("part_start") + F.col("part_offset")
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield from batch.slice(row_index, 1).to_pylist()


def _decode_grammar(shard: dict) -> Grammar:
    return Grammar(
        shard["first_rule"], *(_unpack(shard[name]) for name in GRAMMAR_ARRAYS)
    )


def _pack(values: np.ndarray, dtype: str = "<i4") -> bytes:
    byte_planes = (
        np.ascontiguousarray(values, dtype)
        .view(np.uint8)
        .reshape(-1, np.dtype(dtype).itemsize)
        .T
    )
    return zstandard.compress(byte_planes.tobytes(), 1)


def _unpack(frame: bytes, dtype: str = "<i4") -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(frame), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return np.stack(byte_planes, axis=1).view(dtype).ravel()
