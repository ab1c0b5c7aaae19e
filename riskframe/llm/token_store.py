"""Ordered storage for a corpus of entropy-coded token ids, with parallel reads and random access.

A store is a directory of three tables. They are committed by Spark's writers, so task retries leave
no partial output and any file system is supported.

``frequencies``  the static frequency table used to encode every block
``blocks``       one row per block of whole documents: shard, offset, document index and rANS bytes
``shards``       each shard's start offset; written last, so it also marks the store as complete
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.llm.ragged import Ragged, lengths_to_offsets
from riskframe.llm.rans import FrequencyTable
from riskframe.llm.tokenizer import Tokenizer
from riskframe.llm.workers import (
    arrow_schema,
    map_texts,
    ship_package,
    slices,
    text_or_empty,
)
from riskframe.sources.files import ScratchSpace, join_path
from riskframe.sources.tables import read_parquet, small_table

BLOCK_TOKENS = 1 << 20
SHARD_TOKENS = 1 << 24
# Cap the shard count so the shard index is small enough to broadcast. Past this, shards get larger.
MAX_SHARDS = 200_000

_BLOCK_SCHEMA = "shard int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, coded binary"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
# Each row is a whole block. Small row groups keep shards splittable and limit reader memory use.
_BLOCK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "4",
}


def file_order_keys() -> list[Column]:
    """Return sort keys that reproduce the on-disk row order of a freshly read table."""
    return [
        F.input_file_name(),
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    ]


def _tokenize(
    docs: DataFrame, tokenizer: Tokenizer, eos_id: int, id_dtype: str
) -> DataFrame:
    def tokenize_batch(batch: pa.RecordBatch) -> dict:
        ids = tokenizer.encoder().encode(batch["text"])
        values = np.insert(ids.values.astype(id_dtype), ids.offsets[1:], eos_id)
        ids_with_eos = Ragged(values, lengths_to_offsets(ids.lengths + 1))
        passthrough = {name: batch[name] for name in ("place", "doc_id")}
        return passthrough | {
            "n_tokens": ids_with_eos.lengths,
            "ids": ids_with_eos.to_binary(),
        }

    key_type = docs.schema["place"].dataType.simpleString()
    return map_texts(
        docs,
        tokenize_batch,
        f"place {key_type}, doc_id long, n_tokens long, ids binary",
    )


def _count_ids(tokenized: DataFrame, vocab_size: int, id_dtype: str) -> np.ndarray:
    """Count each token id across the corpus, collecting one row per id to the driver."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in batches:
            for chunk in slices(batch, "ids"):
                counts += np.bincount(
                    Ragged.of_bytes(chunk["ids"], id_dtype).values, minlength=vocab_size
                )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    partial_counts = tokenized.select("ids").mapInArrow(
        count_partition, "id long, n long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _rebatch_into_blocks(
    batches: Iterator[pa.RecordBatch], block_tokens: int
) -> Iterator[pa.Table]:
    """Yield blocks of at most ``block_tokens`` tokens. A longer document gets its own block."""
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else []), batch]
        )
        while (offsets := lengths_to_offsets(buffer["n_tokens"].to_numpy()))[
            -1
        ] > block_tokens:
            n_rows = max(np.searchsorted(offsets, block_tokens, "right") - 1, 1)
            yield buffer.slice(0, n_rows)
            buffer = buffer.slice(n_rows)
    if buffer:
        yield buffer


def _compress_shards(
    sorted_docs: DataFrame, freq_table: FrequencyTable, id_dtype: str, block_tokens: int
) -> DataFrame:
    schema = arrow_schema(_BLOCK_SCHEMA)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for block_docs in _rebatch_into_blocks(batches, block_tokens):
            ids = Ragged.of_bytes(block_docs["ids"], id_dtype)
            block = {
                "shard": TaskContext.get().partitionId(),
                "offset": offset,
                "n_tokens": len(ids.values),
                "doc_ids": block_docs["doc_id"].to_pylist(),
                "lengths": ids.lengths,
                "coded": freq_table.encode(ids.values),
            }
            yield pa.RecordBatch.from_pylist([block], schema)
            offset += len(ids.values)

    return sorted_docs.select("doc_id", "n_tokens", "ids").mapInArrow(
        encode_shard, _BLOCK_SCHEMA
    )


def write_token_store(
    docs: DataFrame,
    tokenizer: Tokenizer,
    eos_id: int,
    path: str,
    order_by: Sequence[Column | str] = ("doc_id",),
    block_tokens: int = BLOCK_TOKENS,
) -> None:
    """Tokenize each full text, append ``eos_id``, and write a new store sorted by ``order_by``.

    Texts are tokenized once, map-side, so token ids are shuffled instead of text. Null or empty
    text yields only ``eos_id``. Every row is written, including duplicates and rows with a null
    ``doc_id``. The sort is ascending with nulls first, and ties are broken by ``doc_id`` and then
    token ids, so the order is deterministic. Other columns are ignored, and empty input produces
    an empty store. An existing store is never overwritten.
    """
    spark = docs.sparkSession
    vocab_size = max(tokenizer.encoder().size, eos_id + 1)
    id_dtype = "<u2" if vocab_size <= 1 << 16 else "<u4"
    keys = [F.col(key) if isinstance(key, str) else key for key in order_by]
    sort_key = F.struct(*(key.alias(f"key_{i}") for i, key in enumerate(keys)))
    keyed = docs.select(
        sort_key.alias("place"), F.col("doc_id").cast("long"), text_or_empty()
    )
    with ScratchSpace(spark, "token-ids") as scratch:
        tokenized = scratch.table(_tokenize(keyed, tokenizer, eos_id, id_dtype), "zstd")
        counts = _count_ids(tokenized, vocab_size, id_dtype)
        freq_table = FrequencyTable.of_counts(counts)
        metadata = [(tokenizer.version, eos_id, freq_table.frequencies.tolist())]
        small_table(
            spark,
            metadata,
            "tokenizer_version string, end_id long, frequencies array<long>",
        ).write.parquet(join_path(path, "frequencies"))
        parallelism = min(
            spark.sparkContext.defaultParallelism, counts.sum() / block_tokens
        )
        n_shards = min(
            math.ceil(max(counts.sum() / SHARD_TOKENS, parallelism, 1)), MAX_SHARDS
        )
        sorted_docs = tokenized.repartitionByRange(n_shards, "place", "doc_id")
        sorted_docs = sorted_docs.sortWithinPartitions("place", "doc_id", "ids")
        blocks = _compress_shards(sorted_docs, freq_table, id_dtype, block_tokens)
        blocks.write.options(**_BLOCK_FILE_OPTIONS).parquet(join_path(path, "blocks"))
    shard_sizes = (
        _blocks(spark, path).groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    )
    start = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    shard_sizes.select("shard", start.alias("shard_start")).write.parquet(
        join_path(path, "shards")
    )


def _blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(join_path(path, "blocks"))


def read_token_store(
    spark: SparkSession, path: str, min_start: int = 0, max_start: int = (1 << 63) - 1
) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids``, verifying checksums.

    ``start`` is the document's global token offset, and ``ids`` are little-endian unsigned 32-bit
    integers. Only documents that start in ``[min_start, max_start]`` are decoded, which is useful
    for resuming training. Corrupt data fails the read.
    """
    ship_package(spark)
    shards = read_parquet(spark, join_path(path, "shards"), "complete token store")
    metadata = read_parquet(
        spark, join_path(path, "frequencies"), "frequency table"
    ).first()
    freq_table = FrequencyTable(metadata.frequencies)
    schema = arrow_schema(_DOCUMENT_SCHEMA)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_struct_array()):
            offsets = lengths_to_offsets(block["lengths"].values.to_numpy())
            starts = block["start"].as_py() + offsets[:-1]
            low = np.searchsorted(starts, min_start)
            high = np.searchsorted(starts, max_start, "right")
            values = freq_table.decode(
                block["coded"].as_py(), int(offsets[low]), int(offsets[high])
            )
            ids = Ragged(
                values.astype("<u4", copy=False), offsets[low : high + 1] - offsets[low]
            )
            doc_ids = block["doc_ids"].values[low:high]
            yield pa.record_batch(
                [doc_ids, starts[low:high], ids.lengths, ids.to_binary()], schema
            )

    blocks = _blocks(spark, path).join(F.broadcast(shards), "shard")
    blocks = blocks.withColumn("start", F.col("shard_start") + F.col("offset"))
    overlapping = blocks.filter(
        (F.col("start") <= max_start) & (F.col("start") + F.col("n_tokens") > min_start)
    )
    return overlapping.select("start", "doc_ids", "lengths", "coded").mapInArrow(
        decode, _DOCUMENT_SCHEMA
    )
