"""Detect short benchmark items inside long documents using size-partitioned MinHash.

MinHash estimates the Jaccard index, which is tiny for an item inside a long document. So, as in
LSH Ensemble (Zhu, Nargesian, Pu and Miller, 2016), items are partitioned by size, and a containment
threshold becomes a Jaccard bound for each partition. Here the document sketches also depend on the
partition: for items of ``w`` to ``2 w`` shingles, documents are sketched in windows of ``w``.

If a document contains ``c`` of an item's ``s`` shingles, at any positions, then one hash function
gives the item and some window the same minimum with probability at least ``c / (s + w - 1)``. Each
partition uses enough hash functions to keep the false-negative rate below ``MISS_PROBABILITY``.
Every candidate is then verified by exact containment in the whole document's shingles.
"""

import math
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.joins import filter_by_keys
from riskframe.llm.ragged import (
    Ragged,
    lengths_to_offsets,
    concat_ranges,
    sorted_distinct,
)
from riskframe.llm.words import split_alphanumeric, hash_shingles
from riskframe.llm.workers import select_id_and_text, map_texts, text_or_empty
from riskframe.sources.files import materialize

MISS_PROBABILITY = 1e-9
# Approximate bytes of benchmark text per block. A block's index is about eight times this size.
BLOCK_BYTES = 8 << 20

_MATCH_SCHEMA = "doc_id long, item_id long, shared_shingles long, containment double"
_MAX_PREFILTER_BITS = 22


def _truncate_hashes(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(32)).astype(np.uint32)


@dataclass(frozen=True)
class _IndexPartition:
    """Inverted index of similarly sized items, with sorted (hash function index, MinHash) keys."""

    window: int
    multipliers: np.ndarray
    keys: np.ndarray
    items: Ragged
    sieve: np.ndarray

    @classmethod
    def of(
        cls, shingles: Ragged, item_indices: np.ndarray, window: int, percent: int
    ) -> Self:
        """Index the selected items with enough hash functions for the one least likely to match."""
        shingles = shingles.take(item_indices)
        p_match = (
            -(-shingles.lengths * percent // 100) / (shingles.lengths + window - 1)
        ).min()
        num_hashes = (
            math.ceil(math.log(MISS_PROBABILITY, 1 - p_match)) if p_match < 1 else 1
        )
        odd_ints = 1 | np.random.default_rng(0).integers(1 << 32, size=num_hashes)
        multipliers = odd_ints.astype(np.uint32)
        hashes = _truncate_hashes(shingles.values)
        minhashes = np.array(
            [
                np.minimum.reduceat(hashes * mult, shingles.offsets[:-1])
                for mult in multipliers
            ]
        )
        keys = (np.arange(num_hashes)[:, None] << 32 | minhashes).ravel()
        unique_keys, lengths = np.unique(keys, return_counts=True)
        items = Ragged(
            np.tile(item_indices, num_hashes)[np.argsort(keys)],
            lengths_to_offsets(lengths),
        )
        prefilter = np.zeros(
            1 << min((64 * len(keys)).bit_length(), _MAX_PREFILTER_BITS), bool
        )
        prefilter[minhashes & (len(prefilter) - 1)] = True
        return cls(window, multipliers, unique_keys, items, prefilter)

    def matching_keys(self, shingles: Ragged) -> Ragged:
        """Return, per document, the indices of ``keys`` that match any window's MinHash."""
        num_windows = -(-shingles.lengths // self.window)
        doc_indices = np.repeat(np.arange(len(shingles)), num_windows)
        starts = shingles.offsets[doc_indices] + self.window * concat_ranges(
            np.zeros_like(num_windows), num_windows
        )
        positions = np.minimum(
            starts + np.arange(self.window)[:, None],
            shingles.offsets[doc_indices + 1] - 1,
        )
        hashes = _truncate_hashes(shingles.values)[positions]
        hits = []
        for hash_idx, multiplier in enumerate(self.multipliers):
            minhashes = (hashes * multiplier).min(axis=0)
            candidates = np.flatnonzero(
                self.sieve.take(minhashes & (len(self.sieve) - 1))
            )
            keys = hash_idx << 32 | minhashes[candidates].astype(np.int64)
            key_indices = np.minimum(
                np.searchsorted(self.keys, keys), len(self.keys) - 1
            )
            hits.append(
                (doc_indices[candidates] * len(self.keys) + key_indices)[
                    self.keys[key_indices] == keys
                ]
            )
        doc_indices, key_indices = np.divmod(
            sorted_distinct(np.concatenate(hits)), len(self.keys)
        )
        return Ragged(
            key_indices,
            lengths_to_offsets(np.bincount(doc_indices, minlength=len(shingles))),
        )


class BenchmarkIndex:
    """Size-partitioned MinHash index and exact shingle sets for one block of benchmark items."""

    def __init__(self, items: pa.Table, width: int, percent: int) -> None:
        self._ids = items["item_id"].combine_chunks()
        self._width = width
        self._percent = percent
        self._sets = hash_shingles(*split_alphanumeric(items["text"]), width).distinct()
        _, size_bits = np.frexp(self._sets.lengths)
        self._partitions = [
            _IndexPartition.of(
                self._sets, np.flatnonzero(size_bits == bits), 1 << (bits - 1), percent
            )
            for bits in np.unique(size_bits[size_bits > 0]).tolist()
        ]

    def search(self, batch: pa.RecordBatch) -> dict:
        """Return all verified matches for a batch of documents as a dict of columns."""
        shingles = hash_shingles(*split_alphanumeric(batch["text"]), self._width)
        matches = [np.empty((3, 0), np.int64)]
        for partition in self._partitions:
            long_enough = np.flatnonzero(
                100 * shingles.lengths >= self._percent * partition.window
            )
            key_indices = partition.matching_keys(shingles.take(long_enough))
            for i in np.flatnonzero(key_indices.lengths):
                doc_idx = long_enough[i]
                candidates = sorted_distinct(
                    partition.items.take(key_indices[i]).values
                )
                item_sets = self._sets.take(candidates)
                overlap = item_sets.sums(np.isin(item_sets.values, shingles[doc_idx]))
                scored_pairs = np.array(
                    [np.full(len(candidates), doc_idx), candidates, overlap]
                )
                matches.append(
                    scored_pairs[:, 100 * overlap >= self._percent * item_sets.lengths]
                )
        doc_indices, item_indices, overlap = np.concatenate(matches, axis=1)
        return {
            "doc_id": batch["doc_id"].take(doc_indices),
            "item_id": self._ids.take(item_indices),
            "shared_shingles": overlap,
            "containment": overlap / self._sets.lengths[item_indices],
        }


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 5,
    percent: int = 80,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find documents that contain at least ``percent`` percent of a benchmark item's shingles.

    Returns one row per matching pair, with ``doc_id``, ``item_id``, ``shared_shingles`` and
    ``containment``. Words are lower-cased alphanumeric runs, so matching ignores case, punctuation
    and spacing. Whole documents are scanned without a shuffle, once per broadcast benchmark block.

    Null texts and texts with no words never match, and an item shorter than a shingle matches only
    a document with the same words. Duplicate rows and null ids, on either side, each get their own
    matches. Other columns are ignored, and the result is empty if either input is empty.
    """
    if width < 1 or not 0 < percent <= 100:
        raise ValueError(
            "Shingles need a word, and the containment must be 1 to 100 percent."
        )
    items = benchmark.select(
        F.col("item_id").cast("long").alias("item_id"), text_or_empty()
    )
    (total_bytes,) = items.agg(F.sum(F.octet_length("text") + 8)).first()
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)

    def search_block(block_idx: int) -> DataFrame:
        block = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_idx
        )
        index = BenchmarkIndex(block.toArrow(), width, percent)
        index_bc = docs.sparkSession.sparkContext.broadcast(index)
        matches = map_texts(
            select_id_and_text(docs),
            lambda batch: index_bc.value.search(batch),
            _MATCH_SCHEMA,
        )
        materialized = materialize(matches, "contamination")
        index_bc.destroy()
        return materialized

    return reduce(DataFrame.unionByName, map(search_block, range(num_blocks)))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving the input columns.

    Rows that share an id, including null, are kept or dropped together.
    """
    matches = find_contamination(docs, benchmark, width, percent)
    return filter_by_keys(
        docs, matches, F.xxhash64(F.col("doc_id").cast("long")), "left_anti"
    )
