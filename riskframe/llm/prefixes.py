"""Token-combination prefix signatures (after Wang, Xiao, Qin, Wang, Zhang and Ishikawa, 2016).

The tokens are a text's distinct shingles, in ascending order of document frequency. A token's class
``k`` is 1 if it is rare, and 2 or 3 if it is frequent; the frequent classes are hash-partitioned
into groups. The signatures are all ``k``-token combinations within each group of a prefix. Two
prefixes that share no signature can still share ``k - 1`` tokens per group, so a prefix is extended
until its remaining tokens outnumber those that a similar text can be missing. Similar texts
therefore always share a signature, while a common phrase alone generates no candidates.

Frequencies are counted over the whole corpus. Texts are hash-partitioned into batches of a fixed
expected size, which look up their tokens' global counts through :mod:`riskframe.llm.frequencies`.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.frequencies import PACKED_COUNTS_SCHEMA, ShuffleRoute
from riskframe.llm.ragged import Ragged, concat_ranges, sorted_distinct
from riskframe.llm.words import combine_hashes, hash_shingles, split_on_whitespace
from riskframe.llm.workers import arrow_schema, ship_package

BATCH_BYTES = 4 << 20

_PREFIX_SCHEMA = "doc_id long, digest binary, n_shingles long, signatures array<long>"


@dataclass(frozen=True)
class Similarity:
    """Match criteria: a Jaccard index of at least ``percent`` percent on ``width``-word shingles.

    ``class_limits`` are the document frequency thresholds at which a token is indexed in pairs and
    in triples. They affect performance only, never the result.
    """

    width: int = 5
    percent: int = 80
    class_limits: tuple[int, int] = (64, 4096)

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the similarity must be 1 to 100 percent."
            )

    def sets(self, texts: pa.Array | pa.ChunkedArray) -> Ragged:
        """Return the distinct shingle hashes of each text."""
        return hash_shingles(*split_on_whitespace(texts), self.width).distinct()

    def least_overlap(self, size: int | np.ndarray) -> int | np.ndarray:
        """Return the minimum token overlap between a set of this size and any similar set."""
        return -(-size * self.percent // 100)


def _hash_combinations(tokens: np.ndarray, groups: np.ndarray, k: int) -> np.ndarray:
    """Hash each group's ``k``-token combinations in token order. ``groups`` must be sorted."""
    group_ends = np.searchsorted(groups, groups, "right")
    hashes, last_idx = tokens, np.arange(len(tokens))
    for _ in range(k - 1):
        n_remaining = group_ends[last_idx] - last_idx - 1
        last_idx = concat_ranges(last_idx + 1, n_remaining)
        hashes = combine_hashes(np.repeat(hashes, n_remaining), tokens[last_idx])
    return hashes


def _extended_prefix_signatures(
    tokens: np.ndarray, classes: np.ndarray, n_required: int, n_groups: int
) -> np.ndarray:
    """Return signatures of the shortest prefix with ``n_required`` tokens beyond ``k - 1`` per group."""
    groups = classes * n_groups + (tokens % n_groups).astype(np.int64)
    by_group = np.argsort(groups, kind="stable")
    rank_in_group = np.empty(len(tokens), np.int64)
    rank_in_group[by_group] = np.arange(len(tokens)) - np.searchsorted(
        *[groups[by_group]] * 2
    )
    last_idx = np.searchsorted(np.cumsum(rank_in_group >= classes - 1), n_required)
    prefix = by_group[by_group <= last_idx]
    by_class = {k: prefix[classes[prefix] == k] for k in (1, 2, 3)}
    return np.concatenate(
        [_hash_combinations(tokens[idx], groups[idx], k) for k, idx in by_class.items()]
    )


def signatures(
    tokens: np.ndarray, doc_freqs: np.ndarray, similarity: Similarity
) -> np.ndarray:
    """Compute one text's signatures, excluding tokens that occur in no other text.

    The number of groups scales with the set size in powers of two, which keeps the number of
    combinations proportional to the prefix length. A pair is matched in the size band of its
    smaller set, so a text also emits signatures for the bands of its smaller potential matches.
    """
    size, is_shared = len(tokens), doc_freqs > 1
    n_required = int(is_shared.sum()) - similarity.least_overlap(size) + 1
    if n_required <= 0 or size == 0:
        return tokens[:0]
    order = np.lexsort((tokens[is_shared], doc_freqs[is_shared]))
    tokens = tokens[is_shared][order]
    classes = 1 + np.searchsorted(
        similarity.class_limits, doc_freqs[is_shared][order], "right"
    )
    if classes[n_required - 1] == 1:
        return tokens[:n_required]
    band_signatures = []
    for band in range(
        similarity.least_overlap(size).bit_length(), size.bit_length() + 1
    ):
        min_size = 1 << (band - 1)
        min_overlap = similarity.least_overlap(min_size)
        # A pair group and a triple group together add up to three tokens to the prefix. A tiny set
        # or a low threshold allows only a few oversized groups, so fall back to single tokens.
        target_groups = min_size - min_overlap + 1
        n_groups = min(target_groups, (min_overlap - 1) // 3)
        has_enough_groups = 3 * n_groups >= target_groups
        band_signatures.append(
            _extended_prefix_signatures(tokens, classes, n_required, n_groups)
            if has_enough_groups
            else tokens[:n_required]
        )
    return sorted_distinct(np.concatenate(band_signatures))


def _deduplicate_batch(batch: pa.Table) -> pa.Table:
    batch = batch.sort_by("doc_id")
    digests = batch["digest"].combine_chunks()
    return batch.take(pc.index_in(pc.unique(digests), value_set=digests))


def compute_prefix_signatures(
    texts: DataFrame, total_bytes: int, similarity: Similarity
) -> DataFrame:
    """Return each distinct text's lowest ``doc_id``, ``digest``, ``n_shingles`` and ``signatures``."""
    spark = texts.sparkSession
    ship_package(spark)
    target_batches = max(
        math.ceil(total_bytes / BATCH_BYTES), spark.sparkContext.defaultParallelism
    )
    route = ShuffleRoute.among(target_batches)
    prefixes_schema = arrow_schema(_PREFIX_SCHEMA)

    def tokenize(batch: pa.Table) -> Ragged:
        shingle_sets = similarity.sets(batch["text"])
        return Ragged(route.tokens(shingle_sets.values), shingle_sets.offsets)

    def count_batch_tokens(batch: pa.Table) -> pa.Table:
        token_counts = np.unique(
            tokenize(_deduplicate_batch(batch)).values, return_counts=True
        )
        return route.ask(batch["batch"][0].as_py(), *token_counts)

    def compute_batch_signatures(batch: pa.Table, global_counts: pa.Table) -> pa.Table:
        batch = _deduplicate_batch(batch)
        tokens = tokenize(batch)
        doc_freqs = Ragged(route.totals(tokens.values, global_counts), tokens.offsets)
        tokens_and_freqs = zip(tokens, doc_freqs, strict=True)
        text_signatures = [
            signatures(*pair, similarity).view(np.int64) for pair in tokens_and_freqs
        ]
        signature_lists = Ragged.of(text_signatures, np.int64).to_lists()
        columns = [batch["doc_id"], batch["digest"], tokens.lengths, signature_lists]
        return pa.table(columns, schema=prefixes_schema)

    with_batch_ids = texts.withColumn(
        "batch", F.pmod(F.xxhash64("digest"), F.lit(route.size)).cast("int")
    )
    # Repartition once so that both passes over the texts reuse the same shuffle.
    batches = with_batch_ids.repartition("batch").groupBy("batch")
    global_counts = route.answers(
        batches.applyInArrow(count_batch_tokens, PACKED_COUNTS_SCHEMA)
    )
    return batches.cogroup(global_counts).applyInArrow(
        compute_batch_signatures, _PREFIX_SCHEMA
    )
