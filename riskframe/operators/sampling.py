"""Deterministic exact-size samples, stratified holdouts and cross-validation folds.

Each row gets a seeded 64-bit hash of its unique integer key (the ``lot`` column), and the rows with
the lowest hashes are selected. Only the hash cutoff is computed, using a few small histograms over
the key column. The result is a row-level predicate: applying it needs no sort, shuffle or join, and
it is independent of row order, partitioning and the key's data type.
"""

import math
from collections import Counter
from collections.abc import Iterable, Mapping
from dataclasses import astuple, dataclass, replace
from fractions import Fraction
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.sql import aliased_columns, quote_identifier
from riskframe.sources.tables import read_parquet, small_table, write_parquet

SEED = 42
HOLDOUT_SHARE = Fraction(1, 5)

_HASH_BITS = 64
_BITS_PER_PASS = 10
_MAX_LISTED_LOTS = 10_000
_XXHASH_SEED = 42
_XXHASH_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x85EBCA77C2B2AE63,
    0x27D4EB2F165667C5,
)


def _lot(key: str, seed: int) -> str:
    return f"xxhash64({seed}, bigint({quote_identifier(key)}))"


def _below_cutoff(lot: str, cutoff: int | None) -> str:
    return "true" if cutoff is None else f"{lot} < {cutoff}L"


def _fraction_to_hash_cutoff(share: float) -> int | None:
    return int((share - 0.5) * 2**_HASH_BITS) if share < 1 else None


def sample_predicate(key: str, share: float, seed: int) -> str:
    """Build a Bernoulli sampling predicate that selects each row with probability ``share``."""
    return _below_cutoff(_lot(key, seed), _fraction_to_hash_cutoff(share))


def _xxhash64(words: np.ndarray, seed: np.ndarray) -> np.ndarray:
    prime1, prime2, prime3, prime4, prime5 = _XXHASH_PRIMES
    state = words.view(np.uint64) * prime2
    state = (seed + (prime5 + 8)) ^ ((state << 31 | state >> 33) * prime1)
    state = (state << 27 | state >> 37) * prime1 + prime4
    state = (state ^ (state >> 33)) * prime2
    state = (state ^ (state >> 29)) * prime3
    return state ^ (state >> 32)


def sample_mask(keys: np.ndarray, share: float, seed: int) -> np.ndarray:
    """Evaluate :func:`sample_predicate` in NumPy within a task, for bigint keys and a bigint seed."""
    seed_hash = _xxhash64(np.int64([seed]), np.uint64([_XXHASH_SEED]))
    hashes = _xxhash64(keys, seed_hash).view(np.int64)
    cutoff = _fraction_to_hash_cutoff(share)
    return np.full(len(keys), True) if cutoff is None else hashes < cutoff


def value_by_class(label: str, values: Mapping[int, object]) -> str:
    """Build a CASE expression that maps each class label to its SQL value."""
    cases = " ".join(
        f"WHEN {class_id} THEN {value}" for class_id, value in values.items()
    )
    return f"CASE {quote_identifier(label)} {cases} END" if cases else "NULL"


@dataclass(frozen=True)
class _CutoffSearch:
    """Search state for the hash at ``position`` among a stratum's ``size`` hashes in ``[low, high]``."""

    stratum: int
    position: int
    size: int
    low: int = -(2 ** (_HASH_BITS - 1))
    high: int = 2 ** (_HASH_BITS - 1) - 1

    @property
    def condition(self) -> str:
        return (
            f"(stratum = {self.stratum} AND lot BETWEEN {self.low}L AND {self.high}L)"
        )

    def narrowed(self, histogram: Iterable[tuple[int, int, int]], shift: int) -> Self:
        position = self.position
        for stratum, prefix, size in histogram:
            low = prefix << shift
            high = ((prefix + 1) << shift) - 1
            if stratum == self.stratum and self.low <= low <= self.high:
                if position < size:
                    return replace(
                        self, position=position, size=size, low=low, high=high
                    )
                position -= size
        raise RuntimeError("The input changed while it was being sampled.")


class _StratifiedHashSampler:
    """Finds hash cutoffs for exact-size samples within each integer stratum."""

    def __init__(self, df: DataFrame, key: str, stratum: str, seed: int):
        self._lots = df.select(*aliased_columns(stratum=stratum, lot=_lot(key, seed)))
        self._overview = self._histogram(_HASH_BITS - _BITS_PER_PASS, "true")
        self.sizes: Counter[int] = Counter()
        for stratum_id, _, size in self._overview:
            self.sizes[stratum_id] += size

    def _histogram(self, shift: int, predicate: str) -> list[tuple[int, int, int]]:
        buckets = self._lots.filter(predicate).selectExpr(
            "stratum", f"shiftright(lot, {shift}) AS cell"
        )
        return sorted(map(tuple, buckets.groupBy("stratum", "cell").count().collect()))

    def cutoffs(self, wanted: Iterable[tuple[int, int]]) -> dict[tuple[int, int], int]:
        """For each (stratum, n), find the cutoff with exactly n of the stratum's hashes below it.

        Pairs where n covers the whole stratum are omitted.
        """
        shift = _HASH_BITS - _BITS_PER_PASS
        searches = {
            (stratum, n): _CutoffSearch(stratum, n, self.sizes[stratum]).narrowed(
                self._overview, shift
            )
            for stratum, n in wanted
            if n < self.sizes[stratum]
        }
        while shift and any(search.position for search in searches.values()):
            can_collect = all(
                search.size <= _MAX_LISTED_LOTS for search in searches.values()
            )
            shift = 0 if can_collect else max(shift - _BITS_PER_PASS, 0)
            predicate = " OR ".join(search.condition for search in searches.values())
            histogram = self._histogram(shift, predicate)
            searches = {
                target: search.narrowed(histogram, shift)
                for target, search in searches.items()
            }
        return {target: search.low for target, search in searches.items()}


def in_sample(df: DataFrame, key: str, size: int, seed: int = SEED) -> str:
    """Build a predicate that matches exactly ``size`` rows, or all rows if there are fewer."""
    if size < 0:
        raise ValueError("size must not be negative")
    cutoffs = _StratifiedHashSampler(df, key, "0", seed).cutoffs([(0, size)])
    return _below_cutoff(_lot(key, seed), cutoffs.get((0, size)))


def sample_exact(df: DataFrame, key: str, size: int, seed: int = SEED) -> DataFrame:
    """Sample exactly ``size`` rows without replacement, or all rows if there are fewer."""
    return df.filter(in_sample(df, key, size, seed))


@dataclass(frozen=True)
class Holdout:
    """A stratified split definition, small enough to save with a model and reapply later.

    Attributes:
        class_rows: The row count per class.
        quotas: The holdout row count per class.
        cutoffs: The hash below which a class's rows are held out; None holds out the whole class.
    """

    key: str
    label: str
    seed: int
    class_rows: Mapping[int, int]
    quotas: Mapping[int, int]
    cutoffs: Mapping[int, int | None]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Read a split written by :meth:`save`."""
        return cls(*read_parquet(spark, path, "holdout definition").first())

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the split as a one-row table. Adding rows later never reassigns existing ones."""
        schema = (
            "key string, label string, seed bigint, class_rows map<int,bigint>, "
            "quotas map<int,bigint>, cutoffs map<int,bigint>"
        )
        write_parquet(small_table(spark, [astuple(self)], schema), path)

    @property
    def condition(self) -> str:
        """The SQL predicate for holdout rows; false for rows with an unknown class."""
        hash_expr = _lot(self.key, self.seed)
        predicates = {
            class_id: _below_cutoff(hash_expr, cutoff)
            for class_id, cutoff in self.cutoffs.items()
        }
        return f"coalesce({value_by_class(self.label, predicates)}, false)"

    @property
    def split_name(self) -> str:
        """The SQL expression for a row's split: ``holdout`` or ``train``."""
        return f"if({self.condition}, 'holdout', 'train')"


def allocate_class_quotas(
    class_rows: Mapping[int, int], share: Fraction
) -> dict[int, int]:
    """Allocate ``share`` of all rows, rounded up, to classes by the largest remainder method."""
    total = sum(class_rows.values())
    target_size = math.ceil(total * share)
    quotas = {
        class_id: target_size * count // total for class_id, count in class_rows.items()
    }
    by_remainder = sorted(
        class_rows,
        key=lambda class_id: (-(target_size * class_rows[class_id] % total), class_id),
    )
    for class_id in by_remainder[: target_size - sum(quotas.values())]:
        quotas[class_id] += 1
    return quotas


def stratified_holdout(
    df: DataFrame,
    key: str,
    label: str,
    share: Fraction = HOLDOUT_SHARE,
    seed: int = SEED,
) -> Holdout:
    """Hold out an exact fraction of rows, stratified by a low-cardinality, non-null label."""
    if not 0 <= share <= 1:
        raise ValueError("share must lie between 0 and 1")
    sampler = _StratifiedHashSampler(df, key, f"int({quote_identifier(label)})", seed)
    quotas = allocate_class_quotas(sampler.sizes, share)
    quota_cutoffs = sampler.cutoffs(quotas.items())
    cutoffs = {
        class_id: quota_cutoffs.get((class_id, quota))
        for class_id, quota in quotas.items()
    }
    return Holdout(key, label, seed, dict(sampler.sizes), quotas, cutoffs)


def stratified_folds(
    df: DataFrame, key: str, label: str, folds: int, seed: int = SEED
) -> str:
    """Build a zero-based fold index expression; fold sizes within a class differ by at most one."""
    if folds < 2:
        raise ValueError("there must be at least two folds")
    sampler = _StratifiedHashSampler(df, key, f"int({quote_identifier(label)})", seed)
    fold_starts = {
        class_id: [count * fold // folds for fold in range(1, folds)]
        for class_id, count in sampler.sizes.items()
    }
    cutoffs = sampler.cutoffs(
        (class_id, start) for class_id in fold_starts for start in fold_starts[class_id]
    )
    fold_exprs = {
        class_id: " + ".join(
            f"int({_lot(key, seed)} >= {cutoffs[class_id, start]}L)" for start in starts
        )
        for class_id, starts in fold_starts.items()
    }
    return f"int({value_by_class(label, fold_exprs)})"


def count_by_class(df: DataFrame, label: str) -> dict[int, int]:
    """Count the rows in each class of a 0/1 label."""
    counts = df.filter(f"{quote_identifier(label)} IN (0, 1)").groupBy(label).count()
    return {int(class_id): count for class_id, count in sorted(counts.collect())}


def balancing_weight(label: str, class_rows: Mapping[int, int]) -> str:
    """Build a row weight expression that gives every class the majority class's total weight."""
    majority_count = max(class_rows.values(), default=0)
    weights = {
        class_id: f"{majority_count}D / {count}D"
        for class_id, count in class_rows.items()
    }
    return f"double({value_by_class(label, weights)})"
