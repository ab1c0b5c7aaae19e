"""Executor-side aggregation of per-node histograms for boosting.

Rows are cached as blocks of bin indices, and one Spark job aggregates an entire tree level.
Gradients and hessians are quantized so that every sum is exact. Sums are therefore independent of
order, and subtracting one child's histogram from its parent's gives exactly the sibling's.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched
from typing import NamedTuple, Self

import numpy as np
from pyspark import RDD
from pyspark.sql import Row

from riskframe.model.bundles import BundledBins, UnbundledBins
from riskframe.operators.sampling import sample_mask

_BLOCK_VALUES = 20_000_000
_MAX_BLOCK_ROWS = 100_000
# Maximum number of histograms merged by the driver or by any single task.
_FAN_IN = 16
# Caps the Newton step of a badly mispredicted row at four log-odds.
_MIN_TRUE_CLASS_PROBABILITY = 0.25

UnpackFn = Callable[[Sequence[bytes]], np.ndarray]


class Split(NamedTuple):
    """Routes rows of ``node`` to ``left`` if their feature bin <= ``last_bin``, else ``right``."""

    node: int
    feature: int
    last_bin: int
    left: int
    right: int


def assign_leaf_nodes(
    bins: np.ndarray | UnbundledBins, splits: Sequence[Split]
) -> np.ndarray:
    """Return each row's leaf ID. Parents must precede children in both split order and node ID."""
    id_type = np.min_scalar_type(max((right for *_, right in splits), default=0)).type
    leaf_ids = {0: np.zeros(bins.shape[1], id_type)}
    for node, feature, last_bin, *children in reversed(splits):
        left, right = (leaf_ids.pop(child, id_type(child)) for child in children)
        # XOR-select the right child where the condition holds; several times faster than np.where.
        leaf_ids[node] = (bins[feature] > last_bin).view(np.uint8) * (left ^ right)
        leaf_ids[node] ^= left
    return leaf_ids[0]


class TreeUpdate(NamedTuple):
    """Executor-side representation of a tree: its splits and each node's log-odds contribution."""

    splits: Sequence[Split]
    values: np.ndarray

    def of(self, bins: np.ndarray | UnbundledBins) -> np.ndarray:
        """Return the tree's contribution to each row's log-odds."""
        return self.values.take(assign_leaf_nodes(bins, self.splits))


class RowBlock(NamedTuple):
    """A columnar block of training rows."""

    keys: np.ndarray
    labels: np.ndarray
    margins: np.ndarray
    bins: BundledBins


def blocks_of(
    rows: Iterable[Row], unpack: UnpackFn, starts: Sequence[int]
) -> Iterator[RowBlock]:
    """Batch (key, label, margin, packed bins) rows into blocks of bounded size."""
    num_features = len(starts) - 1
    for batch in batched(
        rows, min(math.ceil(_BLOCK_VALUES / num_features), _MAX_BLOCK_ROWS)
    ):
        keys, labels, margins, packed = zip(*batch, strict=True)
        bins = BundledBins(unpack(packed), starts)
        yield RowBlock(np.int64(keys), np.int8(labels), np.float64(margins), bins)


class LevelHistograms(NamedTuple):
    """Aggregated statistics of a round's sampled rows for one tree level.

    Attributes:
        sums: Row count, gradient and hessian per feature bin, for each requested node.
        lowest: Minimum Newton step among each node's rows, indexed by node ID.
        highest: Maximum Newton step among each node's rows, indexed by node ID.
    """

    sums: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray

    def plus(self, other: Self) -> Self:
        """Merge two partial aggregates."""
        return type(self)(
            self.sums + other.sums,
            np.minimum(self.lowest, other.lowest),
            np.maximum(self.highest, other.highest),
        )


@dataclass(frozen=True)
class Round:
    """State sent to executors for one boosting round.

    Attributes:
        starts: Each feature's start offset in a histogram, followed by the final end offset.
        weights: Class weights for labels 0 and 1.
        total_weight: Upper bound on the total weight of the training rows.
        unsettled: Earlier trees not yet included in the cached margins.
        anchor: A key that is always sampled, so the sample is never empty even for tiny tables.
    """

    starts: Sequence[int]
    weights: Sequence[float]
    total_weight: int
    unsettled: Sequence[TreeUpdate]
    row_share: float
    seed: int
    anchor: int

    def measure(
        self, blocks: RDD, splits: Sequence[Split], nodes: Sequence[int]
    ) -> LevelHistograms:
        """Aggregate the sampled rows into histograms for the given leaves of the partial tree."""
        depth = max(math.ceil(math.log(blocks.getNumPartitions(), _FAN_IN)), 1)
        histograms = blocks.mapPartitions(partial(self._of_partition, splits, nodes))
        return histograms.treeReduce(LevelHistograms.plus, depth)

    def _of_partition(
        self, splits: Sequence[Split], nodes: Sequence[int], blocks: Iterable[RowBlock]
    ) -> Iterator[LevelHistograms]:
        sums = np.zeros((len(nodes), 3, self.starts[-1]))
        node_count = 2 * len(splits) + 1
        min_steps = np.full(node_count, np.inf)
        max_steps = np.full(node_count, -np.inf)
        node_to_group = np.full(node_count, -1)
        node_to_group[nodes] = np.arange(len(nodes))
        for block in blocks:
            mask = sample_mask(block.keys, self.row_share, self.seed) | (
                block.keys == self.anchor
            )
            rows, bins = np.flatnonzero(mask), UnbundledBins(block.bins)
            leaf_ids = assign_leaf_nodes(bins, splits).take(rows).astype(np.intp)
            steps, *stats = (values.take(rows) for values in self._newton(block, bins))
            np.minimum.at(min_steps, leaf_ids, steps)
            np.maximum.at(max_steps, leaf_ids, steps)
            groups = node_to_group.take(leaf_ids)
            active = np.flatnonzero(groups >= 0)
            block.bins.add_to(
                sums, rows[active], groups[active], [stat[active] for stat in stats]
            )
        yield LevelHistograms(sums, min_steps, max_steps)

    def _newton(self, block: RowBlock, bins: UnbundledBins) -> tuple[np.ndarray, ...]:
        """Return each row's Newton step (gradient / hessian) and quantized gradient and hessian."""
        margins = sum((update.of(bins) for update in self.unsettled), block.margins)
        signs = 2.0 * block.labels - 1
        true_class_prob = 1 / (1 + np.exp(-signs * margins))
        clipped = np.maximum(true_class_prob, _MIN_TRUE_CLASS_PROBABILITY)
        errors = np.take(self.weights, block.labels) * (1 - true_class_prob)
        ulp = math.ulp(2 * self.total_weight)
        gradients = signs * np.rint(errors / ulp) * ulp
        return (
            signs / clipped,
            gradients,
            np.maximum(np.rint(errors * clipped / ulp), 1) * ulp,
        )
