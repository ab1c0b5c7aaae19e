"""Class-weighted gradient-boosted trees with early stopping on holdout AUC.

``GBTClassifier`` is unsuitable here: it cannot resume training, so it cannot stop early on AUC; it
does not apply shrinkage to its first tree; it has no limit on leaf count; and its row sampling
depends on partitioning. MLlib's decision trees would re-bin the whole table every round. Instead,
this module bins rows once and runs one Spark aggregation per tree level. Each round adds one
regression tree, fitted to the Newton step of the current ensemble's log loss (Friedman, Hastie and
Tibshirani, 2000). The result is a standard ``GBTClassificationModel``.

Binning and row sampling depend only on the data and the seed, and all sums are exact, so the model
is deterministic regardless of core count or input partitioning.
"""

import logging
import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate, cycle
from operator import call
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.errors import TrainingDataError
from riskframe.functions.sql import aliased_columns, is_in
from riskframe.model.bins import Edges, BinDecoder, encode_bins, fit_edges, merge_edges
from riskframe.model.curve import LearningCurve
from riskframe.model.cuts import SplitFinder
from riskframe.model.histograms import Round, TreeUpdate, UnpackFn, blocks_of
from riskframe.model.trees import Tree, TreeEnsemble, make_feature_sampler
from riskframe.operators.batches import (
    to_transposed_matrix,
    columns_by_name,
    map_batches,
)
from riskframe.operators.metrics import roc_auc
from riskframe.operators.sampling import SEED
from riskframe.session import MAX_CONCURRENT_JOBS, run_concurrently
from riskframe.sources.files import ScratchSpace
from riskframe.sources.tables import write_parquet

logger = logging.getLogger(__name__)

REPORT_EVERY = 100

# Each partition sends one histogram per tree node, so keep partitions large beyond one per core.
_MIN_VALUES_PER_PARTITION = 12_000_000
_MAX_VALUES_PER_PARTITION = 150_000_000
# Checkpoint interval: every scan re-evaluates the trees added since the last checkpoint.
_MAX_UNSETTLED_TREES = 25

_ROW_SCHEMA = "key bigint, label int, part int, bins binary"


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters.

    Attributes:
        learning_rate: Shrinkage applied to each tree's output.
        max_rounds: Maximum number of trees to fit.
        patience: Stop after this many rounds without a holdout AUC improvement and keep the best
            round. If None, all rounds are fitted and the holdout is never evaluated.
        max_leaves: Maximum leaves per tree. Trees grow to the minimum depth that allows this many
            leaves and keep their best splits.
        feature_share: Fraction of features sampled for each split.
        row_share: Fraction of rows sampled for each tree.
        min_leaf_rows: Minimum number of rows per leaf.
        max_bins: Maximum bins per feature. Bin edges are the candidate split thresholds.
        bin_sample_rows: Maximum number of training rows sampled to compute quantile bin edges.
        train_auc_every: Number of rounds between training AUC evaluations.
    """

    learning_rate: float = 0.02
    max_rounds: int = 1000
    patience: int | None = 100
    max_leaves: int = 31
    feature_share: float = 0.9
    row_share: float = 0.8
    min_leaf_rows: int = 20
    max_bins: int = 255
    bin_sample_rows: int = 200_000
    train_auc_every: int = REPORT_EVERY
    seed: int = SEED

    def __post_init__(self) -> None:
        fractions = (self.learning_rate, self.feature_share, self.row_share)
        if not all(0 < value <= 1 for value in fractions):
            raise ValueError(
                "learning_rate, feature_share and row_share must lie in (0, 1]"
            )
        counts = (
            self.max_rounds,
            self.patience,
            self.bin_sample_rows,
            self.train_auc_every,
        )
        if any(value is not None and value < 1 for value in counts):
            raise ValueError("counts of rounds and rows must be positive")
        if min(self.max_leaves, self.max_bins) < 2:
            raise ValueError("max_leaves and max_bins must be at least 2")


FULL_TRAINING = BoostingSettings()
# Produces the same initial trees as full training, for jobs that only vary the number of rounds.
SHORT_TRAINING = replace(FULL_TRAINING, max_rounds=50)
# For experiments that compare many models, and for smoke-testing the scoring jobs.
QUICK_TRAINING = BoostingSettings(learning_rate=0.3, max_rounds=12, patience=None)


class ModelVariant(NamedTuple):
    """Specification of one of several models trained on the same examples.

    Attributes:
        uid: UID of the MLlib model.
        features: Indices into ``values`` of the features to train on.
        held_out: The ``part`` of the examples to exclude from training.
    """

    uid: str
    features: Sequence[int]
    held_out: int


def _partition_count(values: int, cores: int) -> int:
    task_waves = math.ceil(values / _MAX_VALUES_PER_PARTITION / cores)
    return min(math.ceil(values / _MIN_VALUES_PER_PARTITION), task_waves * cores)


@dataclass(frozen=True)
class _TrainingSet:
    """Materialized rows with their ``bins``, plus metadata about the training split."""

    rows: DataFrame
    held_out: str
    unpack: UnpackFn
    edges: Edges
    class_rows: Mapping[int, int]
    first_key: int

    @property
    def partitions(self) -> int:
        values = sum(self.class_rows.values()) * len(self.edges)
        return _partition_count(
            values, self.rows.sparkSession.sparkContext.defaultParallelism
        )


def _with_margins(
    batch: pa.RecordBatch, unpack: UnpackFn, steps: Sequence[TreeUpdate]
) -> dict:
    bins = unpack(batch["bins"].to_numpy(zero_copy_only=False))
    _, *staged = accumulate(
        (step.of(bins) for step in steps), initial=batch["margin"].to_numpy()
    )
    offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * len(steps)
    margins = pa.ListArray.from_arrays(offsets, np.column_stack(staged).ravel())
    return columns_by_name(batch) | {"margins": margins}


class _Booster:
    """Training state for one model: the fitted trees and cached rows with checkpointed log-odds."""

    def __init__(
        self, training: _TrainingSet, settings: BoostingSettings, scratch: ScratchSpace
    ):
        spark = training.rows.sparkSession
        num_features = len(training.edges)
        self.trees: list[Tree] = []
        self._training = training
        self._settings = settings
        self._finder = SplitFinder(training.edges, settings.min_leaf_rows)
        self._draws = make_feature_sampler(spark, num_features, settings.feature_share)
        # Each checkpoint reads from the previous one, so alternate between two paths.
        self._paths = cycle([scratch.path(), scratch.path()])
        self._go_on_from(training.rows.withColumn("margin", F.lit(0.0)))

    def _go_on_from(self, rows: DataFrame) -> None:
        """Cache training rows partitioned by key, so lost partitions are recomputed identically."""
        self._rows, self._settled = rows, len(self.trees)
        train_df = (
            rows.filter(f"NOT {self._training.held_out}")
            .select("key", "label", "margin", "bins")
            .repartition(self._training.partitions, "key")
        )
        pack = partial(
            blocks_of, unpack=self._training.unpack, starts=self._finder.starts
        )
        self._blocks = train_df.rdd.mapPartitions(pack).persist(
            StorageLevel.MEMORY_AND_DISK_DESER
        )

    def release(self) -> None:
        """Unpersist the cached rows."""
        self._blocks.unpersist()

    def grow_towards(self, last_round: int) -> None:
        """Fit trees until ``last_round`` or until a checkpoint (:meth:`settle`) is due."""
        while len(self.trees) < min(last_round, self._settled + _MAX_UNSETTLED_TREES):
            self.trees.append(self._fit_tree())

    def settle(self) -> DataFrame:
        """Checkpoint rows with their log-odds (``margins``) for each round since the last call."""
        add_margins = partial(
            _with_margins, unpack=self._training.unpack, steps=self._unsettled()
        )
        margins_df = map_batches(
            self._rows, add_margins, f"{_ROW_SCHEMA}, margins array<double>"
        )
        stored = write_parquet(margins_df, next(self._paths), dictionaries=False)
        self.release()
        self._go_on_from(
            stored.withColumn("margin", F.element_at("margins", -1)).drop("margins")
        )
        return stored.select(
            "label", "margins", *aliased_columns(held_out=self._training.held_out)
        )

    def _unsettled(self) -> list[TreeUpdate]:
        return [
            tree.step(self._settings.learning_rate)
            for tree in self.trees[self._settled :]
        ]

    def _fit_tree(self) -> Tree:
        """Fit a tree to each row's Newton step (gradient / hessian), weighted by the hessian."""
        settings = self._settings
        class_counts = self._training.class_rows
        seed = hash((settings.seed, len(self.trees)))
        majority_count = max(class_counts.values())
        current_round = Round(
            starts=self._finder.starts,
            weights=[
                majority_count / class_counts.get(label, majority_count)
                for label in (0, 1)
            ],
            total_weight=2 * majority_count,
            unsettled=self._unsettled(),
            row_share=settings.row_share,
            seed=seed,
            anchor=self._training.first_key,
        )
        build_histograms = partial(current_round.measure, self._blocks)
        return Tree.fit(
            build_histograms, self._finder, self._draws(seed), settings.max_leaves
        )


def _extend_curve(
    curve: LearningCurve, margins: DataFrame, train_auc_every: int
) -> None:
    train_auc_rounds = range(train_auc_every, curve.max_rounds + 1, train_auc_every)
    by_round_df = (
        margins.selectExpr(
            "label", "held_out", "posexplode(margins) AS (place, margin)"
        )
        .selectExpr("*", f"place + {len(curve.points) + 1} AS round_no")
        .filter(f"held_out OR {is_in('round_no', train_auc_rounds)}")
    )
    auc_rows = roc_auc(
        by_round_df, "label", "margin", by=["round_no", "held_out"]
    ).collect()
    auc = {(row.round_no, row.held_out): row.auc for row in auc_rows}
    for round_no in sorted({row.round_no for row in auc_rows}):
        point = curve.record(auc.get((round_no, False)), auc[round_no, True])
        if round_no % REPORT_EVERY == 0:
            logger.info("Round %d: train AUC %s, holdout AUC %s, best round %d", *point)


def _boost_with_early_stop(
    booster: _Booster, curve: LearningCurve, train_auc_every: int
) -> None:
    while not curve.finished:
        booster.grow_towards(curve.last_round)
        margins = booster.settle()
        # An improvement can only delay stopping, so train up to the known limit while evaluating.
        train = partial(booster.grow_towards, curve.last_round)
        evaluate = partial(_extend_curve, curve, margins, train_auc_every)
        run_concurrently(margins.sparkSession, call, [train, evaluate])
    logger.info(
        "Stopped after round %d; keeping round %d.", len(curve.points), curve.best_round
    )


def _boost_all_rounds(booster: _Booster, settings: BoostingSettings) -> None:
    booster.grow_towards(settings.max_rounds)
    while len(booster.trees) < settings.max_rounds:
        booster.settle()
        booster.grow_towards(settings.max_rounds)


def _prepare(
    examples: DataFrame,
    width: int,
    variants: Sequence[ModelVariant],
    settings: BoostingSettings,
    scratch: ScratchSpace,
) -> list[_TrainingSet]:
    """Bin the examples once, fitting each variant's bin edges on its own training rows only."""
    groups = examples.groupBy("part", "label").agg(
        *aliased_columns(size="count(*)", first="min(key)")
    )
    groups, parts = groups.dropna().collect(), sorted(
        {variant.held_out for variant in variants}
    )
    train_groups = {
        part: [group for group in groups if group.part != part] for part in parts
    }
    if not all(
        train_groups[variant.held_out] and variant.features for variant in variants
    ):
        raise TrainingDataError(
            "Training needs labelled rows and at least one feature."
        )
    if settings.patience is not None and groups in train_groups.values():
        raise TrainingDataError("Early stopping needs held-out rows.")

    def fit_edges_excluding(part: int) -> Edges:
        train_df = examples.filter(f"part != {part}").select("key", "values")
        sample_rows = settings.bin_sample_rows
        seed = settings.seed + 1
        return fit_edges(
            train_df, width, settings.max_bins, sample_rows, seed, raw=True
        )

    part_edges = run_concurrently(examples.sparkSession, fit_edges_excluding, parts)
    merged_edges = merge_edges(part_edges)

    def with_bins(batch: pa.RecordBatch) -> dict:
        return columns_by_name(batch) | {
            "bins": encode_bins(to_transposed_matrix(batch["values"]), merged_edges)
        }

    if settings.patience is None and len(parts) == 1:
        examples = examples.filter(f"part != {parts[0]}")
    binned_df = scratch.table(map_batches(examples, with_bins, _ROW_SCHEMA))

    def build_training_set(variant: ModelVariant) -> _TrainingSet:
        edges = part_edges[parts.index(variant.held_out)]
        stats = train_groups[variant.held_out]
        return _TrainingSet(
            rows=binned_df,
            held_out=f"(part = {variant.held_out})",
            unpack=BinDecoder(merged_edges, edges, variant.features),
            edges=[edges[feature] for feature in variant.features],
            class_rows=sum(
                (Counter({group.label: group.size}) for group in stats), Counter()
            ),
            first_key=min(group.first for group in stats),
        )

    return list(map(build_training_set, variants))


def boost(
    examples: DataFrame,
    width: int,
    settings: BoostingSettings,
    variants: Sequence[ModelVariant],
) -> list[tuple[TreeEnsemble, LearningCurve]]:
    """Fit boosted trees with balanced class weights, excluding each variant's holdout rows.

    Args:
        examples: DataFrame with a unique bigint ``key``, a 0/1 ``label``, an int ``part`` and the
            feature ``values``, which may be missing or infinite.
        width: Number of features.
        settings: Boosting hyperparameters.
        variants: Models to fit. They train concurrently only when cores would otherwise be idle,
            so only one copy of a large table is cached at a time.

    Returns:
        For each variant, the ensemble and the learning curve used to select its number of trees.
        The curve is empty if early stopping is disabled.
    """
    spark = examples.sparkSession

    def fit_variant(index: int) -> tuple[TreeEnsemble, LearningCurve]:
        curve = LearningCurve(
            settings.max_rounds, settings.patience or settings.max_rounds
        )
        booster, (uid, features, _) = (
            _Booster(datasets[index], settings, scratch),
            variants[index],
        )
        try:
            if settings.patience is None:
                _boost_all_rounds(booster, settings)
            else:
                _boost_with_early_stop(booster, curve, settings.train_auc_every)
        finally:
            booster.release()
        trees = booster.trees[: curve.best_round] if curve.points else booster.trees
        return (
            TreeEnsemble.of(spark, uid, trees, settings.learning_rate, len(features)),
            curve,
        )

    with ScratchSpace(spark, "boosting") as scratch:
        datasets = _prepare(examples, width, variants, settings, scratch)
        job_slots = spark.sparkContext.defaultParallelism / max(
            ds.partitions for ds in datasets
        )
        concurrency = min(math.ceil(job_slots), MAX_CONCURRENT_JOBS)
        return run_concurrently(spark, fit_variant, range(len(variants)), concurrency)
