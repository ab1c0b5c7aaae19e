"""Tests for gradient boosting on small synthetic tables with a known signal."""

import logging
import math
import threading
from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.classification import GBTClassificationModel

from riskframe.errors import MissingColumnError, TrainingDataError, UnreadableInputError
from riskframe.features.store import read_feature_table
from riskframe.model import boosting, experiments, histograms
from riskframe.model.bins import fit_edges
from riskframe.model.boosting import FULL_TRAINING, BoostingSettings
from riskframe.model.curve import LearningCurve
from riskframe.model.default_model import (
    DefaultModel,
    sample_holdout,
    fit_default_model,
)
from riskframe.model.matrix import MISSING_SENTINEL
from riskframe.model.trees import Tree, TreeEnsemble
from riskframe.sources.tables import write_parquet
from tests.helpers import assert_same_rows, brute_force_auc, make_df

SHORT_TRAINING = BoostingSettings(learning_rate=0.3, max_rounds=4, patience=None)


@pytest.fixture(scope="module")
def features(spark, tmp_path_factory):
    """Build a table where default risk depends only on ``instal_late`` and null ``income``."""
    rng = np.random.default_rng(5)
    rows = []
    for key in range(1_500):
        late, income, noise = map(float, rng.normal(size=3))
        income = None if key % 5 == 0 else income
        logit = 2.5 * late + 2 * (income is None) - 3.5
        label = (
            None if key % 50 == 0 else int(rng.random() < 1 / (1 + math.exp(-logit)))
        )
        cc_noise = [noise, math.inf, -math.inf, math.nan, 1e300, noise, noise][key % 7]
        rows.append((key, label, income, late, cc_noise))
    schema = "sk_id_curr bigint, target int, income double, instal_late double, cc_noise double"
    return write_parquet(
        make_df(spark, schema, rows), tmp_path_factory.mktemp("boosting") / "table"
    )


@pytest.mark.parametrize(
    ("aucs", "best", "last"),
    [
        ([0.6, 0.7, 0.7, 0.65, 0.7, 0.9], 2, 5),
        ([0.6, 0.5, 0.5, 0.7, 0.8, 0.9, 0.95], 6, 6),
        ([None] * 6, 1, 4),
    ],
)
def test_early_stopping_waits_patience_rounds_after_best_round(aucs, best, last):
    curve = LearningCurve(max_rounds=6, patience=3)
    auc_iter = iter(aucs)
    while not curve.finished:
        curve.record(None, next(auc_iter))
    assert (curve.best_round, len(curve.points)) == (best, last)


def test_model_is_truncated_to_best_round(spark, features, tmp_path):
    settings = replace(SHORT_TRAINING, max_rounds=40, patience=6, train_auc_every=1)
    holdout = sample_holdout(features)
    model, curve = fit_default_model(features, settings, holdout.condition)
    assert len(curve.points) == curve.best_round + 6 < 40

    best = curve.points[curve.best_round - 1]
    assert best.holdout_auc == max(point.holdout_auc for point in curve.points) > 0.85
    scores = model.score(
        features.filter("target IS NOT NULL"), ["sk_id_curr", "target"]
    )
    for split, auc in (("holdout", best.holdout_auc), ("train", best.train_auc)):
        samples = (
            scores.filter(f"{holdout.split_name} = '{split}'")
            .drop("sk_id_curr")
            .collect()
        )
        assert brute_force_auc(samples) == pytest.approx(auc)

    model.save(spark, str(tmp_path))
    gbt = GBTClassificationModel.load(str(tmp_path / "trees"))
    assert (gbt.getNumTrees, gbt.numFeatures) == (curve.best_round, 3)
    assert DefaultModel.load(spark, str(tmp_path)).trees.nodes == model.trees.nodes
    assert max(tree.numNodes for tree in gbt.trees) <= 2 * settings.max_leaves - 1
    assert 2 * model.trees.split_counts.total() == gbt.totalNumNodes - gbt.getNumTrees


def expected_leaf_indices(nodes, values):
    node_ids = np.zeros(len(values), int)
    for node_id, node in enumerate(nodes):
        if node.feature is not None:
            goes_left = values[node_ids == node_id, node.feature] <= node.threshold
            node_ids[node_ids == node_id] = np.where(goes_left, node.left, node.right)
    return node_ids


def test_each_tree_fits_residuals_of_previous_trees(spark, monkeypatch):
    monkeypatch.setattr(boosting, "_MAX_UNSETTLED_TREES", 3)
    rng = np.random.default_rng(1)
    values = np.column_stack(
        [rng.choice([-1.0, 1.0], (6_000, 6)), rng.normal(size=6_000)]
    )
    logit = (
        values[:, :6].sum(axis=1) / 2
        + values[:, 0] * values[:, 1] / 2
        + values[:, 6] / 4
        - 0.4
    )
    labels = rng.random(6_000) < 1 / (1 + np.exp(-logit))
    rows = [(key, int(labels[key]), *values[key]) for key in range(6_000)]
    schema = "sk_id_curr bigint, target int, " + ", ".join(
        f"x{n} double" for n in range(7)
    )
    settings = BoostingSettings(
        learning_rate=0.4, max_rounds=7, patience=None, row_share=1
    )
    model, _ = fit_default_model(make_df(spark, schema, rows), settings)

    weights = np.where(labels, (~labels).sum() / labels.sum(), 1)
    margins = np.zeros(6_000)
    for nodes in model.trees.nodes:
        residuals = labels - 1 / (1 + np.exp(-margins))
        hessians = abs(residuals) * np.maximum(1 - abs(residuals), 0.25)
        leaf_ids = expected_leaf_indices(nodes, values)
        for leaf in np.unique(leaf_ids):
            leaf_weights = weights * (leaf_ids == leaf)
            assert nodes[leaf].value == pytest.approx(
                0.4 * leaf_weights @ residuals / (leaf_weights @ hessians)
            )
        margins += [nodes[leaf].value for leaf in leaf_ids]
    assert max(len(nodes) + 1 for nodes in model.trees.nodes) // 2 == 31
    assert model.trees.split_counts[6]


def test_full_training_on_feature_table(spark, workspace, caplog, tmp_path):
    # Use the production settings, but only a few features to keep each round fast.
    columns = ["sk_id_curr", "target", "ext_source_2", "instal_dpd_mean", "amt_credit"]
    df = read_feature_table(spark, workspace.features).select(columns)
    with caplog.at_level(logging.INFO, "riskframe"):
        model, curve = fit_default_model(
            df, FULL_TRAINING, sample_holdout(df).condition
        )
    assert len(curve.points) == curve.best_round + 100
    assert (
        f"Round 100: train AUC {curve.points[99].train_auc}, holdout AUC 0."
        in caplog.text
    )
    assert curve.points[curve.best_round - 1].holdout_auc > 0.7
    assert all(len(nodes) <= 2 * 31 - 1 for nodes in model.trees.nodes)
    model.save(spark, str(tmp_path))
    # MLlib's margin is half the log-odds, so its tree weights are halved too.
    weights = GBTClassificationModel.load(str(tmp_path / "trees")).treeWeights
    assert weights == [0.02 / 2] * curve.best_round


def test_bins_are_equal_frequency_with_separate_missing_bin(spark):
    values_expr = f"array(if(id < 3, {MISSING_SENTINEL}D, double(id)), double(id % 3), 7D) AS values"
    continuous_edges, discrete_edges, constant_edges = fit_edges(
        spark.range(1_000).selectExpr("id AS key", values_expr), 3, 11, 5_000, 1
    )
    assert continuous_edges[0] < -1e29 and continuous_edges[1:-1] == [
        step * 100 - 0.5 for step in range(1, 10)
    ]
    assert (discrete_edges[:-1], len(constant_edges)) == ([0.5, 1.5], 1)


def test_fit_edges_handles_raw_missing_and_infinite_values(spark):
    values = [None, math.nan, -math.inf, 1.0, 2.0, math.inf]
    rows = [(key, [value]) for key, value in enumerate(values)]
    df = make_df(spark, "key bigint, values array<double>", rows)
    [edges] = fit_edges(df, 1, 11, 5_000, 1, raw=True)
    assert edges == pytest.approx([-5.5e29, -5e28, 1.5, 5e28, 2e29])


def test_load_rejects_feature_count_mismatch(spark, features, tmp_path, monkeypatch):
    model, _ = fit_default_model(features, replace(SHORT_TRAINING, max_rounds=1))
    model.save(spark, str(tmp_path))
    monkeypatch.setattr(TreeEnsemble, "width", 4)
    with pytest.raises(UnreadableInputError, match="not the model's own"):
        DefaultModel.load(spark, str(tmp_path))


def test_scores_match_class_weighted_newton_boosting(spark):
    learning_rate, max_rounds = 0.1, 5
    class_counts = {0.0: (600, 30), 1.0: (200, 50)}
    samples = [
        (label, value)
        for value, counts in class_counts.items()
        for label in (0, 1)
        for _ in range(counts[label])
    ]
    df = make_df(
        spark,
        "sk_id_curr bigint, target int, flag double",
        [(key, *sample) for key, sample in enumerate(samples)],
    )
    settings = BoostingSettings(learning_rate, max_rounds, None, row_share=1)
    model, _ = fit_default_model(df, settings)
    scores = dict(model.score(df, ["flag"]).distinct().collect())

    for value, (repaid, defaulted) in class_counts.items():
        weighted_rate = 10 * defaulted / (10 * defaulted + repaid)
        margin = 0.0
        for _ in range(max_rounds):
            p = 1 / (1 + math.exp(-margin))
            margin += learning_rate * (weighted_rate - p) / (p * (1 - p))
        assert scores[value] == pytest.approx(1 / (1 + math.exp(-margin)), abs=1e-9)


def test_fit_is_independent_of_parallelism_partitioning_id_type_and_holdout_labels(
    spark, features, tmp_path, monkeypatch
):
    monkeypatch.setattr(boosting, "_MIN_VALUES_PER_PARTITION", 1_200)
    is_holdout = "sk_id_curr < 300"
    first, _ = fit_default_model(features, SHORT_TRAINING, is_holdout)
    features.repartition(7).selectExpr(
        "int(sk_id_curr)",
        f"if({is_holdout}, 1 - target, target) AS target",
        *features.columns[2:],
    ).write.parquet(f"{tmp_path}/flipped")
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    second, _ = fit_default_model(
        session.read.parquet(f"{tmp_path}/flipped"), SHORT_TRAINING, is_holdout
    )
    assert_same_rows(
        first.score(features, ["sk_id_curr"]), second.score(features, ["sk_id_curr"])
    )


def test_executor_loss_during_fit_does_not_change_scores(spark, features, monkeypatch):
    settings = replace(SHORT_TRAINING, max_rounds=6)
    baseline, _ = fit_default_model(features, settings)
    monkeypatch.setattr(boosting, "_MAX_UNSETTLED_TREES", 2)
    evictions, original_fit = [], Tree.fit

    def fit_with_executor_loss(*args):
        """Fit a tree, then simulate executor loss by dropping cached blocks and shuffle output."""
        tree = original_fit(*args)
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        block_manager = spark_env.blockManager()
        memory_manager = spark_env.memoryManager()
        cached_bytes = memory_manager.storageMemoryUsed()
        for rdd_id in spark._jsc.getPersistentRDDs().keySet():
            block_manager.removeRdd(rdd_id)
        evictions.append(memory_manager.storageMemoryUsed() < cached_bytes)
        return tree

    monkeypatch.setattr(Tree, "fit", fit_with_executor_loss)
    recovered, _ = fit_default_model(features, settings)
    assert len(evictions) == 6 and all(evictions)
    assert_same_rows(
        *(model.score(features, ["sk_id_curr"]) for model in (recovered, baseline))
    )


def test_fit_rejects_invalid_training_data(features):
    with pytest.raises(MissingColumnError, match="target"):
        fit_default_model(features.drop("target"), SHORT_TRAINING)
    with pytest.raises(TrainingDataError, match="labelled rows"):
        fit_default_model(features.filter("target IS NULL"), SHORT_TRAINING)
    with pytest.raises(TrainingDataError, match="held-out"):
        fit_default_model(features, replace(SHORT_TRAINING, patience=2))


def test_too_few_rows_to_split_give_constant_score_and_empty_ranking(features):
    small_df = features.filter("sk_id_curr < 30")
    model, report = experiments.train_compact_model(
        small_df, sample_holdout(small_df), SHORT_TRAINING
    )
    assert report.isEmpty()
    assert model.score(features, []).distinct().count() == 1


def test_cross_validation_scores_each_labelled_row_once(features):
    rows = experiments.cross_validate(features, SHORT_TRAINING, folds=3).collect()
    assert sorted(row.sk_id_curr for row in rows) == [
        key for key in range(1_500) if key % 50
    ]
    for fold in range(3):
        fold_rows = [row for row in rows if row.fold == fold]
        auc = brute_force_auc(
            (row.target, row.default_probability) for row in fold_rows
        )
        assert auc > 0.85
        assert [row.fold_auc for row in fold_rows] == pytest.approx(
            [auc] * len(fold_rows)
        )


def test_ablation_identifies_predictive_block(features):
    report = experiments.ablate_blocks(
        features, sample_holdout(features), SHORT_TRAINING
    )
    variants = {row.variant: row for row in report.collect()}
    assert len(variants) == 7
    assert {row.holdout_rows for row in variants.values()} == {294}
    feature_counts = [
        variants[name].feature_count for name in ("all", "no_card", "applications_only")
    ]
    assert feature_counts == [3, 2, 1]
    assert variants["all"].auc_change == 0
    assert (
        variants["no_installments"].auc_change < -0.2 < variants["no_card"].auc_change
    )


def test_compact_model_selects_most_used_feature(features):
    compact, report = experiments.train_compact_model(
        features, sample_holdout(features), SHORT_TRAINING, size=1
    )
    [row] = report.collect()
    assert compact.manifest.features == [row.feature] == ["instal_late"]
    assert min(row.full_auc, row.compact_auc) > 0.8


def count_spark_jobs(spark, action):
    """Return the number of Spark jobs triggered by ``action``."""
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    jobs_before = scheduler.numTotalJobs()
    action()
    return scheduler.numTotalJobs() - jobs_before


def test_each_additional_tree_runs_at_most_one_job_per_level(spark, features):
    one_tree_jobs = count_spark_jobs(
        spark,
        lambda: fit_default_model(features, replace(SHORT_TRAINING, max_rounds=1)),
    )
    four_tree_jobs = count_spark_jobs(
        spark, lambda: fit_default_model(features, SHORT_TRAINING)
    )
    assert 0 < four_tree_jobs - one_tree_jobs <= 3 * 5


def test_trees_are_independent_of_partition_count_and_aggregation_order(
    features, monkeypatch
):
    settings = replace(SHORT_TRAINING, max_rounds=2, max_bins=300)
    baseline, _ = fit_default_model(features, settings)
    monkeypatch.setattr(boosting, "_partition_count", lambda values, cores: 7)
    monkeypatch.setattr(histograms, "_FAN_IN", 2)
    partitioned, _ = fit_default_model(features, settings)
    assert partitioned.trees.nodes == baseline.trees.nodes


def test_every_split_has_maximum_gain(spark):
    rng = np.random.default_rng(2)
    values = rng.integers(0, 12, (900, 4)).astype(float)
    labels = rng.random(900) < (values[:, 0] + values[:, 1] % 3) / 20
    rows = [(key, int(labels[key]), *values[key]) for key in range(900)]
    schema = "sk_id_curr bigint, target int, " + ", ".join(
        f"x{n} double" for n in range(4)
    )
    settings = replace(SHORT_TRAINING, max_rounds=1, row_share=1, feature_share=1)
    [nodes] = fit_default_model(make_df(spark, schema, rows), settings)[0].trees.nodes
    residuals = np.where(labels, 1 / labels.sum(), -1 / (~labels).sum())

    def score_split(mask, feature, threshold):
        left = values[:, feature] <= threshold
        children = residuals[mask & left], residuals[mask & ~left]
        if min(map(len, children)) < settings.min_leaf_rows:
            return 0
        return sum(child.sum() ** 2 / abs(child).sum() for child in children)

    node_masks = {0: np.full(900, True)}
    for node_id, node in enumerate(nodes):
        if node.feature is not None:
            mask, left = node_masks[node_id], values[:, node.feature] <= node.threshold
            best = max(
                score_split(mask, feature, cut)
                for feature in range(4)
                for cut in range(12)
            )
            assert score_split(mask, node.feature, node.threshold) == pytest.approx(
                best
            )
            node_masks |= {node.left: mask & left, node.right: mask & ~left}
    assert len(nodes) > 20


def test_training_overlaps_evaluation_without_fitting_extra_trees(
    features, monkeypatch
):
    monkeypatch.setattr(boosting, "_MAX_UNSETTLED_TREES", 2)
    trees = []
    training_advanced = threading.Event()
    fit = Tree.fit
    extend = boosting._extend_curve

    def fit_and_signal(*args):
        trees.append(fit(*args))
        if len(trees) > 2:
            training_advanced.set()
        return trees[-1]

    def wait_and_extend(*args):
        assert training_advanced.wait(60)
        extend(*args)

    monkeypatch.setattr(Tree, "fit", fit_and_signal)
    monkeypatch.setattr(boosting, "_extend_curve", wait_and_extend)
    _, curve = fit_default_model(
        features, replace(SHORT_TRAINING, patience=3), "sk_id_curr < 300"
    )
    assert [point.round_no for point in curve.points] == [1, 2, 3, 4] and len(
        trees
    ) == 4


@pytest.fixture
def binnings(monkeypatch):
    """Spy on ``map_batches`` and record one entry per binning pass."""
    calls, map_batches = [], boosting.map_batches

    def map_batches_spy(df, *args):
        calls.extend(name for name in df.columns if name == "values")
        return map_batches(df, *args)

    monkeypatch.setattr(boosting, "map_batches", map_batches_spy)
    return calls


def test_cross_validation_bins_once_without_leakage(features, binnings):
    scores = experiments.cross_validate(features, SHORT_TRAINING, folds=3).filter(
        "fold = 2"
    )
    assert len(binnings) == 1
    baseline, _ = fit_default_model(
        features.join(scores, "sk_id_curr", "left_anti"), SHORT_TRAINING
    )
    expected = baseline.score(
        features.join(scores, "sk_id_curr", "left_semi"), ["sk_id_curr"]
    )
    assert_same_rows(scores.select(expected.columns), expected)


def test_ablation_bins_once_and_matches_fit_without_block(features, binnings):
    holdout = sample_holdout(features)
    report = experiments.ablate_blocks(features, holdout, SHORT_TRAINING)
    assert len(binnings) == 1
    baseline, _ = fit_default_model(
        features.drop("instal_late"), SHORT_TRAINING, holdout.condition
    )
    auc = brute_force_auc(
        baseline.score(features.filter(holdout.condition), ["target"]).collect()
    )
    assert report.filter(
        "variant = 'no_installments'"
    ).first().holdout_auc == pytest.approx(auc)
