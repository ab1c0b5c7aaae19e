"""Tests for exported trees and score explanations, verified by traversing the node table in Python."""

import math
from collections import Counter, defaultdict
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest

from riskframe.cli import main
from riskframe.errors import MissingInputError
from riskframe.features.store import read_feature_table
from riskframe.jobs.audit import explain_feature_table
from riskframe.jobs.run import Workspace
from riskframe.model.audit import explain_scores, build_node_table
from riskframe.model.boosting import SHORT_TRAINING
from riskframe.model.default_model import DefaultModel, fit_default_model
from riskframe.model.matrix import MAX_FEATURE_VALUE, MISSING_SENTINEL
from riskframe.operators.columns import source_name
from riskframe.plans import applicants, modelling
from tests.helpers import assert_same_rows, physical_plan


@pytest.fixture(scope="module")
def published(spark, small_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("published"))
    modelling.export_model_trees(
        spark, small_dir, replace(SHORT_TRAINING, max_rounds=5), root
    )
    return Workspace(root)


@pytest.fixture(scope="module")
def paths(spark, published):
    """Return each applicant's root-to-leaf decision path through every tree."""
    nodes = {row[:2]: row for row in spark.read.parquet(published.nodes).collect()}
    features = read_feature_table(spark, published.features)
    source_names = list(map(source_name, features.schema))
    paths_by_applicant = defaultdict(list)
    for row in features.collect():
        values = dict(zip(source_names, row, strict=True))
        for round_no in range(1, max(nodes)[0] + 1):
            path = [nodes[round_no, 0]]
            while (node := path[-1]).leaf_value is None:
                value = values[node.source_name]
                encoded = (
                    MISSING_SENTINEL
                    if value is None
                    else max(min(value, MAX_FEATURE_VALUE), -MAX_FEATURE_VALUE)
                )
                path.append(
                    nodes[
                        round_no,
                        node.left_id if encoded <= node.threshold else node.right_id,
                    ]
                )
            paths_by_applicant[row.sk_id_curr].append(path)
    return paths_by_applicant


@pytest.fixture(scope="module")
def train_labels(spark, small_dir):
    train_df = applicants.stratified_split(spark, small_dir).filter(
        "split_name = 'train'"
    )
    return dict(train_df.select("sk_id_curr", "target").collect())


def probability(paths):
    return 1 / (1 + math.exp(-sum(path[-1].leaf_value for path in paths)))


def test_node_table_reproduces_every_score(spark, published, paths):
    for row in spark.read.parquet(f"{published.model}/training_scores").collect():
        assert probability(paths[row.sk_id_curr]) == pytest.approx(
            row.default_probability, abs=1e-12
        )


def test_nodes_report_training_row_counts_and_residuals(paths, train_labels):
    class_counts = Counter(train_labels.values())
    samples_by_node = defaultdict(list)
    for applicant_id, label in train_labels.items():
        for tree_index, path in enumerate(paths[applicant_id]):
            for node in path:
                samples_by_node[node].append(
                    (
                        label - probability(paths[applicant_id][:tree_index]),
                        1 / class_counts[label],
                    )
                )
    assert max(node.round_no for node in samples_by_node) > 1
    for node, samples in samples_by_node.items():
        residuals, weights = zip(*samples, strict=True)
        assert node.train_rows == len(samples)
        assert node.mean_residual == pytest.approx(
            np.average(residuals, weights=weights), abs=1e-9
        )


def test_reasons_are_top_positive_feature_contributions(
    spark, published, paths, train_labels
):
    leaf_values_by_node = defaultdict(list)
    for path in (path for applicant_id in train_labels for path in paths[applicant_id]):
        for node in path:
            leaf_values_by_node[node].append(path[-1].leaf_value)
    node_means = {node: np.mean(values) for node, values in leaf_values_by_node.items()}
    input_paths = published.features, published.model
    rows = explain_feature_table(spark, *input_paths, published.explanations).collect()
    assert len(rows) == len(paths) and {len(row.reasons) for row in rows} == {
        0,
        1,
        2,
        3,
        4,
    }
    for row in rows:
        contributions = Counter()
        for parent, child in (
            edge for path in paths[row.sk_id_curr] for edge in pairwise(path)
        ):
            contributions[parent.source_name] += node_means[child] - node_means[parent]
        top_contributions = dict((+contributions).most_common(4))
        assert (row.reasons, row.reason_contributions) == (
            list(top_contributions),
            pytest.approx([*top_contributions.values()]),
        )
        total = (
            row.mean_log_odds + sum(row.reason_contributions) + row.other_contribution
        )
        assert total == pytest.approx(row.log_odds)
        assert row.default_probability == pytest.approx(
            probability(paths[row.sk_id_curr])
        )


def test_jobs_require_only_saved_artifacts(spark, published, tmp_path):
    input_args = ["--features", published.features, "--model", published.model]
    assert main(["export-trees", *input_args, "--output", f"{tmp_path}/nodes"]) == 0
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/nodes"), spark.read.parquet(published.nodes)
    )
    with pytest.raises(MissingInputError, match="feature table"):
        explain_feature_table(
            spark, f"{tmp_path}/nowhere", published.model, f"{tmp_path}/out"
        )


def test_explain_scores_does_not_explode_or_shuffle(spark, published):
    features = read_feature_table(spark, published.features)
    model = DefaultModel.load(spark, published.model)
    nodes = spark.read.parquet(published.nodes)
    plan = physical_plan(explain_scores(features, model, nodes))
    assert "Exchange" not in plan and "Generate" not in plan


def test_model_without_splits_returns_no_reasons(spark):
    tiny_df = spark.range(9).selectExpr(
        "int(id) AS sk_id_curr", "int(id % 2) AS target", "id AS x"
    )
    model, _ = fit_default_model(
        tiny_df, replace(SHORT_TRAINING, max_rounds=2, patience=None)
    )
    rows = explain_scores(tiny_df, model, build_node_table(model, tiny_df)).collect()
    assert [(row.reasons, row.other_contribution) for row in rows] == [([], 0)] * 9
    assert rows[0].log_odds == pytest.approx(rows[0].mean_log_odds)


def test_node_table_counts_leaf_rows_without_exploding_per_tree(spark, published):
    features = read_feature_table(spark, published.features)
    model = DefaultModel.load(spark, published.model)
    nodes = build_node_table(model, features)
    assert "posexplode" not in physical_plan(nodes)
    grouped_by_leaf = (
        model.trace(features, []).selectExpr("posexplode(leaves)").groupBy("pos", "col")
    )
    leaf_nodes = (
        nodes.filter("leaf_value IS NOT NULL").orderBy("round_no", "node_id").collect()
    )
    expected = [count for *_, count in sorted(grouped_by_leaf.count().collect())]
    assert [row.train_rows for row in leaf_nodes] == expected
