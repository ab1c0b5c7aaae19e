"""Model auditing: export trees as a node table and explain scores with feature contributions."""

from collections.abc import Mapping, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.errors import UnreadableInputError
from riskframe.functions.sql import double, aliased_columns
from riskframe.model.default_model import PROBABILITY, DefaultModel
from riskframe.model.histograms import assign_leaf_nodes
from riskframe.model.manifest import Manifest
from riskframe.model.matrix import encode_matrix
from riskframe.model.trees import Node, leaf_paths
from riskframe.operators.batches import to_transposed_matrix, map_batches
from riskframe.operators.sampling import balancing_weight, count_by_class
from riskframe.schema import APPLICANT_ID, LABEL
from riskframe.sources.tables import small_table

TOP_REASONS = 4
# Class weights are balanced in training, so boosting starts from zero log-odds.
BASE_LOG_ODDS = 0.0

_NODE_SCHEMA = (
    "round_no int, node_id int, source_name string, threshold double, left_id int, right_id int, "
    "leaf_value double, base_log_odds double"
)
_EXPLAINED_SCHEMA = (
    "log_odds double, reasons array<string>, reason_contributions array<double>, "
    "other_contribution double"
)


def _extract_splits(nodes: Sequence[Node], place_of: Mapping[int, int]) -> list[tuple]:
    """Return each internal node's id, feature index into the values, threshold and children."""
    return [
        (node_id, place_of[node.feature], node.threshold, node.left, node.right)
        for node_id, node in enumerate(nodes)
        if node.feature is not None
    ]


def _compute_leaf_totals(
    batch: pa.RecordBatch, trees: Sequence[Sequence[Node]], place_of: Mapping[int, int]
) -> dict:
    """Compute the row count, total weight and weighted residual sum for each tree and leaf."""
    values = encode_matrix(to_transposed_matrix(batch["values"]))
    log_odds = BASE_LOG_ODDS
    labels = batch["label"].to_numpy()
    weights = batch["weight"].to_numpy()
    totals = []
    for tree_id, nodes in enumerate(trees):
        row_leaf_ids = assign_leaf_nodes(
            values, _extract_splits(nodes, place_of)
        ).astype(np.intp)
        row_stats = None, weights, weights * (labels - 1 / (1 + np.exp(-log_odds)))
        leaf_ids = [
            node_id for node_id, node in enumerate(nodes) if node.feature is None
        ]
        sums = [
            np.bincount(row_leaf_ids, stat, len(nodes))[leaf_ids] for stat in row_stats
        ]
        totals.append(
            [np.full(len(leaf_ids), tree_id), np.arange(len(leaf_ids)), *sums]
        )
        log_odds = log_odds + np.take([node.value for node in nodes], row_leaf_ids)
    columns = map(np.concatenate, zip(*totals, strict=True))
    return dict(
        zip(("tree", "leaf", "reached", "weight", "residual"), columns, strict=True)
    )


def build_node_table(model: DefaultModel, train_df: DataFrame) -> DataFrame:
    """Return one row per node with its training statistics, sufficient to reproduce every score.

    ``train_rows`` counts all ``train_df`` rows that reach the node, and ``mean_residual`` is the
    class-weighted mean of their label minus their probability before the node's boosting round.
    """
    spark = train_df.sparkSession
    names = dict(enumerate(model.manifest.source_names))
    node_rows, paths = [], []
    for tree_id, tree_nodes in enumerate(model.trees.nodes):
        paths += [
            (tree_id, leaf, path) for leaf, path in enumerate(leaf_paths(tree_nodes))
        ]
        for node_id, (value, feature, *split_fields) in enumerate(tree_nodes):
            leaf_value = value if feature is None else None
            node_rows.append(
                (
                    tree_id + 1,
                    node_id,
                    names.get(feature),
                    *split_fields,
                    leaf_value,
                    BASE_LOG_ODDS,
                )
            )
    weight = balancing_weight(LABEL, count_by_class(train_df, LABEL))
    values_expr = f"CAST({model.inputs.values_in(train_df)} AS array<double>)"
    feature_to_index = {
        feature: index for index, feature in enumerate(model.input_positions)
    }
    batch_stats_df = map_batches(
        train_df.select(
            *aliased_columns(
                label=f"double({LABEL})", weight=weight, values=values_expr
            )
        ).fillna(0),
        partial(
            _compute_leaf_totals, trees=model.trees.nodes, place_of=feature_to_index
        ),
        "tree int, leaf int, reached bigint, weight double, residual double",
    )
    leaf_stats_df = (
        batch_stats_df.filter("reached > 0")
        .groupBy("tree", "leaf")
        .agg(
            *aliased_columns(
                reached="sum(reached)", weight="sum(weight)", residual="sum(residual)"
            )
        )
    )
    mean_residual = "try_divide(sum(residual), sum(weight))"
    paths_df = small_table(spark, paths, "tree int, leaf int, path array<int>")
    node_stats_df = (
        leaf_stats_df.join(paths_df, ["tree", "leaf"])
        .selectExpr("*", "tree + 1 AS round_no", "explode(path) AS node_id")
        .groupBy("round_no", "node_id")
        .agg(*aliased_columns(train_rows="sum(reached)", mean_residual=mean_residual))
    )
    nodes_df = small_table(spark, node_rows, _NODE_SCHEMA).join(
        node_stats_df, ["round_no", "node_id"], "left"
    )
    return nodes_df.fillna({"train_rows": 0})


class _TreeContributions(NamedTuple):
    """A tree's splits, node values and per-leaf contributions of the features in ``places``."""

    tests: list[tuple]
    values: np.ndarray
    places: list[int]
    credited: np.ndarray
    mean: float


def _compute_contributions(
    nodes: Sequence[Node], counts: Sequence[int], place_of: Mapping[int, int]
) -> _TreeContributions:
    splits = _extract_splits(nodes, place_of)
    values = np.array([node.value for node in nodes])
    expected = values.copy()
    for node_id, *_, left, right in reversed(splits):
        left_fraction = (
            counts[left] / (counts[left] + counts[right])
            if counts[left] + counts[right]
            else 0.5
        )
        expected[node_id] = (
            left_fraction * expected[left] + (1 - left_fraction) * expected[right]
        )
    feature_indices = sorted({index for _, index, *_ in splits})
    contributions = np.zeros((len(feature_indices), len(nodes)))
    for path in leaf_paths(nodes):
        for parent, child in pairwise(path):
            feature_row = feature_indices.index(place_of[nodes[parent].feature])
            contributions[feature_row, path[-1]] += expected[child] - expected[parent]
    return _TreeContributions(
        splits, values, feature_indices, contributions, expected[0]
    )


def _explain_batch(
    batch: pa.RecordBatch,
    trees: Sequence[_TreeContributions],
    names: Sequence[str],
    reasons: int,
) -> dict:
    """Explain a batch whose ``values`` are ordered by the sorted feature ``names``."""
    values = encode_matrix(to_transposed_matrix(batch["values"]))
    log_odds = np.full(batch.num_rows, BASE_LOG_ODDS)
    contributions = np.zeros(values.shape)
    for tree in trees:
        row_leaf_ids = assign_leaf_nodes(values, tree.tests).astype(np.intp)
        log_odds += tree.values.take(row_leaf_ids)
        for feature_index, leaf_contributions in zip(
            tree.places, tree.credited, strict=True
        ):
            contributions[feature_index] += leaf_contributions.take(row_leaf_ids)
    top_indices = np.argsort(-contributions.T, axis=1, kind="stable")[:, :reasons]
    top_contributions = np.take_along_axis(contributions.T, top_indices, axis=1)
    is_positive = top_contributions > 0
    np.put_along_axis(
        contributions.T, top_indices, np.minimum(top_contributions, 0), axis=1
    )
    offsets = np.append(0, np.cumsum(is_positive.sum(axis=1))).astype(np.int32)
    reason_names = pa.array(names, pa.string()).take(top_indices[is_positive])
    return {
        APPLICANT_ID: batch[APPLICANT_ID],
        "log_odds": log_odds,
        "reasons": pa.ListArray.from_arrays(offsets, reason_names),
        "reason_contributions": pa.ListArray.from_arrays(
            offsets, top_contributions[is_positive]
        ),
        "other_contribution": contributions.sum(axis=0),
    }


def explain_scores(
    features_df: DataFrame,
    model: DefaultModel,
    nodes_df: DataFrame,
    reasons: int = TOP_REASONS,
) -> DataFrame:
    """Return each applicant's score and the features that raised it most above the training mean.

    A node's expected value is the mean leaf value of the training rows that reach it, using counts
    from :func:`build_node_table`. Each split on a decision path attributes the change in expected
    value to its feature. Contributions are summed and ranked per row, without a shuffle.
    """
    node_counts = nodes_df.select("round_no", "node_id", "train_rows").collect()
    if len(node_counts) != sum(map(len, model.trees.nodes)):
        raise UnreadableInputError("The node table is not the model's own.")
    train_rows = {row[:2]: row.train_rows for row in node_counts}
    names = tuple(sorted(model.inputs.source_names))
    feature_to_index = {
        feature: names.index(model.manifest.source_names[feature])
        for feature in model.input_positions
    }
    trees = [
        _compute_contributions(
            nodes,
            [train_rows[round_no, node_id] for node_id in range(len(nodes))],
            feature_to_index,
        )
        for round_no, nodes in enumerate(model.trees.nodes, start=1)
    ]
    values_expr = f"CAST({Manifest(names).values_in(features_df)} AS array<double>)"
    explained_df = map_batches(
        features_df.select(APPLICANT_ID, *aliased_columns(values=values_expr)),
        partial(_explain_batch, trees=trees, names=names, reasons=reasons),
        f"{APPLICANT_ID} {features_df.schema[APPLICANT_ID].dataType.simpleString()}, {_EXPLAINED_SCHEMA}",
    )
    return explained_df.selectExpr(
        APPLICANT_ID,
        f"1 / (1 + exp(-log_odds)) AS {PROBABILITY}",
        "log_odds",
        f"{double(BASE_LOG_ODDS + sum(tree.mean for tree in trees))} AS mean_log_odds",
        "reasons",
        "reason_contributions",
        "other_contribution",
    )
