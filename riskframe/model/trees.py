"""Regression trees and MLlib conversion. Only this module accesses the JVM models directly.

PySpark can neither read a tree's nodes nor assemble a boosted model from trees, and its wrapper
copies every tree's parameters into Python on load, which takes longer than scoring does.
"""

import json
import math
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby
from typing import NamedTuple, Self

import numpy as np
from py4j.java_gateway import JavaClass, JavaObject
from pyspark import SparkContext
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.errors import UnreadableInputError
from riskframe.functions.sql import constant
from riskframe.model.cuts import Cut, SplitFinder
from riskframe.model.histograms import LevelHistograms, Split, TreeUpdate
from riskframe.model.matrix import VECTOR_COL
from riskframe.sources.files import join_path
from riskframe.sources.tables import read_parquet

# Expressions that extract the Node fields from MLlib's saved node table.
_SAVED_NODE_EXPRS = (
    "nodeData.prediction",
    "nullif(nodeData.split.featureIndex, -1)",
    "get(nodeData.split.leftCategoriesOrThreshold, 0)",
    "nullif(nodeData.leftChild, -1)",
    "nullif(nodeData.rightChild, -1)",
)


class Node(NamedTuple):
    """A node in a preorder list. Inputs <= ``threshold`` go left; leaves only set ``value``."""

    value: float
    feature: int | None = None
    threshold: float | None = None
    left: int | None = None
    right: int | None = None


def leaf_paths(
    nodes: Sequence[Node], path: tuple[int, ...] = (0,)
) -> Iterator[tuple[int, ...]]:
    """Yield the node indices of each root-to-leaf path, in MLlib's leaf index order."""
    node = nodes[path[-1]]
    if node.feature is None:
        yield path
    else:
        yield from leaf_paths(nodes, (*path, node.left))
        yield from leaf_paths(nodes, (*path, node.right))


def _ml_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, f"org.apache.spark.ml.{name}")


def make_feature_sampler(
    spark: SparkSession, num_features: int, fraction: float
) -> Callable[[int], Iterator[list]]:
    """Return a function that yields per-node feature subsets for a seed, sampled as in MLlib."""
    jvm = spark._jvm
    subset_size = math.ceil(fraction * num_features)
    reservoir_sample = getattr(
        jvm, "org.apache.spark.util.random.SamplingUtils"
    ).reservoirSampleAndCount
    features = jvm.PythonUtils.toSeq(list(range(num_features)))
    int_class_tag = jvm.scala.reflect.ClassTag.Int()
    random_class = jvm.java.util.Random
    array_to_string = jvm.java.util.Arrays.toString

    def sample_subsets(seed: int) -> Iterator[list[int]]:
        rng = random_class(seed)
        while True:
            sample = reservoir_sample(
                features.iterator(), subset_size, rng.nextLong(), int_class_tag
            )
            yield json.loads(array_to_string(sample._1()))

    return sample_subsets


def _best_splits(
    splits: Sequence[Split], cuts: Mapping[int, Cut], max_splits: int
) -> list[Split]:
    """Select up to ``max_splits`` splits in best-first (leaf-wise) growth order."""
    splits_by_node, leaves, selected = (
        {split.node: split for split in splits},
        {"": 0},
        [],
    )
    while len(selected) < max_splits:
        candidates = [
            (cuts[node].gain, path) for path, node in leaves.items() if node in cuts
        ]
        if not candidates:
            break
        _, path = max(candidates)
        selected.append(splits_by_node[leaves.pop(path)])
        leaves |= {f"{path}l": selected[-1].left, f"{path}r": selected[-1].right}
    return selected


@dataclass(frozen=True)
class Tree:
    """A regression tree with nodes indexed in creation order.

    Attributes:
        thresholds: The split threshold of each internal node.
        totals: The row count, gradient sum and Hessian sum of each node.
    """

    splits: Sequence[Split]
    thresholds: Mapping[int, float]
    totals: np.ndarray

    @classmethod
    def fit(
        cls,
        build_histograms: Callable[[Sequence[Split], Sequence[int]], LevelHistograms],
        finder: SplitFinder,
        feature_subsets: Iterator[list[int]],
        max_leaves: int,
    ) -> Self:
        """Grow a tree level-wise, then prune it to at most ``max_leaves`` leaves.

        Uses histogram subtraction: only the smaller child's histogram is built from the data, and
        its sibling's is derived by subtracting it from the parent's.
        """
        level = build_histograms([], [0])
        (root_histogram,) = level.sums
        histograms, totals, splits, cuts = (
            {0: root_histogram},
            [finder.totals(root_histogram)],
            [],
            {},
        )
        for remaining_levels in reversed(range(math.ceil(math.log2(max_leaves)))):
            level_splits = []
            for node in sorted(histograms, reverse=True):
                is_impure = level.lowest[node] < level.highest[node]
                if is_impure and (
                    cut := finder.best(histograms[node], next(feature_subsets))
                ):
                    cuts[node], left = cut, len(totals)
                    level_splits.append(
                        Split(node, cut.feature, cut.last_bin, left, left + 1)
                    )
                    totals += [cut.left, totals[node] - cut.left]
            splits += level_splits
            if not (level_splits and remaining_levels):
                break
            siblings = [
                sorted(split[-2:], key=lambda child: totals[child][0])
                for split in level_splits
            ]
            level = build_histograms(splits, [smaller for smaller, _ in siblings])
            parent_histograms, histograms = histograms, {}
            for split, (smaller, larger), sums in zip(
                level_splits, siblings, level.sums, strict=True
            ):
                histograms |= {
                    smaller: sums,
                    larger: parent_histograms[split.node] - sums,
                }
        selected = [
            finder.centred(split, root_histogram)
            for split in _best_splits(splits, cuts, max_leaves - 1)
        ]
        thresholds = {
            split.node: finder.edges[split.feature][split.last_bin]
            for split in selected
        }
        return cls(selected, thresholds, np.array(totals))

    @property
    def values(self) -> np.ndarray:
        """Each node's Newton step."""
        return self.totals[:, 1] / self.totals[:, 2]

    def step(self, learning_rate: float) -> TreeUpdate:
        """Return the tree scaled by the learning rate, for executors to apply to binned rows."""
        return TreeUpdate(self.splits, learning_rate * self.values)

    @property
    def nodes(self) -> list[Node]:
        """The nodes in preorder."""
        splits_by_node = {split.node: split for split in self.splits}
        values = self.values
        nodes = []

        def visit(node: int) -> int:
            index, value = len(nodes), float(values[node])
            nodes.append(Node(value))
            if split := splits_by_node.get(node):
                children = visit(split.left), visit(split.right)
                nodes[index] = Node(
                    value, split.feature, self.thresholds[node], *children
                )
            return index

        visit(0)
        return nodes


def _to_mllib_tree(
    spark: SparkSession, uid: str, tree: Tree, num_features: int
) -> JavaObject:
    """Convert a tree to an MLlib model. Node impurity is the variance of its subtree's leaves."""
    class_names = ("LeafNode", "InternalNode", "ContinuousSplit")
    leaf_class, internal_class, split_class = (
        _ml_class(spark, f"tree.{name}") for name in class_names
    )
    variance_calculator = getattr(
        spark._jvm, "org.apache.spark.mllib.tree.impurity.VarianceCalculator"
    )
    parse_vector = getattr(spark._jvm, "org.apache.spark.mllib.linalg.Vectors").parse
    splits_by_node = {split.node: split for split in tree.splits}

    def build_node(node: int) -> tuple[JavaObject, float, float]:
        """Return the JVM node and its leaves' weighted sums of squares, raw and centred (SSE)."""
        row_count, gradient, hessian = tree.totals[node].tolist()
        value = gradient / hessian
        split = splits_by_node.get(node)
        children = [build_node(split.left), build_node(split.right)] if split else []
        sum_squares = (
            sum(child_squares for _, child_squares, _ in children)
            if split
            else value * gradient
        )
        sse = max(sum_squares - value * gradient, 0.0)
        stats = variance_calculator(
            parse_vector(json.dumps([hessian, gradient, sum_squares])).toArray(),
            int(row_count),
        )
        if not split:
            return leaf_class(value, 0.0, stats), sum_squares, sse
        gain = max(sse - sum(child_sse for *_, child_sse in children), 0.0) / hessian
        split_args = (
            children[0][0],
            children[1][0],
            split_class(split.feature, tree.thresholds[node]),
        )
        return (
            internal_class(value, sse / hessian, gain, *split_args, stats),
            sum_squares,
            sse,
        )

    return _ml_class(spark, "regression.DecisionTreeRegressionModel")(
        uid, build_node(0)[0], num_features
    )


def _to_java_array(element_class: JavaClass, values: Sequence) -> JavaObject:
    java_array = SparkContext._gateway.new_array(element_class, len(values))
    java_array[:] = values
    return java_array


class TreeEnsemble:
    """An MLlib ``GBTClassificationModel`` wrapper. Saved models load in any Spark application.

    Attributes:
        nodes: Each tree's nodes, with values scaled to log-odds contributions.
    """

    _MODEL_CLASS = "classification.GBTClassificationModel"

    def __init__(self, model: JavaObject, nodes: Sequence[Sequence[Node]]):
        self._model, self._unweighted = model, nodes
        # MLlib's margin is half the log-odds.
        self.nodes = [
            [node._replace(value=2 * weight * node.value) for node in tree_nodes]
            for tree_nodes, weight in zip(nodes, model.treeWeights(), strict=True)
        ]

    @classmethod
    def of(
        cls,
        spark: SparkSession,
        uid: str,
        trees: Sequence[Tree],
        learning_rate: float,
        num_features: int,
    ) -> Self:
        """Build a classifier whose log-odds are ``learning_rate`` times the summed tree outputs."""
        tree_class = _ml_class(spark, "regression.DecisionTreeRegressionModel")
        tree_models = _to_java_array(
            tree_class,
            [_to_mllib_tree(spark, uid, tree, num_features) for tree in trees],
        )
        weights = _to_java_array(spark._jvm.double, [learning_rate / 2] * len(trees))
        model = _ml_class(spark, cls._MODEL_CLASS)(
            uid, tree_models, weights, num_features
        )
        return cls(model.setFeaturesCol(VECTOR_COL), [tree.nodes for tree in trees])

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved classifier, reading its nodes from MLlib's node table."""
        model = _ml_class(spark, cls._MODEL_CLASS).load(path)
        nodes_df = read_parquet(spark, join_path(path, "data"), "model's node table")
        rows = sorted(
            nodes_df.selectExpr("treeID", "nodeData.id", *_SAVED_NODE_EXPRS).collect()
        )
        if len(rows) != model.totalNumNodes():
            raise UnreadableInputError(
                f"The node table at {path} does not match the model."
            )
        rows_by_tree = groupby(rows, key=lambda row: row.treeID)
        return cls(
            model,
            [[Node(*row[2:]) for row in tree_rows] for _, tree_rows in rows_by_tree],
        )

    def save(self, path: str) -> None:
        """Save the classifier, overwriting any existing model at ``path``."""
        self._model.write().overwrite().save(path)

    def narrowed(self, spark: SparkSession, feature_indices: Sequence[int]) -> Self:
        """Reindex the classifier to ``feature_indices``, which must include every split feature.

        The result has no node statistics, so it can score but cannot be saved.
        """
        class_names = ("LeafNode", "InternalNode", "ContinuousSplit")
        leaf_class, internal_class, split_class = (
            _ml_class(spark, f"tree.{name}") for name in class_names
        )
        tree_class = _ml_class(spark, "regression.DecisionTreeRegressionModel")
        index_map = {feature: index for index, feature in enumerate(feature_indices)}
        uid = self.uid
        weights = self._model.treeWeights()
        num_features = len(feature_indices)

        def build_node(nodes: Sequence[Node], index: int) -> JavaObject:
            value, feature, threshold, left, right = nodes[index]
            if feature is None:
                return leaf_class(value, 0.0, None)
            split_args = (
                build_node(nodes, left),
                build_node(nodes, right),
                split_class(feature, threshold),
            )
            return internal_class(value, 0.0, 0.0, *split_args, None)

        reindexed = [
            [node._replace(feature=index_map.get(node.feature)) for node in tree_nodes]
            for tree_nodes in self._unweighted
        ]
        trees = [
            tree_class(uid, build_node(tree_nodes, 0), num_features)
            for tree_nodes in reindexed
        ]
        model_class = _ml_class(spark, self._MODEL_CLASS)
        model = model_class(
            uid, _to_java_array(tree_class, trees), weights, num_features
        )
        return type(self)(model.setFeaturesCol(VECTOR_COL), reindexed)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add MLlib's prediction columns, including the ``probability`` vector."""
        return DataFrame(self._model.transform(df._jdf), df.sparkSession)

    def _adding(
        self, df: DataFrame, set_output_cols: Callable[[JavaObject], JavaObject]
    ) -> DataFrame:
        """Add only the MLlib prediction columns enabled by ``set_output_cols``."""
        model = self._model.copy(_ml_class(df.sparkSession, "param.ParamMap")())
        base_model = (
            model.setRawPredictionCol("").setProbabilityCol("").setPredictionCol("")
        )
        return DataFrame(
            set_output_cols(base_model).transform(df._jdf), df.sparkSession
        )

    def with_stages(self, df: DataFrame) -> DataFrame:
        """Add per-tree arrays of leaf indices (``leaves``) and cumulative log-odds (``stages``)."""
        leaf_values = [
            [node.value for node in tree_nodes if node.feature is None]
            for tree_nodes in self.nodes
        ]
        values_by_tree = constant(leaf_values, "array<array<double>>")
        staged_df = (
            self._adding(
                df, lambda model: model.setLeafCol("leaves").setRawPredictionCol("raw")
            )
            .select(
                *df.columns,
                vector_to_array("leaves").cast("array<int>").alias("leaves"),
            )
            .withColumn(
                "stages",
                F.zip_with(values_by_tree, "leaves", lambda values, leaf: values[leaf]),
            )
        )
        # Prefix sum by recursive doubling: SQL has no array scan and appending would be quadratic.
        for power in range((self.tree_count - 1).bit_length()):
            add_shifted = (
                f"(total, at) -> total + coalesce(get(stages, at - {1 << power}), 0)"
            )
            staged_df = staged_df.withColumn(
                "stages", F.expr(f"transform(stages, {add_shifted})")
            )
        return staged_df

    @property
    def uid(self) -> str:
        """The UID assigned when the classifier was created."""
        return self._model.uid()

    @property
    def width(self) -> int:
        """The length of the feature vector."""
        return self._model.numFeatures()

    @property
    def tree_count(self) -> int:
        """The number of trees."""
        return len(self.nodes)

    @cached_property
    def split_counts(self) -> Counter[int]:
        """The number of splits on each feature index."""
        split_features = (
            node.feature for tree_nodes in self.nodes for node in tree_nodes
        )
        return Counter(feature for feature in split_features if feature is not None)
