"""Training, scoring and persistence for the credit default model and its feature manifest."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession

from riskframe.errors import UnreadableInputError
from riskframe.functions.names import clean_name
from riskframe.functions.sql import aliased_columns
from riskframe.model.boosting import BoostingSettings, ModelVariant, boost
from riskframe.model.curve import LearningCurve
from riskframe.model.manifest import Manifest
from riskframe.model.matrix import to_feature_vector, coded
from riskframe.model.trees import TreeEnsemble
from riskframe.operators.sampling import SEED, Holdout, stratified_holdout
from riskframe.schema import APPLICANT_ID, IS_LABELLED, LABEL
from riskframe.sources.files import join_path, require_path
from riskframe.sources.tables import require_columns, small_table

PROBABILITY = "default_probability"
TOP_FEATURES = 20

_TREES_FOLDER = "trees"
_MANIFEST_FOLDER = "features"


def _uid(manifest: Manifest) -> str:
    return f"default_model_{manifest.fingerprint}"


@dataclass(frozen=True)
class DefaultModel:
    """A fitted model that scores batch or streaming DataFrames in the JVM without a shuffle."""

    trees: TreeEnsemble
    manifest: Manifest

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> Self:
        """Load a model written by :meth:`save` and validate that its trees match its manifest."""
        require_path(spark, join_path(model_dir, _TREES_FOLDER), "model")
        manifest = Manifest.load(spark, join_path(model_dir, _MANIFEST_FOLDER))
        trees = TreeEnsemble.load(spark, join_path(model_dir, _TREES_FOLDER))
        if trees.uid != _uid(manifest) or trees.width != len(manifest):
            raise UnreadableInputError(
                f"The feature list at {model_dir} is not the model's own."
            )
        return cls(trees, manifest)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the tree ensemble and feature manifest, overwriting any existing model."""
        self.manifest.save(spark, join_path(model_dir, _MANIFEST_FOLDER))
        self.trees.save(join_path(model_dir, _TREES_FOLDER))

    @property
    def input_positions(self) -> list[int]:
        """Sorted manifest indices of the features used in at least one split."""
        return sorted(self.trees.split_counts)

    @property
    def inputs(self) -> Manifest:
        """Manifest of the features used in at least one split. Scoring reads only these."""
        return Manifest(
            tuple(self.manifest.source_names[index] for index in self.input_positions)
        )

    def _trees_of_inputs(self, spark: SparkSession) -> TreeEnsemble:
        """Return the ensemble reindexed for a feature vector containing only ``inputs``.

        Expanding the inputs to a full feature vector generates more code than the JVM will compile.
        """
        return self.trees.narrowed(spark, self.input_positions)

    def score_values(
        self, df: DataFrame, values_expr: str, keep_cols: Sequence[str]
    ) -> DataFrame:
        """Score an array of ``inputs``, returning ``keep_cols`` and the probability of default."""
        probability = vector_to_array("probability")[1].alias(PROBABILITY)
        vectors_df = df.select(*keep_cols, to_feature_vector(coded(values_expr)))
        scored_df = self._trees_of_inputs(df.sparkSession).transform(vectors_df)
        return scored_df.select(*keep_cols, probability)

    def trace(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Return ``keep_cols`` with each tree's leaf (``leaves``) and log-odds (``stages``)."""
        vectors_df = df.select(
            *keep_cols, to_feature_vector(coded(self.inputs.values_in(df)))
        )
        staged_df = self._trees_of_inputs(df.sparkSession).with_stages(vectors_df)
        return staged_df.select(*keep_cols, "leaves", "stages")

    def score(self, df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
        """Score a feature table. Features that it lacks count as missing."""
        return self.score_values(df, self.inputs.values_in(df), keep_cols)

    def most_used(self) -> list[tuple[str, int]]:
        """Return the source name and split count of each used feature, highest count first."""
        split_counts = [
            (self.manifest.source_names[index], count)
            for index, count in sorted(self.trees.split_counts.items())
        ]
        return sorted(split_counts, key=lambda entry: (-entry[1], clean_name(entry[0])))

    def split_importance(
        self, spark: SparkSession, top_n: int = TOP_FEATURES
    ) -> DataFrame:
        """Return the ``top_n`` features ranked by split count."""
        ranking = self.most_used()
        total_splits = sum(count for _, count in ranking)
        rows = [
            (rank, clean_name(name), count, total_splits)
            for rank, (name, count) in enumerate(ranking[:top_n], start=1)
        ]
        schema = "importance_rank int, feature string, split_count bigint, total_splits bigint"
        return small_table(spark, rows, schema)


def labelled_rows(df: DataFrame) -> DataFrame:
    """The applicants of a feature table whose outcome is known."""
    require_columns(df, (APPLICANT_ID, LABEL), "feature table")
    return df.filter(IS_LABELLED)


def sample_holdout(df: DataFrame, seed: int = SEED) -> Holdout:
    """The stratified fifth of a feature table's labelled rows that a model is judged on."""
    return stratified_holdout(labelled_rows(df), APPLICANT_ID, LABEL, seed=seed)


def fit_default_models(
    df: DataFrame,
    settings: BoostingSettings,
    fold_expr: str,
    wanted: Sequence[tuple[Manifest, int]],
) -> list[tuple[DefaultModel, LearningCurve]]:
    """Fit several models on the labelled rows of a feature table, which are binned only once.

    Args:
        features: The feature table.
        settings: How to boost.
        part: An expression that deals the rows into a few numbered parts.
        wanted: For each model, its features and the part that it holds out.
    """
    feature_names = dict.fromkeys(
        name for manifest, _ in wanted for name in manifest.source_names
    )
    indices = {name: index for index, name in enumerate(feature_names)}
    examples_df = labelled_rows(df).select(
        *aliased_columns(
            key=f"bigint({APPLICANT_ID})",
            label=f"int({LABEL})",
            part=f"int({fold_expr})",
        ),
        *aliased_columns(values=Manifest(tuple(feature_names)).values_in(df)),
    )
    variants = [
        ModelVariant(
            _uid(manifest),
            [indices[name] for name in manifest.source_names],
            holdout_fold,
        )
        for manifest, holdout_fold in wanted
    ]
    fit_results = boost(examples_df, len(feature_names), settings, variants)
    return [
        (DefaultModel(trees, manifest), curve)
        for (trees, curve), (manifest, _) in zip(fit_results, wanted, strict=True)
    ]


def fit_default_model(
    df: DataFrame,
    settings: BoostingSettings,
    holdout_condition: str = "false",
    manifest: Manifest | None = None,
) -> tuple[DefaultModel, LearningCurve]:
    """Fit a model on the labelled rows of a feature table.

    Args:
        features: The feature table.
        settings: How to boost.
        held_out: A condition for rows that no tree is fitted on; early stopping watches them.
        manifest: The features to use; all of the table's by default.
    """
    manifest = Manifest.of(df) if manifest is None else manifest
    [fit_result] = fit_default_models(df, settings, holdout_condition, [(manifest, 1)])
    return fit_result
