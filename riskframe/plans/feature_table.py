"""The feature table, its variants, and what training derives from it."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.features.table import build_features, unpivot_features
from riskframe.functions.numeric import share
from riskframe.functions.sql import aliased_columns, texts
from riskframe.jobs.features import (
    QUICK_SAMPLE_SIZE,
    write_feature_table,
    write_sampled_feature_table,
)
from riskframe.jobs.narrow import narrow_tables
from riskframe.model import matrix
from riskframe.model.default_model import sample_holdout
from riskframe.model.manifest import Manifest
from riskframe.operators.metrics import roc_auc
from riskframe.operators.profile import describe_array, rank_by
from riskframe.operators.sampling import in_sample
from riskframe.operators.stability import stability_index
from riskframe.plans.applicants import all_applicants
from riskframe.schema import (
    APPLICANT_ID,
    BUREAU,
    INSTALLMENTS,
    IS_LABELLED,
    LABEL,
    POS_CASH,
    PREVIOUS,
)
from riskframe.sources.files import join_path, scratch_folder, scratch_path
from riskframe.sources.tables import load_sources

# History tables still available when the monthly bureau and credit card feeds are down.
HISTORY_DURING_OUTAGE = (BUREAU, PREVIOUS, POS_CASH, INSTALLMENTS)


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the wide feature table, one row per eligible applicant, without writing it."""
    return build_features(load_sources(spark, data_dir))


def _stored_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_feature_table(spark, data_dir, scratch_path(spark, "features"))


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the feature job and return the stored non-categorical values in long format."""
    return unpivot_features(_stored_feature_table(spark, data_dir))


def build_sampled_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table of 10,000 sampled applicants and return it in long form."""
    features_df, sample_size = write_sampled_feature_table(
        spark, data_dir, scratch_path(spark, "features")
    )
    return unpivot_features(features_df).selectExpr(
        "*", f"{sample_size}L AS sample_size"
    )


def build_feature_table_absent_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table without the monthly bureau and card feeds, in long form."""
    output_path = scratch_path(spark, "features")
    return unpivot_features(
        write_feature_table(spark, data_dir, output_path, HISTORY_DURING_OUTAGE)
    )


def build_features_from_narrowed_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Downcast the source tables, then build features, sample and holdout from those copies only.

    ``output_dir`` becomes a data directory of downcast tables, with the feature table under
    ``features``. Returns that table in long format, with each applicant's sample membership
    and split assignment.
    """
    output_dir = output_dir or scratch_folder(spark, "narrowed")
    narrow_tables(spark, data_dir, output_dir)
    features_df = write_feature_table(
        spark, output_dir, join_path(output_dir, "features")
    )
    sampling_exprs = {
        "in_sample": in_sample(
            all_applicants(spark, output_dir), APPLICANT_ID, QUICK_SAMPLE_SIZE
        ),
        "split_name": f"if({IS_LABELLED}, {sample_holdout(features_df).split_name}, NULL)",
    }
    long_df = unpivot_features(
        features_df.select("*", *aliased_columns(**sampling_exprs)),
        keep=tuple(sampling_exprs),
    )
    return long_df.selectExpr(
        f"bigint({APPLICANT_ID})", "column_name", "column_value", *sampling_exprs
    )


def feature_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and reload the ordered list of model features, without computing feature values."""
    return Manifest.of(feature_table(spark, data_dir)).save(
        spark, scratch_path(spark, "manifest")
    )


def training_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and encoded feature values for each labelled applicant."""
    features_df = _stored_feature_table(spark, data_dir)
    return matrix.training_matrix(features_df, Manifest.of(features_df))


def feature_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature's missing and infinite counts, range and mean; rank by most missing."""
    features_df = _stored_feature_table(spark, data_dir)
    manifest = Manifest.of(features_df)
    values_df = features_df.selectExpr(f"{manifest.values_in(features_df)} AS values")
    return describe_array(values_df, "values", manifest.source_names).selectExpr(
        "feature AS source_name",
        "null_count AS missing_count",
        f"{share('null_count', 'row_count')} AS missing_share",
        "infinite_count",
        "min_value",
        "max_value",
        "mean_value",
        f"{rank_by('null_count', 'feature')} AS missing_rank",
    )


def population_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's population stability index (PSI), unlabelled vs. labelled rows."""
    features_df = _stored_feature_table(spark, data_dir)
    manifest = Manifest.of(features_df)
    input_cols = aliased_columns(
        is_base=f"({IS_LABELLED}) IS TRUE", values=manifest.values_in(features_df)
    )
    return stability_index(features_df.select(*input_cols), manifest.source_names)


def feature_auc_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen all features before training by their univariate AUC on non-missing values.

    ``gini`` is 0 for an uninformative feature and 1 for a perfect predictor, in either direction.
    A value near 1 over many rows suggests target leakage.
    """
    labelled_df = _stored_feature_table(spark, data_dir).filter(IS_LABELLED)
    manifest = Manifest.of(labelled_df)
    long_df = labelled_df.selectExpr(
        LABEL, f"posexplode({manifest.values_in(labelled_df)}) AS (place, value)"
    )
    return roc_auc(long_df, LABEL, "value", by=["place"]).selectExpr(
        f"{texts(manifest.source_names)}[place] AS source_name",
        "positives",
        "negatives",
        "auc",
        "abs(2 * auc - 1) AS gini",
    )
