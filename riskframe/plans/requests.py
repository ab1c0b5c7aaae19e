"""Scoring request analysis: payload shapes, fields, rejected requests, coverage and drift."""

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions.numeric import number, share
from riskframe.functions.sql import aliased_columns, quote_identifier, texts
from riskframe.model.manifest import Manifest
from riskframe.operators.columns import with_columns_evaluated_once
from riskframe.operators.partitioning import ensure_min_parallelism
from riskframe.operators.profile import describe, describe_array
from riskframe.operators.requests import (
    validate_requests,
    field_count,
    request_fields,
    request_values,
    with_shape,
)
from riskframe.plans.applicants import (
    all_applicants,
    numeric_application_features,
    labelled_applicants,
)
from riskframe.plans.feature_table import feature_table
from riskframe.schema import REQUESTS
from riskframe.sources.files import materialize, scratch_path
from riskframe.sources.tables import load_table, write_parquet

# Numeric application form fields that any caller should be able to provide.
FORM_FIELDS = (
    "cnt_children",
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    "amt_goods_price",
    "days_birth",
    "days_employed",
    "days_id_issued",
    "own_car_age",
    "region_rating",
    "flag_mobile",
    "flag_email",
    "ext_source_1",
    "ext_source_2",
    "ext_source_3",
    "ext_risk_score",
    "home_area_avg",
    "home_floors_avg",
    "cnt_inquiries_year",
)


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_parallelism(load_table(spark, data_dir, REQUESTS), "request_id")


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request body's shape and, if it is well formed, its field count."""
    parsed_df = with_shape(_requests(spark, data_dir))
    return parsed_df.select(
        "request_id", "shape", *aliased_columns(field_count=field_count())
    )


def clean_request_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's fields, deduplicated by cleaned key, with values parsed as numbers."""
    fields_df = request_fields(_requests(spark, data_dir), "request_id")
    return fields_df.filter("clean_key IS NOT NULL").drop("is_last")


def align_request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid requests with one column per form field; missing fields are null."""
    validated_df = validate_requests(_requests(spark, data_dir), FORM_FIELDS)
    aligned_df = with_columns_evaluated_once(
        validated_df.filter("error IS NULL"), sent=request_values(FORM_FIELDS)
    )
    field_exprs = {name: f"sent[{index}]" for index, name in enumerate(FORM_FIELDS)}
    return aligned_df.select("request_id", *aliased_columns(**field_exprs))


def rejected_requests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write requests with a malformed body or invalid application feature, with the reason."""
    feature_cols = numeric_application_features(all_applicants(spark, data_dir))
    validated_df = validate_requests(_requests(spark, data_dir), feature_cols)
    results_df = validated_df.select("request_id", "error", "bad_feature", "body")
    rejected_df = results_df.filter("error IS NOT NULL")
    return write_parquet(rejected_df, output or scratch_path(spark, "rejects"))


def request_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests containing each model feature and each key that scoring ignores."""
    feature_names = Manifest.of(feature_table(spark, data_dir)).features
    count_exprs = {
        "requests": "count(*)",
        "numeric_requests": "count(numeric_value)",
        "ended_requests": "count_if(is_last)",
    }
    fields_df = request_fields(_requests(spark, data_dir), "request_id")
    key_counts_df = materialize(
        fields_df.groupBy("clean_key").agg(*aliased_columns(**count_exprs)),
        "request-keys",
    )
    feature_keys_df = spark.range(1, numPartitions=1).selectExpr(
        f"explode(array_distinct({texts(feature_names)})) AS clean_key",
        "true AS listed",
    )
    return (
        key_counts_df.filter("clean_key IS NOT NULL")
        .join(feature_keys_df, "clean_key", "full")
        .fillna(0)
        .withColumn(
            "all_requests", key_counts_df.selectExpr("sum(ended_requests)").scalar()
        )
        .selectExpr(
            "clean_key",
            "listed IS NOT NULL AS is_feature",
            "requests",
            "numeric_requests",
            f"{share('numeric_requests', 'all_requests')} AS coverage",
        )
    )


def request_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily numeric feature drift in valid requests, with labelled applicants as baseline.

    ``shift`` is the difference in means, expressed in baseline standard deviations.
    """
    applicants_df = labelled_applicants(spark, data_dir)
    feature_cols = numeric_application_features(applicants_df)
    missing_share = share("null_count + infinite_count", "row_count")
    baseline_df = describe(
        applicants_df, {name: quote_identifier(name) for name in feature_cols}
    ).selectExpr(
        "feature",
        f"{missing_share} AS base_missing_share",
        "mean_value AS base_mean",
        "if(min_value < max_value, sqrt(var_value), NULL) AS base_spread",
    )
    timestamped_df = _requests(spark, data_dir).filter("sent_at IS NOT NULL")
    valid_df = (
        validate_requests(timestamped_df, feature_cols)
        .filter("error IS NULL")
        .select(
            "request_id",
            *aliased_columns(
                sent_date="date(sent_at)", sent=request_values(feature_cols)
            ),
        )
        .dropDuplicates(["request_id"])
    )
    return (
        describe_array(valid_df, "sent", feature_cols, by=["sent_date"])
        .join(baseline_df, "feature", "left")
        .selectExpr(
            "sent_date",
            "feature",
            "row_count AS requests",
            f"{missing_share} AS missing_share",
            "mean_value",
            "base_missing_share",
            "base_mean",
            f"{number(share('mean_value - base_mean', 'base_spread'))} AS shift",
        )
    )
