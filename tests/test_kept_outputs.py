"""Tests that query side outputs can be saved and read back."""

import pytest

from riskframe.cli import main
from riskframe.operators.encoding import Vocabulary, fit_vocabulary, one_hot
from riskframe.plans import applicants, feature_table
from riskframe.plans.sql import load_sql
from riskframe.schema import SOURCE_TABLES
from riskframe.sources.tables import load_table
from tests.helpers import assert_same_rows, run_sql


@pytest.fixture
def keep(spark, tiny_dir, tmp_path):
    def run_query(query):
        assert (
            main(["query", query, "--data", tiny_dir, "--keep", f"{tmp_path}/kept"])
            == 0
        )
        return f"{tmp_path}/kept"

    return run_query


def test_saves_narrowed_tables(spark, tiny_dir, keep):
    narrowed_df, source_df = (
        load_table(spark, path, "bureau_balance")
        for path in (keep("narrow_types"), tiny_dir)
    )
    assert [dtype for _, dtype in narrowed_df.dtypes] == ["int", "tinyint", "string"]
    assert_same_rows(narrowed_df.to(source_df.schema), source_df)


def test_saves_history_extracts(spark, tiny_dir, keep):
    expected = run_sql(
        tiny_dir, "FROM bureau SEMI JOIN applications USING (sk_id_curr)"
    )
    assert_same_rows(
        load_table(spark, keep("cohort_history_extract"), "bureau"), expected
    )


def test_saves_one_hot_encoded_table(spark, tiny_dir, keep):
    eligible = applicants.eligible_applicants(spark, tiny_dir)
    stored = spark.read.parquet(keep("one_hot_applications"))
    assert_same_rows(stored, one_hot(eligible, fit_vocabulary(eligible)))
    assert (
        stored.filter("code_gender_F = 1").count()
        == eligible.filter("code_gender = 'F'").count()
    )


def test_saves_frozen_vocabulary(spark, tiny_dir, keep):
    stored = Vocabulary.load(spark, keep("one_hot_frozen_vocabulary"))
    assert (
        stored.pairs
        == fit_vocabulary(applicants.labelled_applicants(spark, tiny_dir)).pairs
    )


def test_cli_validates_keep_option_and_category_limit(
    spark, tiny_dir, tmp_path, caplog
):
    assert main(["query", "roc_auc", "--data", tiny_dir, "--keep", str(tmp_path)]) == 1
    path_args = ["--data", tiny_dir, "--features", f"{tmp_path}/features"]
    assert main(["features", *path_args, "--max-categories", "5"]) == 1
    assert "nothing to keep" in caplog.text and "More than 5 categories" in caplog.text


def test_features_sample_and_split_from_narrowed_tables(
    spark, hostile_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(feature_table, "QUICK_SAMPLE_SIZE", 40)
    features_df = feature_table.build_features_from_narrowed_tables(
        spark, hostile_dir, f"{tmp_path}/narrow"
    )
    for name in SOURCE_TABLES:
        narrowed_df, source_df = (
            load_table(spark, path, name)
            for path in (f"{tmp_path}/narrow", hostile_dir)
        )
        assert "bigint" not in dict(narrowed_df.dtypes).values()
        narrowed_df.to(source_df.schema).write.parquet(
            f"{tmp_path}/widened/{name}.parquet"
        )
    expected = run_sql(f"{tmp_path}/widened", load_sql("feature_values"))
    assert_same_rows(features_df.drop("in_sample", "split_name"), expected)

    assignments = features_df.select("sk_id_curr", "in_sample", "split_name").distinct()
    sample = applicants.sample_applicants(spark, hostile_dir, 40).filter(
        "NOT code_gender <=> 'XNA'"
    )
    assert_same_rows(
        *(df.select("sk_id_curr") for df in (assignments.filter("in_sample"), sample))
    )
    split = applicants.stratified_split(spark, hostile_dir).select(
        "sk_id_curr", "split_name"
    )
    assert_same_rows(assignments.drop("in_sample").dropna(), split)
