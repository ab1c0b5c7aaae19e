"""Absent inputs, the sampled build and the incremental refresh of the feature table."""

import logging

import pytest

from riskframe.errors import MissingColumnError
from riskframe.features.refresh import find_changed_applicants
from riskframe.features.store import read_feature_table
from riskframe.features.table import (
    build_features,
    unpivot_features,
    select_usable_tables,
)
from riskframe.features.vocabularies import fit_table_vocabularies
from riskframe.jobs.features import (
    refresh_feature_table,
    write_feature_table,
    write_sampled_feature_table,
)
from riskframe.model.manifest import Manifest
from riskframe.model.matrix import MAX_FEATURE_VALUE, MISSING_SENTINEL, training_matrix
from riskframe.plans.sql import load_sql
from riskframe.schema import (
    APPLICANT_ID,
    APPLICATIONS,
    BUREAU,
    BUREAU_BALANCE,
    POS_CASH,
)
from riskframe.sources.tables import load_tables
from tests.helpers import assert_same_rows, make_df, run_sql


@pytest.fixture(scope="module")
def tables(spark, hostile_dir):
    return load_tables(spark, hostile_dir)


@pytest.fixture(scope="module")
def full_build(spark, hostile_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("full") / "features")
    write_feature_table(spark, hostile_dir, path)
    return read_feature_table(spark, path)


def test_missing_bureau_balance_drops_entire_bureau_block(tables, caplog):
    available = {name: df for name, df in tables.items() if name != BUREAU_BALANCE}
    with caplog.at_level(logging.WARNING):
        assert set(select_usable_tables(available)) == set(available) - {BUREAU}
    assert "bureau_balance is absent" in caplog.text


def test_build_fails_on_missing_column(tables):
    with pytest.raises(
        MissingColumnError, match="pos_cash_balance table has no column sk_dpd"
    ):
        build_features({**tables, POS_CASH: tables[POS_CASH].drop("sk_dpd")})


def test_vocabulary_ignores_non_applicant_history(spark):
    applications = make_df(
        spark, "sk_id_curr bigint, code_gender string", [(1, "F"), (500, "XNA")]
    )
    # Only one applicant has "shared"; the other ~1,000 rows with it belong to non-applicants.
    kind = "CASE WHEN id = 1 THEN 'own' WHEN id = 2 THEN 'foreign' ELSE 'shared' END"
    tables = {
        APPLICATIONS: applications,
        BUREAU: spark.range(1_000).selectExpr(
            "-id sk_id_bureau", "id sk_id_curr", f"{kind} kind"
        ),
        BUREAU_BALANCE: spark.range(1_100).selectExpr(
            "-id sk_id_bureau", f"{kind} kind"
        ),
    }
    assert {
        name: vocab.categories for name, vocab in fit_table_vocabularies(tables).items()
    } == {
        APPLICATIONS: {"code_gender": ("F", "nan")},
        BUREAU: {"kind": ("own", "shared", "nan")},
        BUREAU_BALANCE: {"kind": ("own", "shared", "nan")},
    }


def test_manifest_lists_all_features_in_block_order(
    spark, hostile_dir, full_build, tmp_path
):
    manifest = Manifest.of(full_build)
    stored = manifest.save(spark, tmp_path / "manifest")
    assert Manifest.load(spark, tmp_path / "manifest") == manifest
    expected = run_sql(hostile_dir, load_sql("feature_names"))
    assert_same_rows(stored.select("source_name", "feature"), expected)

    order = [
        "buro",
        "active",
        "closed",
        "prev",
        "approved",
        "refused",
        "pos",
        "instal",
        "cc",
    ]
    prefixes = [name.partition("_")[0] for name in manifest.source_names]
    block_indices = [
        order.index(prefix) if prefix in order else -1 for prefix in prefixes
    ]
    assert block_indices == sorted(block_indices)


def test_manifest_flags_cleaned_name_collisions(spark, tmp_path):
    stored = Manifest(("a.b", "a b", "A_b")).save(spark, tmp_path / "manifest")
    assert stored.collect() == [
        ("a.b", "a_b", True, 0),
        ("a b", "a_b", True, 1),
        ("A_b", "A_b", False, 2),
    ]


def test_training_matrix_encodes_only_missing_and_out_of_range_values(full_build):
    stored = {
        row[0]: row[2:] for row in full_build.filter("target IN (0, 1)").collect()
    }
    matrix = training_matrix(full_build, Manifest.of(full_build)).collect()
    assert {row.sk_id_curr for row in matrix} == set(stored)
    assert any(row.infinite_count for row in matrix)
    for row in matrix:
        values = stored[row.sk_id_curr]
        encoded = [
            (
                MISSING_SENTINEL
                if x is None
                else max(min(x, MAX_FEATURE_VALUE), -MAX_FEATURE_VALUE)
            )
            for x in values
        ]
        assert (row.features, row.feature_count) == (encoded, len(values))
        assert row.missing_count == values.count(None)
        assert row.infinite_count == sum(abs(x) == MAX_FEATURE_VALUE for x in encoded)


def test_sampled_applicants_keep_full_history(spark, hostile_dir, full_build, tmp_path):
    sampled, sample_size = write_sampled_feature_table(
        spark, hostile_dir, str(tmp_path / "sample"), 40
    )
    assert sample_size == 40
    assert 35 < sampled.count() <= 40
    assert_same_rows(
        unpivot_features(sampled),
        unpivot_features(full_build.join(sampled, APPLICANT_ID, "left_semi")),
    )


def test_new_applications_are_inserts_and_new_history_rows_are_updates(spark):
    def make_id_df(column, *values):
        return make_df(spark, f"{column} bigint", [[value] for value in values])

    loans = make_df(spark, "sk_id_bureau bigint, sk_id_curr bigint", [(30, 3), (40, 4)])
    batch = {
        APPLICATIONS: make_id_df(APPLICANT_ID, 1),
        POS_CASH: make_id_df(APPLICANT_ID, 1, 2, 2),
        BUREAU_BALANCE: make_id_df("sk_id_bureau", 30, 30, 99),
    }
    changes = find_changed_applicants({BUREAU: loans}, batch)
    assert sorted(changes.collect()) == [
        (1, "inserted"),
        (2, "updated"),
        (3, "updated"),
    ]
