"""Test table reads and writes, scratch space and bucketed storage."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest

from riskframe.errors import MissingInputError, RiskframeError, UnreadableInputError
from riskframe.schema import APPLICATIONS, BUREAU, POS_CASH
from riskframe.sources.buckets import read_buckets, write_buckets
from riskframe.sources.files import (
    CHECKPOINT_SETTING,
    ScratchSpace,
    materialize,
    scratch_folder,
)
from riskframe.sources.tables import load_sources, write_parquet


def link_tables(source_dir: str, target_dir: Path, names) -> str:
    for name in names:
        (target_dir / f"{name}.parquet").symlink_to(Path(source_dir, f"{name}.parquet"))
    return str(target_dir)


def test_missing_history_tables_are_skipped(spark, tiny_dir, tmp_path):
    data_dir = link_tables(tiny_dir, tmp_path, [APPLICATIONS, POS_CASH])
    assert list(load_sources(spark, data_dir)) == [APPLICATIONS, POS_CASH]


def test_missing_applications_table_raises(spark, tiny_dir, tmp_path):
    with pytest.raises(MissingInputError, match="applications table"):
        load_sources(spark, link_tables(tiny_dir, tmp_path, [BUREAU]))


def test_corrupt_table_raises_unreadable_input_error(spark, tiny_dir, tmp_path):
    # Simulate a corrupt Parquet file with plain text.
    (tmp_path / f"{BUREAU}.parquet").write_text("not a table")
    with pytest.raises(UnreadableInputError, match="bureau table"):
        load_sources(spark, link_tables(tiny_dir, tmp_path, [APPLICATIONS]))


def test_column_names_are_lowercased_on_load(spark, tmp_path):
    write_parquet(
        spark.range(1).toDF("SK_ID_CURR"), tmp_path / f"{APPLICATIONS}.parquet"
    )
    assert load_sources(spark, str(tmp_path))[APPLICATIONS].columns == ["sk_id_curr"]


def test_write_overwrites_existing_table(spark, tmp_path):
    write_parquet(spark.range(10), tmp_path / "table")
    assert write_parquet(spark.range(3), tmp_path / "table").count() == 3


def test_scratch_space_uses_session_checkpoint_dir(spark):
    files = materialize(spark.range(5), "test").inputFiles()
    root = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(root.removeprefix("file:") in path for path in files)


def test_scratch_space_is_cleaned_up_on_failure(spark):
    with pytest.raises(ZeroDivisionError), ScratchSpace(spark, "test") as scratch:
        scratch.table(spark.range(5)).count() / 0
    assert not Path(scratch.root.removeprefix("file:")).exists()


def test_checkpoint_dir_is_required_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RiskframeError, match=CHECKPOINT_SETTING):
        scratch_folder(cluster_session, "test")


def test_bucket_and_data_columns_are_computed_in_single_projection(spark, tmp_path):
    df = spark.range(50).selectExpr("id AS key", "id / 2 AS half")
    write_buckets(df, tmp_path / "dealt", ["key"], 3)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    write_execution = (
        spark._jsparkSession.sharedState().statusStore().executionsList().last()
    )
    plan = write_execution.physicalPlanDescription().partition("== Initial Plan ==")[2]
    assert len(re.findall(r"Project \(\d+\)", plan)) == 1

    partition_dirs = sorted(path.name for path in tmp_path.glob("dealt/key_bucket=*"))
    assert partition_dirs == [f"key_bucket={bucket}-of-3" for bucket in range(3)]
    result_df = read_buckets(spark, tmp_path / "dealt", holding=df.select("key"))
    assert dict(result_df.collect()) == dict(df.collect())
