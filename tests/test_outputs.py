"""Tests for atomic output publishing and scratch tables in the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from sendback.concurrency import map_concurrently
from sendback.operators.encoding import Encoding
from sendback.plans.features import feature_tables
from sendback.sources import files
from sendback.sources.scratch import ensure_checkpoint_dir, materialize, scratch_scope
from sendback.sources.versions import get_current_version_path, new_version


def test_only_completed_runs_become_current_version(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        get_current_version_path(spark, root)
    with new_version(spark, root) as first_path:
        files.write_json(spark, f"{first_path}/result.json", 1)
    with pytest.raises(KeyboardInterrupt), new_version(spark, root) as interrupted_path:
        files.write_json(spark, f"{interrupted_path}/result.json", 2)
        raise KeyboardInterrupt
    assert get_current_version_path(spark, root) == first_path
    with new_version(spark, root) as rerun_path:
        files.write_json(spark, f"{rerun_path}/result.json", 3)
    assert (
        files.read_json(spark, f"{get_current_version_path(spark, root)}/result.json")
        == 3
    )


def test_second_concurrent_commit_fails(spark, tmp_path):
    root = str(tmp_path)
    with (
        pytest.raises(FileExistsError),
        new_version(spark, root),
        new_version(spark, root) as inner_path,
    ):
        pass
    assert get_current_version_path(spark, root) == inner_path


def test_encoded_tables_use_separate_directory_and_keep_merged_levels(
    spark, awkward, tmp_path
):
    output_dir = str(tmp_path)
    feature_tables.build_features_mean_encoded(spark, awkward, output_dir)
    assert [path.name for path in tmp_path.iterdir()] == ["mean"]
    full_df = spark.read.parquet(
        f"{get_current_version_path(spark, f'{output_dir}/mean')}/full"
    )
    assert (
        full_df.filter("user_id = 'misc'").select("ce_user_id").distinct().count() == 1
    )
    assert full_df.filter("item_size IS NULL").isEmpty()


def test_invalid_categorical_column_raises_before_writing(spark, awkward, tmp_path):
    with pytest.raises(ValueError, match="item_price"):
        encoding = Encoding("mean", ("item_price",))
        feature_tables.publish_feature_tables(
            spark, awkward, str(tmp_path), encoding=encoding
        )
    assert list(tmp_path.iterdir()) == []


def test_scratch_scope_cleans_up_only_its_own_tables(spark, tmp_path):
    checkpoint_dir = Path(ensure_checkpoint_dir(spark).removeprefix("file:"))
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = map_concurrently(spark, materialize, [spark.range(3)])
        scoped_file = Path(scoped_df.inputFiles()[0].removeprefix("file:"))
        assert scoped_file.exists() and scoped_file.is_relative_to(checkpoint_dir)
    assert not scoped_file.exists()
    assert unscoped_df.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=mock_context, conf={}))
