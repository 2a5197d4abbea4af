"""Tests for Spark session configuration and the shared checkpoint directory."""

from __future__ import annotations

from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException

from footfall import runtime
from footfall.sources import files


def session_without_shared_folder(master):
    spark = Mock()
    spark.conf.get.return_value = None
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_materialize_writes_to_shared_dir(spark):
    shared_dir = runtime.get_shared_dir(spark)
    assert spark.conf.get(runtime.CHECKPOINT_DIR_KEY, None) in (shared_dir, None)
    written_files = runtime.materialize(spark.range(3)).inputFiles()
    assert all(shared_dir.removeprefix("file:") in path for path in written_files)


def test_scratch_context_removes_only_dirs_created_inside_it(spark):
    outer_dir = runtime.create_scratch_dir(spark, "lasting")
    with runtime.short_lived_scratch():
        scoped_dir = runtime.create_scratch_dir(spark, "passing")
        assert files.exists(spark, scoped_dir)
    assert files.exists(spark, outer_dir)
    assert not files.exists(spark, scoped_dir)


def test_cluster_requires_configured_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(session_without_shared_folder("yarn"))


def test_local_mode_sets_default_checkpoint_dir():
    spark = session_without_shared_folder("local[2]")
    runtime.get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once()


def test_save_raises_if_path_exists(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        runtime.save(spark.range(3), str(tmp_path))


def test_settings_are_restored_after_exception(spark):
    overrides = {
        "spark.sql.shuffle.partitions": 77,
        "spark.sql.files.openCostInBytes": "1k",
    }
    with pytest.raises(ZeroDivisionError), runtime.settings(spark, overrides):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "77"
        raise ZeroDivisionError
    assert [spark.conf.get(key, None) for key in overrides] == ["3", None]
