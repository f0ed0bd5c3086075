"""Test that intermediate results use the shared checkpoint directory, never a local one on a cluster."""

from unittest.mock import MagicMock

import pytest

from tracklake.scratch import Workspace, materialise, get_checkpoint_dir
from tracklake.sources import folders


def session(master, checkpoint_dir=None):
    mock_spark = MagicMock()
    mock_spark.conf.get.return_value = checkpoint_dir
    mock_spark.sparkContext.master = master
    mock_spark.sparkContext.getCheckpointDir.return_value = None
    return mock_spark


def test_uses_configured_checkpoint_dir():
    mock_spark = session("yarn", "hdfs:///scratch/")
    assert get_checkpoint_dir(mock_spark) == "hdfs:///scratch"
    mock_spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch/")


def test_raises_on_cluster_without_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session("yarn"))


def test_materialised_df_reads_from_checkpoint_dir(spark):
    files = materialise(spark.range(3)).inputFiles()
    assert files and all(
        get_checkpoint_dir(spark).removeprefix("file:") in file for file in files
    )


def test_workspace_cleans_up_only_its_own_tables(spark):
    with pytest.raises(OSError, match="lost"), Workspace(spark) as workspace:
        workspace_df = workspace.store(spark.range(3))
        materialised_df = materialise(workspace_df)
        raise OSError("lost")
    assert not any(folders.is_file(spark, file) for file in workspace_df.inputFiles())
    assert materialised_df.count() == 3
