"""Tests for the location and cleanup of intermediate job data."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyhouse.frames import materialize
from tallyhouse.storage import Storage, get_shared_folder
from tests.support import write_tree


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(spark.conf.get("spark.checkpoint.dir") in path for path in files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_folder_cleanup_preserves_sibling_files(spark, tmp_path):
    with Storage(spark).scratch_folder(write_tree(tmp_path, {"kept": ""})) as scratch:
        write_tree(Path(scratch), {"draft": ""})
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]


def test_numbered_folders_are_listed_in_order(spark, tmp_path):
    names = ["step=10", "step=-3", "step=2", "step=4.tmp", "last_step=5"]
    folder = write_tree(tmp_path / "step=99", {f"{name}/part": "" for name in names})
    assert Storage(spark).numbered_folders(folder, "step") == [-3, 2, 10]
    assert Storage(spark).numbered_folders(f"{folder}/absent", "step") == []
