"""Tests for the shared storage directory."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from rowferry import storage


def make_session_without_shared_dir(master):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_shared_dir_comes_from_session_config(spark):
    assert storage.get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")


def test_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(
        storage.get_shared_folder(make_session_without_shared_dir("local[2]"))
    ).is_dir()
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        storage.get_shared_folder(make_session_without_shared_dir("yarn"))


def test_scratch_cleans_up_only_its_own_dir(spark):
    shared_dir = Path(storage.get_shared_folder(spark))
    initial_paths = set(shared_dir.iterdir())
    with pytest.raises(RuntimeError), storage.scratch(spark) as scratch_dir:
        assert scratch_dir.stage(spark.range(3)).read().count() == 3
        raise RuntimeError
    assert set(shared_dir.iterdir()) == initial_paths


def test_control_file_is_written_only_once(spark, tmp_path):
    path = str(tmp_path / "note.json")
    assert storage.create_control_file(spark, path, "fïrst")
    assert not storage.create_control_file(spark, path, "second")
    assert storage.read_control_file(spark, path) == "fïrst"
