"""Tests for the shared scratch directory and concurrent job execution."""

from threading import Barrier
from unittest.mock import Mock

import pytest

from fraudprep.session import new_shared_path, run_concurrently, get_shared_scratch_dir


def make_session_without_folder(master):
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    paths = {new_shared_path(spark, "table") for _ in range(3)}
    assert len(paths) == 3
    assert all(
        path.startswith(spark.conf.get("spark.checkpoint.dir")) for path in paths
    )


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_scratch_dir(make_session_without_folder("yarn"))


def test_local_mode_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = make_session_without_folder("local[2]")
    scratch_dir = get_shared_scratch_dir(session)
    assert scratch_dir.startswith(str(tmp_path))
    session.sparkContext.setCheckpointDir.assert_called_once_with(scratch_dir)


def test_concurrent_jobs_overlap_and_propagate_errors(spark):
    barrier = Barrier(2, timeout=30)
    assert sorted(run_concurrently(spark, barrier.wait, barrier.wait)) == [0, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1, lambda: 1 / 0)
