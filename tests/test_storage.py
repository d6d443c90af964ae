from pathlib import Path
from unittest.mock import Mock

import pytest

from epitally import storage


def session_without_shared_folder(master):
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_work_folders_and_checkpoints_use_configured_shared_folder(spark):
    shared_dir = Path(spark.conf.get(storage.SHARED_FOLDER_SETTING))
    assert Path(storage.work_folder(spark, "job")).parent == shared_dir
    assert storage.work_folder(spark, "job") != storage.work_folder(spark, "job")

    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    checkpointed_df = storage.checkpoint(spark.range(3))
    assert (
        set(shared_dir.glob("*/rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 3
    )


def test_cluster_session_does_not_fall_back_to_local_folder():
    with pytest.raises(RuntimeError, match=storage.SHARED_FOLDER_SETTING):
        storage.shared_folder(session_without_shared_folder("yarn"))


def test_local_session_falls_back_to_temporary_folder(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = session_without_shared_folder("local[2]")
    shared_dir = storage.shared_folder(session)
    assert Path(shared_dir).parent == tmp_path
    session.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)
