from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from tapeline.session import get_shared_folder
from tapeline.sources.database import get_configured_database
from tapeline.sources.folders import create_scratch_folder


def make_unconfigured_session(master):
    spark_context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(conf={}, sparkContext=spark_context)


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    assert create_scratch_folder(spark, "test").path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_folder_falls_back_to_temp_dir_only_in_local_mode(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    local_session = make_unconfigured_session("local[2]")
    folder = get_shared_folder(local_session)
    local_session.sparkContext.setCheckpointDir.assert_called_once_with(folder)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_unconfigured_session("yarn"))


def test_shared_folder_accepts_uri(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", tmp_path.as_uri())
    get_configured_database(session).create_if_absent()
    assert list(tmp_path.glob("database-*/archive"))


def test_cluster_session_requires_jdbc_url():
    with pytest.raises(RuntimeError, match="jdbcUrl"):
        get_configured_database(make_unconfigured_session("yarn"))
