"""The shared folder of a local session that names none."""

from __future__ import annotations

import os

from civicmood import session


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    master = "local[2]"

    def __init__(self):
        self.folder = None

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Session:
    """Stands in for a session without spark.checkpoint.dir, which a running one cannot unset."""

    def __init__(self):
        self.conf, self.sparkContext = _Conf(), _Context()


def test_local_session_without_a_checkpoint_folder_keeps_one(monkeypatch):
    monkeypatch.setattr(session, "_local_root", None)
    spark = _Session()
    root = session.checkpoint_root(spark)
    assert os.path.isdir(root)
    assert session.checkpoint_root(spark) == root
    assert spark.sparkContext.folder == root + "/rdd"


def test_cluster_session_without_a_checkpoint_folder_is_an_error(monkeypatch):
    monkeypatch.setattr(session, "_local_root", None)
    spark = _Session()
    spark.sparkContext.master = "spark://host:7077"
    try:
        session.checkpoint_root(spark)
    except ValueError as err:
        assert "spark.checkpoint.dir" in str(err)
    else:
        raise AssertionError("a cluster session needs a shared folder")
