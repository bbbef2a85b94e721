"""Where jobs write: the cluster's shared folder, never an invented local one on a cluster."""

from __future__ import annotations

import pytest

from feedgate.session import shared_dir


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    """A stand-in with just the parts of a SparkSession the lookup reads."""

    def __init__(self, conf_value, master, checkpoint=None):
        self.conf = _Conf(conf_value)
        self.sparkContext = _Context(master, checkpoint)


def test_configured_folder_wins():
    assert shared_dir(_Session("hdfs:///shared/ck/", "yarn")) == "hdfs:///shared/ck"


def test_context_folder_is_used_when_the_setting_is_absent():
    assert shared_dir(_Session(None, "yarn", "hdfs:///ck/abc")) == "hdfs:///ck/abc"


def test_local_session_gets_a_scratch_folder_once():
    session = _Session(None, "local[4]")
    first = shared_dir(session)
    assert first and shared_dir(session) == first


def test_cluster_session_without_a_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        shared_dir(_Session(None, "yarn"))
