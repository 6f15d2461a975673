"""Where jobs write: the session's shared checkpoint directory, never a local folder on a cluster."""

from __future__ import annotations

import pytest

from ledgernest.storage import checkpoint_root, fresh_dir


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" and self.value else default


class _Context:
    def __init__(self, master, directory=None):
        self.master = master
        self.directory = directory

    def getCheckpointDir(self):
        return self.directory

    def setCheckpointDir(self, directory):
        self.directory = directory


class _Session:
    def __init__(self, master, configured=None, context_dir=None):
        self.conf = _Conf(configured)
        self.sparkContext = _Context(master, context_dir)


def test_configured_directory_is_used():
    session = _Session("yarn", configured="hdfs:///shared/ckpt")
    assert checkpoint_root(session) == "hdfs:///shared/ckpt"
    assert session.sparkContext.directory == "hdfs:///shared/ckpt"


def test_cluster_without_directory_refuses():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(_Session("yarn"))


def test_local_session_gets_a_temporary_folder():
    session = _Session("local[2]")
    root = checkpoint_root(session)
    assert root and session.sparkContext.directory == root


def test_context_directory_uri_becomes_a_path():
    session = _Session("local[2]", context_dir="file:/tmp/somewhere/abc")
    assert checkpoint_root(session) == "/tmp/somewhere/abc"


def test_fresh_folders_are_never_reused():
    session = _Session("yarn", configured="hdfs:///shared/ckpt")
    first, second = fresh_dir(session, "job"), fresh_dir(session, "job")
    assert first != second and first.startswith("hdfs:///shared/ckpt/ledgernest/job-")
