"""Work folders: the session's checkpoint folder, or a temporary one in local mode."""

from __future__ import annotations

import os

import pytest

from tessera.session import ensure_checkpoint_root, work_dir


class _Context:
    def __init__(self, ckpt=None, conf_ckpt=None, master="spark://head:7077"):
        self._ckpt, self._conf, self.master = ckpt, conf_ckpt, master

    def getCheckpointDir(self):
        return self._ckpt

    def getConf(self):
        ctx = self

        class _Conf:
            def get(self, key, default=None):
                return ctx._conf if key == "spark.checkpoint.dir" and ctx._conf else default
        return _Conf()

    def setCheckpointDir(self, path):
        self._ckpt = f"{path}/context-id"


class _Session:
    """A stand-in exposing only what the helpers read; made up for the test."""

    def __init__(self, ctx):
        self.sparkContext = ctx


def test_uses_the_sessions_checkpoint_folder():
    s = _Session(_Context(ckpt="hdfs://shared/ck/abc"))
    assert ensure_checkpoint_root(s) == "hdfs://shared/ck/abc"
    assert work_dir(s, "job").startswith("hdfs://shared/ck/abc/tessera/job-")


def test_applies_a_configured_but_unset_folder():
    s = _Session(_Context(conf_ckpt="hdfs://shared/ck"))
    assert ensure_checkpoint_root(s) == "hdfs://shared/ck/context-id"


@pytest.mark.parametrize("master", ["spark://head:7077", "yarn", "local-cluster[2,1,1024]"])
def test_a_cluster_needs_a_shared_folder(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_dir(_Session(_Context(master=master)), "job")


def test_a_local_session_gets_a_folder_of_its_own():
    s = _Session(_Context(master="local[2]"))
    assert work_dir(s, "job") != work_dir(s, "job")
    assert os.path.isdir(os.path.dirname(ensure_checkpoint_root(s)))
