"""Where jobs write: the shared checkpoint folder, and the local-only fallback."""

import pytest

from tessera.session import checkpoint_root


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master, value=None, current=None):
        self.master, self._conf, self.current, self.set_to = master, _Conf(value), current, None

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        return self.current

    def setCheckpointDir(self, path):
        self.set_to = path
        self.current = path + "/run-uuid"


class _Session:
    def __init__(self, context):
        self.sparkContext = context


def test_cluster_setting_wins():
    sc = _Context("yarn", value="hdfs://shared/ckpt/")
    assert checkpoint_root(_Session(sc)) == "hdfs://shared/ckpt"
    assert sc.set_to == "hdfs://shared/ckpt/"


def test_local_session_without_setting_gets_a_temporary_folder():
    sc = _Context("local[2]")
    root = checkpoint_root(_Session(sc))
    assert sc.set_to is not None and root == sc.set_to + "/run-uuid"


def test_cluster_session_without_setting_is_an_error():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session(_Context("yarn")))
