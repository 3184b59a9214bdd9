"""Finding the shared work folder."""

import pytest

from painel.session import job_dir, run_dir, shared_dir


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master, folder=None):
        self.master, self.folder = master, folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = f"file:{folder}/uuid"


class _Session:
    """A stand-in for a session, made up for the test: only what shared_dir reads."""

    def __init__(self, conf_value, master, folder=None):
        self.conf = _Conf(conf_value)
        self.sparkContext = _Context(master, folder)


def test_uses_the_configured_folder():
    s = _Session("s3a://bucket/work/", "yarn")
    assert shared_dir(s) == "s3a://bucket/work"
    assert job_dir(s, "bronze", "/in/a") != job_dir(s, "bronze", "/in/b")
    assert job_dir(s, "bronze", "/in/a") == job_dir(s, "bronze", "/in/a")
    assert run_dir(s, "gold") != run_dir(s, "gold")


def test_local_session_without_setting_gets_one_private_folder():
    s = _Session(None, "local[4]")
    first = shared_dir(s)
    assert first.startswith("file:") and shared_dir(s) == first


def test_cluster_session_without_setting_fails():
    with pytest.raises(RuntimeError):
        shared_dir(_Session(None, "yarn"))
