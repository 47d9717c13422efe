"""Shared fixtures: one local Spark session and the folders of test tables.

The folder holding ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` comes from
the ``TEST_DATA_DIR`` environment variable; tests that read tables are
skipped when it is not set.
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)


def data_root() -> str | None:
    return os.environ.get("TEST_DATA_DIR")


@pytest.fixture(scope="session")
def spark():
    from medmatch.session import build_session

    session = build_session(
        "local[4]",
        shuffle_partitions=8,
        app_name="medmatch-tests",
        driver_memory="4g",
        extra_conf={"spark.checkpoint.dir": tempfile.mkdtemp(prefix="medmatch-tests-")},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _folder(name: str) -> str:
    root = data_root()
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    path = os.path.join(root, name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} does not exist")
    return path


@pytest.fixture(scope="session")
def small_dir() -> str:
    """The smallest generated data set."""
    return _folder("sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """A small copy of the tables with nulls, repeated rows and repeated keys."""
    return _folder("odd")


@pytest.fixture()
def out_dir():
    return tempfile.mkdtemp(prefix="medmatch-out-")
