"""Shared pytest fixtures for the Spark session and test data directories."""

import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from foliowalk.operators.skew import BROADCAST_SETTING
from foliowalk.storage.store import Store
from tests import awkward
from tests.support import NO_PARTITION_COALESCING, configured, write_tables


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


def data_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(f"set TEST_DATA_DIR to the folder that holds {name}")
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.generate_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def many_slices(spark):
    with configured(spark, NO_PARTITION_COALESCING):
        yield


@pytest.fixture
def no_broadcast(spark):
    """Disable broadcasting to force the code path for markets that exceed the broadcast limit."""
    with configured(spark, {BROADCAST_SETTING: "-1"}):
        yield


@pytest.fixture
def dying_commit(monkeypatch):
    """Return a context manager that injects a store commit failure after ``survive`` successful commits.

    With ``published``, the failing commit is still published, as when a stream crashes before Spark checkpoints the
    batch.
    """
    original_commit = Store.commit

    @contextmanager
    def inject_failure(survive=0, published=False):
        call_counter = count()

        def commit_or_fail(store, **metadata):
            should_fail = next(call_counter) == survive
            if published or not should_fail:
                original_commit(store, **metadata)
            if should_fail:
                raise OSError("made-up crash")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="made-up crash"
        ):
            patch.setattr(Store, "commit", commit_or_fail)
            yield

    return inject_failure
