import itertools
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark import cloudpickle
from pyspark.sql import SparkSession

import tests
from evalframe.session import local_session
from evalframe.sources.store import Commit, Store
from tests import awkward
from tests.support import SimulatedCrash, EventRecorder

cloudpickle.register_pickle_by_value(tests)


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    config = {
        # Use four threads and retry a failed task once, to mimic a cluster.
        "spark.master": "local[4,2]",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = local_session(4, config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder() -> str:
    """Return the directory containing the sample tables at several scale factors."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_tables(data_folder: str) -> str:
    return f"{data_folder}/sf0.001"


@pytest.fixture(scope="session")
def awkward_tables(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> str:
    tables_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_tables(tables_dir)
    return str(tables_dir)


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "output"))


@pytest.fixture
def tally(tmp_path: Path) -> EventRecorder:
    return EventRecorder(tmp_path / "tally")


@pytest.fixture
def stop_at_commit(monkeypatch: pytest.MonkeyPatch) -> Callable:
    """Return a context manager that crashes the job between writing a commit's data and its commit marker.

    Use as ``with stop_at_commit(name):``. ``store`` limits the crash to one store, and ``skip`` is the
    number of matching commits allowed to succeed first.
    """
    original_commit = Store.commit

    @contextmanager
    def inject_crash(
        commit_name: str, store: Store | None = None, skip: int = 0
    ) -> Iterator[None]:
        match_counter = itertools.count()

        @contextmanager
        def failing_commit(
            self: Store, name: str = "result", after: Commit | None = None
        ) -> Iterator[Commit]:
            with original_commit(self, name, after) as pending_commit:
                yield pending_commit
                if (
                    name == commit_name
                    and (store is None or store.path == self.path)
                    and next(match_counter) == skip
                ):
                    raise SimulatedCrash

        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(Store, "commit", failing_commit)
            yield

    return inject_crash
