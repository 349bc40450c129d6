"""Shared fixtures: the Spark session and the data directories every query is tested against."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from shelfline.operators.skew import HOT_KEY_ROWS_SETTING
from shelfline.session import build_session
from shelfline.sources import files
from tests.odd_rows import generate_edge_case_tables
from tests.support import get_data_dir, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def hot_keys(spark) -> Iterator[None]:
    """Treat any key with more than two rows as hot, so that small tables exercise key salting."""
    spark.conf.set(HOT_KEY_ROWS_SETTING, "2")
    yield
    spark.conf.unset(HOT_KEY_ROWS_SETTING)


@pytest.fixture
def power_cut(monkeypatch):
    """Return a context manager that injects and expects a failure when moving files into a table."""

    @contextmanager
    def inject_failure(after_moves: int) -> Iterator[None]:
        original_move = files.move_into
        completed_moves = []

        def move_or_fail(*args) -> None:
            if len(completed_moves) >= after_moves:
                raise OSError("power cut")
            completed_moves.append(original_move(*args))

        with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
            patch.setattr(files, "move_into", move_or_fail)
            yield

    return inject_failure


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["supplied", "odd", "empty"])
def data_dir(request) -> str:
    """Parametrize over the sample data, small edge-case tables with hot keys, and empty tables."""
    if request.param == "supplied":
        return get_data_dir("sf0.01")
    if request.param == "odd":
        request.getfixturevalue("hot_keys")
    return request.getfixturevalue(f"{request.param}_dir")
