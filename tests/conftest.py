import itertools
import os
from pathlib import Path

import pytest

from fieldledger.session import create_session
from tests import made_up

LARGE_TABLE_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(request, tmp_path_factory):
    session = create_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "2g",
            # A time zone with DST exposes any step that fails to treat timestamps as wall-clock time.
            "spark.sql.session.timeZone": "Europe/Paris",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            **(LARGE_TABLE_CONFIG if request.config.getoption("as_if_large") else {}),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="awkward",
        help="what the whole-table tests run on: awkward[<seed>], empty, or folders under TEST_DATA_DIR, by commas",
    )
    parser.addoption(
        "--as-if-large",
        action="store_true",
        help="run all tests without broadcasts of growing tables",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        metafunc.parametrize(
            "data_dir",
            metafunc.config.getoption("tables").split(","),
            indirect=True,
            scope="session",
        )


@pytest.fixture(scope="session")
def data_dir(request, spark, tmp_path_factory) -> str:
    """Return the path of a folder containing all input tables."""
    name = request.param
    if name == "empty":
        return made_up.write_tables(tmp_path_factory.mktemp(name))
    if name.startswith("awkward"):
        tables = made_up.generate_edge_case_tables(
            int(name.removeprefix("awkward") or 0)
        )
        return made_up.write_tables(tmp_path_factory.mktemp(name), **tables)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture
def tables(spark, tmp_path):
    """Return a factory that writes the given tables and the default lookup tables to a new folder."""
    counter = itertools.count()
    return lambda **overrides: made_up.write_tables(
        tmp_path / f"input{next(counter)}", **(made_up.make_lookup_tables() | overrides)
    )


@pytest.fixture
def out(tmp_path) -> Path:
    return tmp_path / "out"


@pytest.fixture
def as_if_large(spark):
    """Simulate large-table query plans by disabling automatic broadcast joins and partition coalescing."""
    previous_config = {name: spark.conf.get(name) for name in LARGE_TABLE_CONFIG}
    for name, value in LARGE_TABLE_CONFIG.items():
        spark.conf.set(name, value)
    yield
    for name, value in previous_config.items():
        spark.conf.set(name, value)
