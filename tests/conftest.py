import os
from pathlib import Path

import pytest

from clinicatlas.session import build_session
from clinicatlas.sources.stored import VersionedTable
from tests.helpers import with_failure_injection
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.buffer.pageSize": "2m",
        "spark.sql.ui.explainMode": "simple",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # A large, fractional-hour UTC offset exposes any dependency on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def stoppable_writes():
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            VersionedTable, "write", with_failure_injection(VersionedTable.write)
        )
        yield


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        action="append",
        help="compare whole jobs on this folder of TEST_DATA_DIR",
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        datasets = [
            name
            for name in ("sf0.01", "odd")
            if Path(os.environ["TEST_DATA_DIR"], name).is_dir()
        ]
        metafunc.parametrize(
            "data_dir",
            metafunc.config.getoption("tables") or [*datasets, "made-up"],
            indirect=True,
        )


@pytest.fixture(scope="session")
def data_dir(request, data_root) -> str:
    """Return the dataset directory used to compare jobs end to end with their reference implementations."""
    return (
        request.getfixturevalue("odd_dir")
        if request.param == "made-up"
        else str(data_root / request.param)
    )
