import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_tables
from tillstream.sources.topics import MessageLog
from tillstream.streaming.sinks import Sink


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a session whose time zone is neither UTC nor the shop's, to expose time zone assumptions."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.driver.memory", "6g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    for query in session.streams.active:
        query.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Provide a function that overrides the session config for the duration of one test."""
    original_conf = {}

    def set_conf(overrides: dict) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in reversed(original_conf.items()):
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def either_ansi_mode(
    request: pytest.FixtureRequest, configure: Callable[[dict], None]
) -> None:
    configure({"spark.sql.ansi.enabled": request.param})


def _shop_data_dir(scale_factor: str) -> str:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


@pytest.fixture(scope="session")
def small_shop() -> str:
    return _shop_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_shop() -> str:
    return _shop_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_shop() -> str:
    return _shop_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward_shop(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def topic(tmp_path: Path) -> MessageLog:
    return MessageLog(str(tmp_path / "log"))


@pytest.fixture
def sink(tmp_path: Path) -> Sink:
    return Sink(
        str(tmp_path / "output"), str(tmp_path / "checkpoint"), until_drained=True
    )
