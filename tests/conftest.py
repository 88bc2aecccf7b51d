import sys
from contextlib import closing

import pytest

from cardsieve.operators.timeline import SLICE_ROWS_SETTING
from cardsieve.session import build_session
from cardsieve.sources.replay import SEGMENTS_SETTING
from cardsieve.storage.warehouse import Warehouse
from tests.comparing import DataSet, sample_folder
from tests.made_up import EdgeCaseTables, write_tables

# Test queries are too short to benefit from the optimizing JIT compiler, and Hadoop spawns a process per file.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1",
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    *(["-Djdk.lang.Process.launchMechanism=VFORK"] if sys.platform == "linux" else []),
)
# Codegen costs more than it saves on tiny inputs. The sample dataset runs with Spark's defaults.
INTERPRETED_SETTINGS = {
    "spark.sql.codegen.wholeStage": "false",
    "spark.sql.codegen.factoryMode": "NO_CODEGEN",
}
CODEGEN_SETTINGS = {
    "spark.sql.codegen.wholeStage": "true",
    "spark.sql.codegen.factoryMode": "FALLBACK",
}


def pytest_configure(config):
    config.pluginmanager.import_plugin("tests.running_ahead")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(JAVA_OPTIONS),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("cardsieve tests", settings | INTERPRETED_SETTINGS)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample(spark):
    """The provided sample dataset, with default settings."""
    with closing(DataSet(spark, sample_folder("sf0.01"), CODEGEN_SETTINGS)) as dataset:
        yield dataset


@pytest.fixture(scope="session")
def awkward(spark, tmp_path_factory):
    """An edge-case dataset, with hot keys split into many slices, several micro-batches, and a non-UTC time zone."""
    folder = write_tables(
        tmp_path_factory.mktemp("awkward"), **EdgeCaseTables().tables()
    )
    settings = {
        SLICE_ROWS_SETTING: "16",
        SEGMENTS_SETTING: "3",
        "spark.sql.session.timeZone": "Asia/Kolkata",
    }
    with closing(DataSet(spark, folder, settings)) as dataset:
        yield dataset


@pytest.fixture(scope="session")
def empty(spark, tmp_path_factory):
    with closing(
        DataSet(spark, write_tables(tmp_path_factory.mktemp("empty")))
    ) as dataset:
        yield dataset


@pytest.fixture
def data(request):
    """The dataset a test is parametrized with. Eagerly starts the jobs that the module's selected tests run on it."""
    dataset = request.getfixturevalue(request.param)
    for test in request.session.items:
        parameters = test.callspec.params if hasattr(test, "callspec") else {}
        if (
            test.module is request.module
            and parameters.get("data") == request.param
            and "job" in parameters
        ):
            dataset.start(parameters["job"])
    return dataset


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def slicing(spark):
    """A factory for sessions that split hot keys into slices of a given size."""

    def create_session(rows_per_slice: int):
        session = spark.newSession()
        session.conf.set(SLICE_ROWS_SETTING, str(rows_per_slice))
        return session

    return create_session
