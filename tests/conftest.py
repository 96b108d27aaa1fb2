import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from chartlake import Lakehouse, load_config
from chartlake.session import SESSION_SETTINGS
from tests import awkward
from tests.support import large_input_plans


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a Spark session in a non-UTC time zone to expose time zone dependencies."""
    scratch_dir = tmp_path_factory.mktemp("spark")
    package_root = str(Path(__file__).resolve().parents[1])
    session = (
        SparkSession.builder.master("local[*]")
        .config(map=SESSION_SETTINGS)
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", "-XX:+UseParallelGC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "OFF")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(scratch_dir / "checkpoints"))
        .config("spark.sql.warehouse.dir", str(scratch_dir / "warehouse"))
        .config("spark.executorEnv.PYTHONPATH", package_root)
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample extracts sf0.001, sf0.01 and sf0.1."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return awkward.write_extracts(
        tmp_path_factory.mktemp("awkward"), awkward.generate_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return awkward.write_extracts(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def lake(spark, tmp_path):
    """Return an empty lakehouse whose tables are not registered in the catalog."""
    return Lakehouse(spark, load_config(root=str(tmp_path / "lake"), schema=None))


@pytest.fixture
def as_if_large():
    with large_input_plans():
        yield
