import os
from pathlib import Path

import pytest

from reshelve import Store
from reshelve.session import CHECKPOINT_DIR, build_session
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[4,2]",
        {
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            # Tests run thousands of tiny queries, so reduce per-query overhead: skip checksum files
            # and detailed plan descriptions, and let streams share generated code.
            "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.artifact.isolation.enabled": "false",
            # Use a non-UTC zone with a DST gap: results must not depend on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            CHECKPOINT_DIR: str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a store"))


@pytest.fixture
def as_at_scale(spark):
    """Disable automatic broadcast joins and partition coalescing to mimic plans for large data."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def sample_dir():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(sample_dir, tmp_path_factory):
    return awkward_tables.write(
        awkward_tables.rows(), sample_dir, tmp_path_factory.mktemp("awkward")
    )


@pytest.fixture(scope="session")
def empty_dir(sample_dir, tmp_path_factory):
    empty_tables = dict.fromkeys(awkward_tables.rows(), [])
    return awkward_tables.write(
        empty_tables, sample_dir, tmp_path_factory.mktemp("empty")
    )


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request):
    """Parametrize job tests over the sample, edge-case and empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")
