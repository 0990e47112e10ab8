from __future__ import annotations

import os
from pathlib import Path

import pytest

from stockloop.session import build_session
from stockloop.sources.job_folder import JobFolder
from tests import awkward
from tests.building import SCHEMAS, write_rows


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("stockloop tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure):
    """Split small tables across multiple partitions and Arrow batches to mimic large inputs."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
        }
    )


@pytest.fixture
def folder(spark, tmp_path):
    return JobFolder(spark, str(tmp_path / "job"))


@pytest.fixture(scope="session")
def samples():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.01 and sf0.1", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    """Write each edge-case table as a directory of three Parquet files and return the root path."""
    path = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward.tables().items():
        for part in range(3):
            part_rows = rows[len(rows) * part // 3 : len(rows) * (part + 1) // 3]
            write_rows(path / f"{name}.parquet" / f"{part}.parquet", name, part_rows)
    return str(path)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        write_rows(path / f"{name}.parquet", name, [])
    return str(path)


@pytest.fixture(scope="session", params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)
