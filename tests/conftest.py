"""Shared fixtures for the Spark session and test data folders."""

import logging
import os
from collections import defaultdict

import pytest

from scrollgauge.session import build_session
from scrollgauge.sources.warehouse import Warehouse
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def supplied_dir():
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return made_up.write_data_folder(
        tmp_path_factory.mktemp("awkward"), **made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def learnable_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("learnable")
    return made_up.write_data_folder(folder, **made_up.generate_training_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return made_up.write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["supplied", "awkward", "empty"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.open(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure):
    """Disable partition coalescing and auto-broadcast so small inputs are planned like large ones."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


@pytest.fixture
def reported(caplog):
    """Return a function that collects the metrics logged so far, grouped by step."""
    caplog.set_level(logging.INFO, logger="scrollgauge")

    def get_metrics_by_step():
        metrics_by_step = defaultdict(list)
        for record in caplog.records:
            if hasattr(record, "figures"):
                metrics_by_step[record.step].append(record.figures)
        return metrics_by_step

    return get_metrics_by_step
