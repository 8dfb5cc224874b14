"""Shared pytest fixtures: a session-scoped SparkSession and common test datasets."""

import os
from pathlib import Path

import pytest

from starcart.session import build_session
from tests import shops
from tests.support import CLUSTER_LIKE_CONF, settings, write_shop


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a time zone with DST to expose accidental conversions of local timestamps.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def like_a_cluster(spark):
    with settings(spark, CLUSTER_LIKE_CONF):
        yield


def data_folder(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_shop():
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_shop():
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def large_shop():
    return data_folder("sf0.1")


@pytest.fixture(scope="session")
def hand_shop(tmp_path_factory):
    return write_shop(
        tmp_path_factory.mktemp("hand"), **shops.make_handcrafted_tables()
    )


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("odd"), **shops.make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return write_shop(tmp_path_factory.mktemp("empty"))
