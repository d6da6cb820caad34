"""Shared fixtures for the Spark session and test datasets."""

import os

import pytest

from basketry.session import build_session
from basketry.sources.shop import ShopDataset
from tests.odd_shop import write_edge_case_dataset
from tests.support import SMALL_TASK_CONF


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_folder() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd-shop")
    write_edge_case_dataset(data_dir)
    return str(data_dir)


@pytest.fixture(scope="session")
def odd_shop(spark, odd_folder) -> ShopDataset:
    return ShopDataset(spark, odd_folder)


@pytest.fixture(params=["sample_folder", "odd_folder"])
def any_folder(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["whole", "split"])
def either_way(request) -> None:
    """Run the test once with the default config and once with `tiny_tasks`."""
    if request.param == "split":
        request.getfixturevalue("tiny_tasks")


@pytest.fixture
def tiny_tasks(spark):
    """Apply SMALL_TASK_CONF to force the skew-handling code paths."""
    for key, value in SMALL_TASK_CONF.items():
        spark.conf.set(key, value)
    yield
    for key in SMALL_TASK_CONF:
        spark.conf.unset(key)
