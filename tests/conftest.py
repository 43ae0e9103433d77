from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from spokeworks.session import settings
from tests.awkward import generate_edge_case_tables
from tests.support import sample_data, start_session, write_data


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data(tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_data(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def sample() -> str:
    return sample_data("sf0.01")


@pytest.fixture
def as_on_a_cluster(spark: SparkSession):
    """Force multiple shuffle partitions and shuffle joins so that small inputs execute like large ones."""
    cluster_conf = {
        "spark.sql.shuffle.partitions": 7,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, cluster_conf):
        yield
