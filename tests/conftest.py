import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallycast.schemas import PARTY_GROUPS_SCHEMA, RESULTS_SCHEMA, TABLE_SCHEMAS
from tallycast.skew import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from tests import small_election
from tests.helpers import make_df, settings, write_tables
from tests.odd_tables import generate_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        # A time zone with DST and a half-hour offset exposes any reliance on UTC.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def supplied_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in TABLE_SCHEMAS}
    )


@pytest.fixture
def tight_limits(spark):
    """Lower the thresholds so that small tables exercise the hot-key and non-broadcast plans."""
    with settings(spark, {MAX_GROUP_ROWS: 12, MAX_BROADCAST_BYTES: 600}):
        yield


@pytest.fixture
def results(spark):
    return make_df(spark, RESULTS_SCHEMA, small_election.RESULTS)


@pytest.fixture
def party_groups(spark):
    return make_df(spark, PARTY_GROUPS_SCHEMA, small_election.PARTY_GROUPS)
