import os

import pytest

from tests import awkward_tables
from tests.support import local_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local session in a time zone far from UTC to catch time-zone-dependent results."""
    session = local_session(
        {
            "spark.sql.session.timeZone": "Pacific/Chatham",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    yield session
    session.stop()


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing so small inputs are distributed like large ones."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.fixture(scope="session")
def sample_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return awkward_tables.write_standard_tables(
        tmp_path_factory.mktemp("awkward"), awkward_tables.TABLES
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return awkward_tables.write_standard_tables(tmp_path_factory.mktemp("empty"), {})
