"""Shared Spark session and data directory fixtures."""

import os

import pytest

from meterflow.series.cuts import PARALLELISM_SETTING, SMALL_GROUP_ROWS_SETTING
from meterflow.session import build_session
from tests import odd_fleet
from tests.support import write_inputs

# Thousands of tiny query plans run faster without the optimizing JIT compiler.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark():
    """A session in a time zone with daylight saving time, which must not affect results."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Europe/Berlin",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.sql.codegen.cache.maxEntries": "2000",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sliced(spark):
    """A session with ANSI mode off that splits keys with over a few dozen rows into slices."""
    session = spark.newSession()
    session.conf.set(SMALL_GROUP_ROWS_SETTING, "24")
    session.conf.set(PARALLELISM_SETTING, "1000")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    session.conf.set("spark.sql.ansi.enabled", "false")
    return session


@pytest.fixture(params=["spark", "sliced"], ids=["whole", "sliced"])
def either(request):
    """Parametrize a test over the ``spark`` and ``sliced`` sessions."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def sample_dir():
    """Input directory for the sample fleet of about 300 machines."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Input directory for a small fleet of edge cases."""
    return write_inputs(tmp_path_factory.mktemp("odd"), **odd_fleet.generate_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Input directory with empty tables."""
    return write_inputs(tmp_path_factory.mktemp("empty"))
