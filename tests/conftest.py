import os
from contextlib import ExitStack

import pytest

from linkscope.limits import BROADCAST_ROWS, LIST_LENGTH, TASK_ROWS
from linkscope.session import build_session, temporary_settings


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession that retries failed tasks, as a cluster would."""
    session = build_session(
        "local[*, 2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # The tests plan many tiny jobs, so the optimizing JIT compiler (C2) is not worth its overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
            # Results must not depend on the session time zone, so use one with an unusual UTC offset.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def configure(spark):
    """Override Spark settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(temporary_settings(spark, settings))


@pytest.fixture
def large_data_plans(configure):
    """Lower all size thresholds so that small inputs use the query plans meant for large ones."""
    configure(
        {
            BROADCAST_ROWS.key: 4,
            TASK_ROWS.key: 40,
            LIST_LENGTH.key: 5,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )


@pytest.fixture(params=["small", "large"])
def either_plan(request):
    """Run a test with both the default and the lowered size thresholds."""
    if request.param == "large":
        request.getfixturevalue("large_data_plans")
