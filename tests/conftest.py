"""Shared fixtures, including a small local SparkSession and the sample data directory."""

import json
import os
from contextlib import contextmanager
from functools import partial
from types import SimpleNamespace

import pytest

from gavelworks.session import build_session
from gavelworks.sources.catalog import Catalog
from tests import support


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session with task retries and a non-UTC time zone to catch time zone dependence."""
    session = build_session(
        {
            "spark.master": "local[*,2]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Detroit",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def duck(data_dir):
    return support.connect_duckdb(data_dir)


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that builds a DataFrame from a table or schema and dict or tuple rows."""
    return partial(support.frame, spark)


@pytest.fixture
def catalog(spark, tmp_path):
    return Catalog(spark, str(tmp_path / "catalog"))


@pytest.fixture
def load(catalog, frame):
    """Return a function that overwrites a table in the test catalog with the given rows."""

    def write_table(table, rows):
        catalog.commit(lambda tables: tables.replace(table, frame(table, rows)))

    return write_table


@pytest.fixture
def large_tables(spark):
    """Simulate large tables by disabling automatic broadcast joins and AQE partition coalescing."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def event_log(spark, tmp_path_factory):
    """Capture Spark events in a `with` block and expose `jobs`, `plans` and `tasks` on exit."""

    @contextmanager
    def capture_events():
        context = spark._jsc.sc()
        jvm = spark._jvm
        log_dir = tmp_path_factory.mktemp("events")
        conf = context.getConf().set("spark.eventLog.compress", "false")
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(log_dir.as_uri()),
            conf.set("spark.eventLog.rolling.enabled", "false"),
            context.hadoopConfiguration(),
        )
        context.listenerBus().waitUntilEmpty()
        listener.start()
        context.addSparkListener(listener)
        try:
            yield (captured := SimpleNamespace())
        finally:
            context.listenerBus().waitUntilEmpty()
            context.removeSparkListener(listener)
            listener.stop()
        events = [
            json.loads(line) for line in (log_dir / "log").read_bytes().splitlines()
        ]
        captured.jobs = [x for x in events if x["Event"] == "SparkListenerJobStart"]
        sql_starts = (x for x in events if x["Event"].endswith("SQLExecutionStart"))
        captured.plans = [x["physicalPlanDescription"] for x in sql_starts]
        captured.tasks = [x["Task Metrics"] for x in events if "Task Metrics" in x]

    return capture_events
