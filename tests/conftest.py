import os
import tempfile
from contextlib import contextmanager

import pytest

from coursecat.session import build_session, ensure_checkpoint_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="coursecat-tests", conf={
        "spark.ui.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
    })
    session.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(session, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@contextmanager
def finished_queries(spark):
    """Collects what Spark recorded of all queries that run inside ``with``.

    Queries are told apart by their ids, since Spark forgets the oldest ones of a long session.
    """
    store, bus = spark._jsparkSession.sharedState().statusStore(), spark.sparkContext._jsc.sc().listenerBus()
    bus.waitUntilEmpty()
    before, found = store.executionsList().lastOption(), []
    newest = before.get().executionId() if before.isDefined() else -1
    yield found
    bus.waitUntilEmpty()
    runs = store.executionsList().reverseIterator()
    while runs.hasNext() and (run := runs.next()).executionId() > newest:
        found.append(run)


@pytest.fixture()
def joined_rows(spark):
    """Collects the number of rows that each join makes inside ``with``."""
    @contextmanager
    def watch():
        store, counts = spark._jsparkSession.sharedState().statusStore(), []
        with finished_queries(spark) as runs:
            yield counts
        for run in runs:
            values, nodes = store.executionMetrics(run.executionId()), store.planGraph(run.executionId()).allNodes().iterator()
            while nodes.hasNext():
                node = nodes.next()
                metrics = node.metrics().iterator()
                while "Join" in node.name() and metrics.hasNext():
                    metric = metrics.next()
                    if metric.name() == "number of output rows" and values.contains(metric.accumulatorId()):
                        counts.append(int(values.apply(metric.accumulatorId()).replace(",", "")))

    return watch


@pytest.fixture()
def executed_plans(spark):
    """Collects the final plans of all queries that run inside ``with``, where joins split hot keys early.

    Shuffled tables count as skewed from a few kilobytes on, and none is broadcast.
    """
    @contextmanager
    def watch(skew_from="1k"):
        settings = {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": skew_from,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": skew_from,
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            # Several tasks write each shuffled partition; a single one's output can't be split.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
            "spark.sql.files.openCostInBytes": "1",
        }
        before = {key: spark.conf.get(key, None) for key in settings}
        plans = []
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            with finished_queries(spark) as runs:
                yield plans
            plans.extend(run.physicalPlanDescription() for run in reversed(runs))
        finally:
            for key, value in before.items():
                spark.conf.set(key, value) if value is not None else spark.conf.unset(key)

    return watch
