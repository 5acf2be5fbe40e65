import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from innledger import build_session
from innledger.session import TASK_ROWS_SETTING
from innledger.sources.versions import PendingVersion
from tests.support import messy, write_input_tables


@pytest.fixture(scope="session")
def spark():
    # Use a time zone with daylight saving to expose logic that depends on the session time zone.
    settings = {
        "spark.driver.memory": "6g",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def tiny_tasks(configure):
    """Lower the hot key threshold to a few rows and disable partition coalescing."""
    configure(
        {
            TASK_ROWS_SETTING: "12",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def stopping(monkeypatch):
    """Inject and expect a failure just before or after a version of ``output`` is published."""
    failure_points = {}
    original_publish = PendingVersion.publish

    def publish_or_fail(pending, tables, outputs):
        after_commit = failure_points.pop(
            (pending.store.root.removeprefix("file:"), pending.number), None
        )
        if after_commit is None:
            return original_publish(pending, tables, outputs)
        if after_commit:
            original_publish(pending, tables, outputs)
        raise InterruptedError("stopped for the test")

    def expect_failure(output, version, after_commit=False):
        failure_points[str(output), version] = after_commit
        return pytest.raises(Exception, match="stopped for the test")

    monkeypatch.setattr(PendingVersion, "publish", publish_or_fail)
    return expect_failure


@pytest.fixture(scope="session")
def finished_cases():
    return {}


@pytest.fixture
def with_other_cases(spark, request, finished_cases):
    """Run ``check(**params)`` concurrently for a test's selected cases and report the current one.

    Small Spark jobs leave most cores idle, so running the cases in parallel is much faster.
    """

    def run(check):
        if request.node not in finished_cases:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            with ThreadPoolExecutor(5) as pool:
                for case in cases:
                    thread_target = inheritable_thread_target(spark)(check)
                    finished_cases[case] = pool.submit(
                        thread_target, **case.callspec.params
                    )
        finished_cases[request.node].result()

    return run


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_folder(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def messy_tables():
    return messy.generate_tables(seed=int(os.environ.get("TEST_SEED", "1")))


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory, messy_tables):
    return write_input_tables(tmp_path_factory.mktemp("messy"), **messy_tables)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("empty"))
