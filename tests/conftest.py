import contextlib
import os
from pathlib import Path

import pytest
from hypothesis import settings

from jobgauge.session import CHECKPOINT_DIR_CONF, build_session
from jobgauge.sources.files import Folder
from tests.awkward_market import generate_edge_case_tables
from tests.plans import recorded_plans
from tests.tables import write_data_folder

settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")

# Force large-scale code paths on small tables: no broadcasts, many tasks and batches, salted keys.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    "spark.jobgauge.hotKeyRows": "12",
    "spark.jobgauge.broadcastRows": "0",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.ui.liveUpdate.period": "0",
            "spark.log.level": "ERROR",
            CHECKPOINT_DIR_CONF: str(tmp_path_factory.mktemp("shared")),
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory containing the sample datasets ``sf0.001``, ``sf0.01`` and ``sf0.1``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to run the cases on sample data")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory) -> str:
    return write_data_folder(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def location(tmp_path) -> str:
    """Return a temporary path for the test's store."""
    return str(tmp_path / "store")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session config for the rest of the test."""
    original_conf = {}

    def set_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_at_scale(configure):
    configure(LARGE_SCALE_CONF)


@pytest.fixture
def executed_plans(spark):
    with recorded_plans(spark) as plans:
        yield plans


@pytest.fixture
def shuffled_bytes(spark):
    """Return a function that reports the session's cumulative shuffle write in bytes."""
    spark_context = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes() -> int:
        spark_context.listenerBus().waitUntilEmpty()
        return spark_context.statusStore().executorList(True).head().totalShuffleWrite()

    return get_shuffle_write_bytes


@pytest.fixture
def stopping_at_commit():
    """Return a context manager that fails a job just before or after its ``number``-th commit."""

    @contextlib.contextmanager
    def fail_at_commit(number: int = 1, published: bool = False):
        original_publish, calls = Folder.publish_text, []

        def publish_or_fail(folder, name, text):
            calls.append(name)
            if len(calls) != number or published:
                original_publish(folder, name, text)
            if len(calls) == number:
                raise RuntimeError("stopped by the test")

        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(Folder, "publish_text", publish_or_fail)
            with pytest.raises(Exception, match="stopped by the test"):
                yield

    return fail_at_commit
