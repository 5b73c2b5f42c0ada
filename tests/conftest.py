import os
import threading
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tapeline.session import build_session
from tapeline.site import Site
from tests.awkward_feed import EdgeCaseFeed, write_feed
from tests.rows import LARGE_SCALE_CONF


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session in a daylight saving time zone. Results must not depend on the zone."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.stage.maxConsecutiveAttempts": "1000",
        # The suite's many small queries run faster with only the JVM's C1 JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that sets Spark config options for the duration of one test."""
    overridden_keys = []

    def set_option(key: str, value: object) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, str(value))

    yield set_option
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_huge(configure: Callable[[str, object], None]) -> None:
    for key, value in LARGE_SCALE_CONF.items():
        configure(key, value)


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_feed(tmp_path_factory.mktemp("awkward"), EdgeCaseFeed(1).tables())


@pytest.fixture
def site(spark: SparkSession, tmp_path: Path) -> Iterator[Site]:
    """Yield an empty deployment whose streams stop after processing all available data."""
    yield Site(spark, str(tmp_path / "site"), interval=None)
    assert not spark.streams.active


@pytest.fixture
def losing_executors(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss for ten seconds by dropping shuffle outputs and cached blocks."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    stop_event = threading.Event()

    def simulate_executor_loss():
        for _ in range(15):
            if stop_event.wait(0.7):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            for rdd_id in java_context.getPersistentRDDs().keySet():
                spark_env.blockManager().master().removeRdd(rdd_id, False)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(simulate_executor_loss)
        yield
        stop_event.set()
        future.result()
