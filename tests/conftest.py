"""Fixtures shared by all tests."""

import os
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, suppress
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import write_edge_case_dataset, write_empty_dataset
from tripwright.session import build_session
from tripwright.sources.warehouse import Warehouse, create_tables
from tripwright.sources.writes import Write, WriteDirectories


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with daylight saving. Results must not depend on the session time zone."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.driver.memory": "2g",
        # The suite runs thousands of tiny jobs that are too short to benefit from the optimising JIT compiler.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=256m -XX:+UseParallelGC -Xmn256m"
        ),
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def datasets(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return dataset directories by name: two sample sizes, an edge-case dataset and an empty dataset."""
    samples_dir = os.environ.get("TEST_DATA_DIR")
    if not samples_dir:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return {
        "small": f"{samples_dir}/sf0.01",
        "large": f"{samples_dir}/sf0.1",
        "awkward": write_edge_case_dataset(tmp_path_factory.mktemp("awkward")),
        "empty": write_empty_dataset(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path) -> Warehouse:
    """Create a warehouse with empty tables."""
    return create_tables(spark, str(tmp_path / "tables"))


@pytest.fixture
def settings(spark: SparkSession) -> Iterator[Callable[[dict[str, str]], None]]:
    """Override Spark settings for one test and restore them afterwards."""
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
def shuffled_bytes(
    spark: SparkSession, settings
) -> Callable[[Callable[[], object]], int]:
    """Measure the shuffle bytes a job writes, with automatic broadcast joins disabled to simulate large tables."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    local_dirs = list(
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def get_shuffle_file_sizes() -> dict[Path, int]:
        sizes = {}
        for file in (
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        ):
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size
        return sizes

    def measure(job: Callable[[], object]) -> int:
        sizes_before = get_shuffle_file_sizes()
        job()
        return sum(
            size
            for file, size in get_shuffle_file_sizes().items()
            if file not in sizes_before
        )

    return measure


@pytest.fixture
def stopped() -> Callable[[str, str], AbstractContextManager[None]]:
    """``with stopped("before", table):`` injects and expects a failure just before (or ``"after"``) a table commit."""

    @contextmanager
    def inject_failure(timing: str, table: str) -> Iterator[None]:
        original_finish = WriteDirectories.finish

        def finish_with_failure(directories: WriteDirectories, write: Write) -> None:
            should_fail = directories.location.endswith(f"/{table}") and (
                write.number,
                write.revision,
            ) != (0, 0)
            if not should_fail or timing == "after":
                original_finish(directories, write)
            if should_fail:
                raise OSError("stopped by the test")

        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(WriteDirectories, "finish", finish_with_failure)
            yield

    return inject_failure
