"""Shared fixtures for the Spark session and the input datasets used to cross-check every job."""

import os
from collections.abc import Callable
from functools import partial
from pathlib import Path

import pytest

from tests.support import awkward
from tests.support.tables import write_tables
from wellstrata.session import build_session, run_concurrently
from wellstrata.sources.schemas import TABLES
from wellstrata.sources.scratch import remove_intermediates


@pytest.fixture(scope="session")
def spark():
    java_options = [
        # Executors often start without a UTF-8 locale, so results must not depend on the default encoding.
        "-Dfile.encoding=US-ASCII",
        # Tests are too short to benefit from the optimising JIT compiler or a concurrent garbage collector.
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    ]
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving, far from both UTC and China, to expose time zone dependencies.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(java_options),
    }
    # Allow one retry per task, since failed tasks are retried on a cluster.
    session = build_session("wellstrata-tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    remove_intermediates(session)


@pytest.fixture(scope="session")
def samples() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def on_all_inputs(spark, samples, tmp_path_factory):
    """Return a function that runs `check(data_dir, output_dir)` concurrently on sample, edge-case and empty tables.

    Set TEST_TABLES to select other inputs: directories under TEST_DATA_DIR, `empty`, `awkward` or `awkward-<seed>`.
    """

    def prepare_data_dir(name: str) -> str:
        if name == "empty":
            return write_tables(
                tmp_path_factory.mktemp(name), **dict.fromkeys(TABLES, [])
            )
        if name.startswith("awkward"):
            return write_tables(
                tmp_path_factory.mktemp(name), **awkward.generate_all_tables(seed=name)
            )
        return str(samples / name)

    data_dirs = [
        prepare_data_dir(name)
        for name in os.environ.get("TEST_TABLES", "sf0.01,awkward,empty").split(",")
    ]

    def run_check(
        data_dir: str, output_dir: Path, check: Callable[[str, Path], None]
    ) -> None:
        try:
            check(data_dir, output_dir)
        except Exception as error:
            raise AssertionError(f"on {data_dir}: {error}") from error

    def run(check: Callable[[str, Path], None]) -> None:
        run_concurrently(
            spark,
            *(
                partial(run_check, data_dir, tmp_path_factory.mktemp("output"), check)
                for data_dir in data_dirs
            ),
        )

    return run


@pytest.fixture
def inputs(tmp_path_factory):
    """Return a function that writes tables, given as lists of dicts, to a new input directory."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("inputs"), **tables)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings, and restore the original values after the test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure):
    """Disable auto broadcast joins and AQE partition coalescing so small inputs are executed like large ones."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
