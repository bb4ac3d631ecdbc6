"""Shared fixtures for the Spark session and test portfolios."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from callsheet.session import build_session
from tests import portfolios
from tests.support import force_small_slices, write_staging


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[4]",
        {
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={temp_dir}",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def worked(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A six-customer portfolio with hand-computed results that passes all quality checks."""
    return write_staging(
        tmp_path_factory.mktemp("worked"), portfolios.make_example_portfolio()
    )


@pytest.fixture(scope="session")
def messy(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A random portfolio with a hot key (a dealer), nulls, duplicates, conflicts and orphans."""
    return write_staging(tmp_path_factory.mktemp("messy"), portfolios.messy())


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """The eight staging tables with no rows."""
    return write_staging(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def tiny_slices(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force groups to be split into slices even for small inputs."""
    force_small_slices(monkeypatch)
