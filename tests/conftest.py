"""Shared pytest fixtures for the Spark session and sample data."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from logweir.session import build_session

pytest.register_assert_rewrite("tests.support", "tests.expectations")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "logweir-tests",
        # Retry failed tasks, as a cluster would.
        master="local[*, 2]",
        settings={
            "spark.sql.shuffle.partitions": "8",
            # Expose time zone dependencies with a half-hour UTC offset and a DST transition on 9 March 2025.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.driver.memory": "6g",
            "spark.sql.maxMetadataStringLength": "1000",
            # Test tables are tiny, so allocating default-sized memory pages would take much of the runtime.
            "spark.buffer.pageSize": "2m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
