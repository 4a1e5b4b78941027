from __future__ import annotations

import os
import uuid
from pathlib import Path

import pytest

from weekmart.operators.sequences import SLICE_ROWS_SETTING
from weekmart.session import build_session
from weekmart.sources.dataset import read_table
from weekmart.warehouse import Warehouse


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        # Retry failed tasks, as a cluster would.
        "local[*, 2]",
        {
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Use a time zone with DST and a tiny slice size; results must not depend on either.
            "spark.sql.session.timeZone": "America/New_York",
            SLICE_ROWS_SETTING: "25",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def datasets() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def stored_attempts(spark, datasets):
    return read_table(spark, str(datasets / "sf0.01"), "raw_stats")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid.uuid4().hex}")
