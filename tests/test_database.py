from __future__ import annotations

from datetime import datetime

import pytest

from tests.support import SUNDAY_2, WEEK_1, rows
from weekmart.operators.tables import TableSpec
from weekmart.plans.sql_jobs import check_database_readiness, run_database_job
from weekmart.queries.sandbox import embedded_database
from weekmart.session import java_time_zone, create_local_dataframe

EXISTING_ROWS = [(WEEK_1, "ann", 1), (SUNDAY_2, "old", None)]


@pytest.fixture
def database(spark):
    with embedded_database(spark) as database:
        yield database


def read_published_rows(database):
    return rows(database.read("SELECT * FROM agg_user_attempts", "attempts_count"))


def test_timestamps_round_trip_regardless_of_jvm_time_zone(spark):
    spec = TableSpec(
        "times", {"week": "date", "time": "timestamp_ntz"}, partition_by="week"
    )
    dst_transition_rows = [
        (WEEK_1, datetime(2023, 11, 5, hour, 30)) for hour in range(8)
    ]
    with java_time_zone(spark, "America/New_York"), embedded_database(
        spark
    ) as database:
        database.append(
            spec, create_local_dataframe(spark, dst_transition_rows, spec.schema)
        )
        assert rows(database.read("SELECT * FROM times", "time")) == dst_transition_rows
