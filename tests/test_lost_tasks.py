"""Test write fault tolerance under task failures (such as executor loss) and application crashes."""

from __future__ import annotations

import subprocess
import sys

import pytest
from pyspark import TaskContext, cloudpickle
from pyspark.sql.functions import count_distinct, lit

from tests.support import WEEK_1, WEEK_2, attempt, make_raw_df, rows
from weekmart.analytics.sharing import blocks
from weekmart.models import ratings
from weekmart.models.mastery import likelihood
from weekmart.operators import changes, row_changes
from weekmart.operators.tables import InterruptedSwapError
from weekmart.plans.ingest import replace_weeks
from weekmart.plans.maintenance import purge_inactive_learners
from weekmart.schemas import AGG_STATS, RAW_STATS
from weekmart.sources.csv_reports import read_csv, write_csv
from weekmart.sources.dataset import read_table
from weekmart.sources.endpoint import Endpoint

ATTEMPTS = [attempt(f"u{i}", week=(WEEK_1, WEEK_2)[i % 2]) for i in range(200)]


@pytest.fixture
def unreliable(spark):
    """Return ``ATTEMPTS`` as a DataFrame whose tasks fail on the first attempt after emitting all their rows."""

    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost for the test")

    return (
        make_raw_df(spark, ATTEMPTS)
        .repartition(3, "id")
        .mapInArrow(fail_once, RAW_STATS.schema)
    )


@pytest.mark.parametrize("write", [replace_weeks, changes.append_by_name])
def test_retried_tasks_write_rows_exactly_once_with_unique_ids(
    warehouse, unreliable, write
):
    raw = warehouse.table(RAW_STATS)
    write(raw, unreliable.drop("id"))
    assert rows(raw.read().drop("id")) == rows(ATTEMPTS)
    assert raw.read().agg(count_distinct("id")).first()[0] == len(ATTEMPTS)


def test_append_does_not_commit_orphaned_files_from_interrupted_append(
    spark, warehouse
):
    raw = warehouse.table(RAW_STATS)
    attempts = make_raw_df(spark, ATTEMPTS)
    # Output from completed tasks is staged here until the job commits.
    attempts.write.parquet(
        f"{raw.location}/_temporary/0/task_1_0000_m_000000", partitionBy="upload_period"
    )
    changes.insert_missing(raw, attempts)
    assert rows(raw.read()) == rows(attempts)


def test_rewrite_raises_after_interrupted_overwrite(spark, warehouse):
    raw = warehouse.table(RAW_STATS)
    attempts = make_raw_df(spark, ATTEMPTS)
    # A completed job's partitions are staged here before being moved into the table.
    attempts.write.parquet(
        f"{raw.location}/.spark-staging-1", partitionBy="upload_period"
    )
    with pytest.raises(InterruptedSwapError, match="spark-staging-1"):
        changes.upsert(raw, attempts)
    with pytest.raises(InterruptedSwapError):
        row_changes.delete_where(raw, lit(True))


def test_retried_tasks_export_rows_exactly_once(spark, unreliable, tmp_path):
    write_csv(unreliable, str(tmp_path))
    assert rows(read_csv(spark, RAW_STATS.schema, str(tmp_path)).drop("id")) == rows(
        ATTEMPTS
    )


def test_executor_functions_unpickle_without_package_installed():
    download = Endpoint("https://service.example").download
    executor_funcs = [
        download,
        likelihood._compute_partition_terms,
        ratings._solve_abilities,
        blocks.count_partners,
    ]
    unpickle_script = "import pickle, sys; sys.modules['weekmart'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(executor_funcs),
        check=True,
    )
