"""Streaming tests that feed out-of-order rows across several runs and inject mid-batch failures."""

from __future__ import annotations

import random
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_data import generate_edge_case_tables, write_dataset
from tests.support import (
    NOON,
    WEEK_1,
    WEEK_2,
    assert_same_rows,
    attempt,
    list_data_files,
    connect_duckdb,
    make_raw_df,
    make_api_record,
    reopen_warehouse,
    rows,
)
from weekmart.operators.tables import Table
from weekmart.plans.ingest import load_week
from weekmart.queries import streams
from weekmart.queries.ingest import ANSWERS
from weekmart.queries.maintenance import MERGE_CORRECTIONS_SQL
from weekmart.queries.sandbox import midnight, create_sandbox
from weekmart.schemas import AGG_STATS, ATTEMPT_CORRECTIONS, RAW_STATS, STAGED_ATTEMPTS
from weekmart.session import create_local_dataframe
from weekmart.sources.dataset import read_table, stream_table
from weekmart.streaming import (
    change_log,
    corrections,
    deliveries,
    feeds,
    live_marts,
    sessions,
)
from weekmart.streaming.runner import drain


@pytest.fixture(scope="module")
def dataset(spark, tmp_path_factory):
    return write_dataset(
        tmp_path_factory.mktemp("dataset"), generate_edge_case_tables()
    )


@contextmanager
def stopping_after_a_write_to(spec):
    """Fail a streaming query after it writes to the given table but before it commits the micro-batch."""
    original_write = Table._write

    def write_then_fail(table, *args, **kwargs):
        original_write(table, *args, **kwargs)
        if table.spec.name == spec.name:
            raise SystemError("stopped for the test")

    with mock.patch.object(Table, "_write", write_then_fail):
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            yield


@pytest.fixture
def feed(spark, dataset, tmp_path):
    def run_stream(start_stream, source, target, warehouse=None):
        warehouse = warehouse or create_sandbox(spark, str(dataset))
        table = pq.read_table(dataset / f"{source}.parquet")
        shuffled_indices = random.Random(1).sample(range(len(table)), len(table))
        source_dir = tmp_path / f"{source}.parquet"
        source_dir.mkdir()
        for part in range(3):
            pq.write_table(
                table.take(shuffled_indices[part::3]), source_dir / f"{part}.parquet"
            )
            if part == 1:
                with stopping_after_a_write_to(target):
                    drain(
                        start_stream(
                            warehouse, stream_table(spark, str(tmp_path), source)
                        )
                    )
                warehouse = reopen_warehouse(warehouse)
            drain(start_stream(warehouse, stream_table(spark, str(tmp_path), source)))
        return warehouse

    return run_stream


def assert_table_matches_sql(warehouse, spec, dataset, sql):
    assert_df_matches_sql(warehouse.table(spec).read(), dataset, sql)


def assert_df_matches_sql(actual_df, dataset, sql):
    with connect_duckdb(dataset) as connection:
        expected = connection.sql(sql)
        assert expected.fetchall()
        assert_same_rows(actual_df.select(*expected.columns), expected.fetchall())


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a helper that appends rows to a table's directory and returns a streaming DataFrame over it."""

    def append_and_stream(table_name, batch_df):
        batch_df.coalesce(1).write.parquet(
            str(tmp_path / f"{table_name}.parquet"), mode="append"
        )
        return stream_table(spark, str(tmp_path), table_name)

    return append_and_stream


@pytest.fixture
def correct(spark, arrive):
    return lambda *values: arrive(
        "attempt_corrections",
        create_local_dataframe(spark, [values], ATTEMPT_CORRECTIONS),
    )


@pytest.mark.parametrize(
    ("start", "source", "target", "sql"),
    [
        (
            live_marts.start_type_metrics,
            "raw_stats",
            live_marts.TYPE_METRICS,
            streams.STREAM_TYPE_METRICS_SQL,
        ),
        (
            sessions.start_study_sessions,
            "raw_stats",
            sessions.STUDY_SESSIONS,
            streams.STREAM_STUDY_SESSIONS_SQL,
        ),
        (
            feeds.start_attempt_dedupe,
            "staged_attempts",
            feeds.UNIQUE_ATTEMPTS,
            streams.STREAM_DEDUPE_ATTEMPTS_SQL,
        ),
    ],
    ids=["type_metrics", "study_sessions", "attempt_dedupe"],
)
def test_stream_matches_batch_result(feed, dataset, start, source, target, sql):
    assert_table_matches_sql(feed(start, source, target), target, dataset, sql)


def test_hourly_activity_and_out_of_week_attempts_match_batch_result(feed, dataset):
    warehouse = feed(
        live_marts.start_hourly_activity, "raw_stats", live_marts.HOURLY_ACTIVITY
    )
    assert_table_matches_sql(
        warehouse,
        live_marts.HOURLY_ACTIVITY,
        dataset,
        streams.STREAM_HOURLY_ACTIVITY_SQL,
    )
    outside_sql = "FROM raw_stats WHERE (created_at >= upload_period AND created_at < upload_period + 7) IS NOT TRUE"
    assert_table_matches_sql(
        warehouse, live_marts.ATTEMPTS_OUTSIDE_WEEK, dataset, outside_sql
    )


def test_stuck_learners_match_batch_result(feed, dataset):
    with mock.patch.object(change_log, "BATCHES_PER_COMPACTION", 1):
        warehouse = feed(
            live_marts.start_stuck_learners, "raw_stats", live_marts.STUCK_LEARNERS.spec
        )
    assert_df_matches_sql(
        live_marts.STUCK_LEARNERS.read(warehouse),
        dataset,
        streams.STREAM_STUCK_LEARNERS_SQL,
    )


def test_stuck_learners_files_are_not_rewritten_until_compaction(
    spark, warehouse, arrive
):
    def get_stuck_learners_after(*attempts):
        drain(
            live_marts.start_stuck_learners(
                warehouse, arrive("raw_stats", make_raw_df(spark, attempts))
            )
        )
        return sorted(
            row.lti_user_id
            for row in live_marts.STUCK_LEARNERS.read(warehouse).collect()
        )

    assert get_stuck_learners_after(
        *[attempt(user, correct=False) for user in "abc"] * 3
    ) == ["a", "b", "c"]
    log_table = warehouse.table(live_marts.STUCK_LEARNERS.spec)
    initial_files = list_data_files(log_table, 0)
    assert (
        get_stuck_learners_after(attempt("a")) == ["b", "c"]
        and list_data_files(log_table, 0) == initial_files
    )
    with mock.patch.object(change_log, "BATCHES_PER_COMPACTION", 2):
        assert get_stuck_learners_after(attempt("b")) == [
            "c"
        ] and log_table.partitions_of(log_table.read()) == {1, 2}


def test_older_corrections_never_overwrite_newer_ones(spark, feed, dataset):
    seeded_warehouse = create_sandbox(spark, str(dataset), RAW_STATS)
    warehouse = feed(
        corrections.start_correction_merge,
        "attempt_corrections",
        RAW_STATS,
        seeded_warehouse,
    )
    assert_df_matches_sql(
        corrections.read_corrected_attempts(warehouse),
        dataset,
        streams.STREAM_MERGE_CORRECTIONS_SQL,
    )
    assert_table_matches_sql(warehouse, RAW_STATS, dataset, MERGE_CORRECTIONS_SQL)


def test_interrupted_cross_partition_move_recovers_without_duplicates(
    spark, warehouse, correct
):
    raw = warehouse.table(RAW_STATS)
    raw.append(make_raw_df(spark, [attempt(week=WEEK_1)], first_id=7))
    corrections_df = correct(2, 7, *attempt(week=WEEK_2))
    with mock.patch.object(
        Table, "delete_partitions", side_effect=SystemError
    ), pytest.raises(StreamingQueryException):
        drain(corrections.start_correction_merge(warehouse, corrections_df))
    with stopping_after_a_write_to(RAW_STATS):
        drain(corrections.start_correction_merge(warehouse, corrections_df))
    assert rows(raw.read()) == [(7, *attempt(week=WEEK_1))]
    drain(corrections.start_correction_merge(warehouse, corrections_df))
    assert rows(corrections.read_corrected_attempts(warehouse)) == [
        (7, *attempt(week=WEEK_2), 2)
    ]


def test_pending_corrections_are_visible_without_rewriting_partition(
    warehouse, correct
):
    raw = warehouse.table(RAW_STATS)
    corrections_df = correct(1, 7, *attempt("first"))
    with running(
        corrections.start_correction_merge(
            warehouse, corrections_df, {"processingTime": "1 second"}
        )
    ):
        merged_files = list_data_files(raw, WEEK_2)
        correct(2, 7, *attempt("second"))
    assert list_data_files(raw, WEEK_2) == merged_files
    assert rows(corrections.read_corrected_attempts(warehouse)) == [
        (7, *attempt("second"), 2)
    ]
    corrections.merge_pending_corrections(warehouse)
    assert rows(raw.read()) == [(7, *attempt("second"))]


def test_invalid_redelivery_falls_back_to_previous_delivery(spark, warehouse, tmp_path):
    for delivery_no, user in [(1, "first"), (2, "second"), (2, "x" * 300)]:
        delivery_df = create_local_dataframe(
            spark,
            [(1, WEEK_2, delivery_no, user, None, delivery_no - 1.0, "run", None)],
            STAGED_ATTEMPTS,
        )
        deliveries.land_deliveries(delivery_df, str(tmp_path / "landed"))
        drain(
            deliveries.start_incremental_refresh(
                warehouse, str(tmp_path / "landed"), NOON
            )
        )
    assert rows(warehouse.table(RAW_STATS).read().select("lti_user_id")) == [("first",)]
    assert rows(warehouse.table(AGG_STATS).read()) == [(WEEK_2, 1, 0.0, NOON)]


def test_each_chunk_is_landed_or_quarantined_exactly_once(spark, feed, dataset):
    def start_ingest(warehouse, payloads_df):
        return feeds.start_payload_ingest(
            warehouse, payloads_df, read_table(spark, str(dataset), "api_fetches")
        )

    warehouse = feed(start_ingest, "api_payloads", feeds.LANDED_RECORDS)
    landed_sql = "SELECT fetch_id, upload_period, chunk_id, record_no, lti_user_id FROM typed WHERE http_status < 400"
    assert_table_matches_sql(
        warehouse, feeds.LANDED_RECORDS, dataset, f"WITH {ANSWERS} {landed_sql}"
    )
    quarantined_sql = """FROM api_payloads WHERE chunk_id NOT IN (
        SELECT chunk_id FROM chunks JOIN api_fetches USING (fetch_id) WHERE readable AND http_status < 400)"""
    assert_table_matches_sql(
        warehouse,
        feeds.QUARANTINED_CHUNKS,
        dataset,
        f"WITH {ANSWERS} {quarantined_sql}",
    )


def test_late_arriving_attempt_merges_two_sessions(spark, warehouse, tmp_path):
    snapshots = []
    for offsets in ([0, 3600, 3600], [1800]):
        batch_df = make_raw_df(spark, [attempt(seconds=offset) for offset in offsets])
        batch_df.write.parquet(str(tmp_path / "raw_stats.parquet"), mode="append")
        drain(
            sessions.start_study_sessions(
                warehouse, stream_table(spark, str(tmp_path), "raw_stats")
            )
        )
        snapshots.append(
            rows(
                warehouse.table(sessions.STUDY_SESSIONS)
                .read()
                .select("started_at", "attempts")
            )
        )
    assert snapshots == [[(NOON, 1), (NOON.replace(hour=13), 2)], [(NOON, 4)]]


def test_sessions_extend_across_weeks_and_beyond_lookback_window(
    spark, warehouse, tmp_path
):
    half_hour = 1_800
    three_weeks = 21 * 86_400
    monday_offset = -36 * 3_600
    batches = [
        [
            attempt("guest", seconds=offset)
            for offset in range(0, three_weeks, half_hour)
        ]
        + [attempt(seconds=monday_offset)],
        [attempt("guest", seconds=three_weeks)],
        [attempt(seconds=monday_offset - half_hour)],
        [attempt(seconds=monday_offset + half_hour)],
    ]
    for batch in batches:
        make_raw_df(spark, batch).write.parquet(
            str(tmp_path / "raw_stats.parquet"), mode="append"
        )
        drain(
            sessions.start_study_sessions(
                warehouse, stream_table(spark, str(tmp_path), "raw_stats")
            )
        )
    sessions_df = warehouse.table(sessions.STUDY_SESSIONS).read()
    assert rows(sessions_df.select("lti_user_id", "attempts")) == [
        ("ann", 3),
        ("guest", 21 * 48 + 1),
    ]


def test_incremental_refresh_handles_out_of_order_and_multi_batch_deliveries(
    spark, dataset, tmp_path
):
    warehouse = create_sandbox(spark, str(dataset), RAW_STATS, AGG_STATS)
    landing_dir = str(tmp_path)
    refresh_time = midnight(date(2024, 3, 10))
    records_by_delivery = defaultdict(list)
    for record in generate_edge_case_tables()["staged_attempts"]:
        records_by_delivery[record[1:3]].append(record)
    for index, records in enumerate(records_by_delivery.values()):
        writer = (
            create_local_dataframe(spark, records, STAGED_ATTEMPTS).repartition(2).write
        )
        writer.parquet(
            landing_dir, mode="append", partitionBy=list(deliveries.DELIVERY)
        )
        if index == 2:
            with stopping_after_a_write_to(RAW_STATS):
                drain(
                    deliveries.start_incremental_refresh(
                        warehouse, landing_dir, refresh_time
                    )
                )
            warehouse = reopen_warehouse(warehouse)
        drain(
            deliveries.start_incremental_refresh(
                warehouse, landing_dir, refresh_time, maxFilesPerTrigger="1"
            )
        )

    assert_table_matches_sql(
        warehouse, AGG_STATS, dataset, streams.INCREMENTAL_REFRESH_SQL
    )
    raw = warehouse.table(RAW_STATS)
    assert (
        raw.read([date(2024, 1, 8), date(2024, 1, 15), date(2024, 3, 11)]).count()
        == 3 * 60
    )
    assert raw.read().count() == raw.read().select("id").distinct().count()
    rejected_df = (
        warehouse.table(deliveries.DELIVERY_LOG).read().filter("bad_records > 0")
    )
    assert set(rejected_df.select(*deliveries.DELIVERY).collect()) == {
        (date(2023, 9, 25), 1),
        (date(2024, 1, 15), 2),
    }


@contextmanager
def running(started):
    """Process all available input before and after a block that adds files, then stop the streaming queries."""
    try:
        for query in started:
            query.processAllAvailable()
        yield
        for query in started:
            query.processAllAvailable()
    finally:
        for query in started:
            query.stop()


def test_incremental_refresh_can_start_before_first_delivery(
    spark, warehouse, tmp_path
):
    landing_dir = str(tmp_path / "not there yet")
    delivery_df = create_local_dataframe(
        spark, [(1, WEEK_2, 1, "ann", None, 0.0, "submit", None)], STAGED_ATTEMPTS
    )
    with running(
        deliveries.start_incremental_refresh(
            warehouse, landing_dir, NOON, {"processingTime": "1 second"}
        )
    ):
        deliveries.land_deliveries(delivery_df, landing_dir)
    assert rows(warehouse.table(AGG_STATS).read()) == [(WEEK_2, 1, 0.0, NOON)]


def test_live_mart_can_start_on_empty_raw_table(spark, warehouse):
    raw = warehouse.table(RAW_STATS)
    attempts_df = stream_table(spark, warehouse.root, "raw_stats")
    with running(
        live_marts.start_type_metrics(
            warehouse, attempts_df, {"processingTime": "1 second"}
        )
    ):
        raw.append(make_raw_df(spark, [attempt()]))
    assert rows(warehouse.table(live_marts.TYPE_METRICS).read().drop("shard")) == [
        ("submit", 1, 1.0, WEEK_2)
    ]


def test_drain_stops_long_running_query_when_another_fails(spark, warehouse, dataset):
    attempts_df = stream_table(spark, str(dataset), "raw_stats")
    with ThreadPoolExecutor(1) as pool, stopping_after_a_write_to(
        live_marts.ATTEMPTS_OUTSIDE_WEEK
    ):
        healthy, failing = live_marts.start_hourly_activity(
            warehouse, attempts_df, {"processingTime": "1 second"}
        )
        try:
            pool.submit(drain, [healthy, failing]).result(timeout=60)
        finally:
            was_left_running = healthy.isActive
            healthy.stop()
    assert not was_left_running
