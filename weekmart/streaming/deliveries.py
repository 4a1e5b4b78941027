"""Incrementally refresh the raw and summary tables as weekly deliveries arrive.

A delivery is a full snapshot of one week, stored as Parquet files under ``week_start=<date>/delivery_no=<n>``.
It must be published atomically: write it elsewhere and rename it into place, as ``land_deliveries`` does.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import StreamingQuery

from weekmart.functions.times import refresh_timestamp
from weekmart.paths import make_folder
from weekmart.plans.ingest import replace_weeks
from weekmart.schemas import AGG_STATS, RAW_STATS
from weekmart.session import create_local_dataframe
from weekmart.sources.staged import (
    DELIVERY,
    as_attempts,
    deliveries_in_force,
    judge_deliveries,
    records_of,
)
from weekmart.streaming.runner import (
    AVAILABLE_NOW,
    Trigger,
    append_batch,
    define_batch_log,
    start_stream,
)
from weekmart.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Data columns, followed by the partition columns derived from the directory names.
DELIVERED_RECORDS_SCHEMA = (
    "record_id bigint, lti_user_id string, passback_params string, is_correct double, attempt_type string, "
    "created_at string, week_start date, delivery_no int"
)

# Validation results, logged each time a delivery is processed. Deliveries with bad records are rejected.
DELIVERY_LOG = define_batch_log(
    "delivery_log",
    {
        "week_start": "date",
        "delivery_no": "int",
        "records": "bigint",
        "bad_records": "bigint",
        "correct_records": "bigint",
    },
)


def land_deliveries(staged: DataFrame, landing_dir: str) -> None:
    """Publish complete deliveries, given in arrival order, alongside those already in ``landing_dir``."""
    writer = staged.write.option("partitionOverwriteMode", "dynamic")
    writer.parquet(landing_dir, mode="overwrite", partitionBy=list(DELIVERY))


def start_incremental_refresh(
    warehouse: Warehouse,
    landing_dir: str,
    refresh_time: datetime | None = None,
    trigger: Trigger = AVAILABLE_NOW,
    **source_options: str,
) -> list[StreamingQuery]:
    """Refresh each week from its highest-numbered delivery that has no bad records.

    The week's raw rows are replaced and its summary is upserted. A late-arriving older delivery is logged
    but not applied. A redelivery is revalidated; if it is now rejected, its week falls back to the latest
    remaining valid delivery, or is left unchanged if there is none.
    """
    spark = warehouse.spark
    raw, summary, log = (
        warehouse.table(spec) for spec in (RAW_STATS, AGG_STATS, DELIVERY_LOG)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        delivery_keys = batch.select(*DELIVERY).distinct().collect()
        if not delivery_keys:
            return
        records = _read_weeks(spark, landing_dir, {week for week, _ in delivery_keys})
        append_batch(
            log, judge_deliveries(records_of(records, delivery_keys)), batch_id
        )
        log_entries = sorted(log.read().collect(), key=lambda entry: entry.batch_id)
        previous_entries = [entry for entry in log_entries if entry.batch_id < batch_id]
        for week, delivery_no, _, bad_records, *_ in log_entries[
            len(previous_entries) :
        ]:
            if bad_records:
                logger.warning(
                    "refused delivery %d of week %s: %d bad records",
                    delivery_no,
                    week,
                    bad_records,
                )

        if updates := deliveries_in_force(log_entries) - deliveries_in_force(
            previous_entries
        ):
            replace_weeks(raw, as_attempts(records_of(records, updates)))
            summary.overwrite_partitions(
                _build_weekly_summaries(spark, updates).withColumn(
                    "last_updated", refresh_timestamp(refresh_time)
                )
            )

    make_folder(spark, landing_dir)
    stream = (
        spark.readStream.schema(DELIVERED_RECORDS_SCHEMA)
        .options(**source_options)
        .parquet(landing_dir)
    )
    return [
        start_stream(
            warehouse,
            "incremental_refresh",
            stream.select(*DELIVERY),
            process_batch,
            trigger,
        )
    ]


def _read_weeks(
    spark: SparkSession, landing_dir: str, weeks: Collection[date]
) -> DataFrame:
    """Read all current delivery files for the given weeks, since a micro-batch may contain only some of them."""
    paths = (f"{landing_dir}/week_start={week}" for week in weeks)
    return (
        spark.read.schema(DELIVERED_RECORDS_SCHEMA)
        .option("basePath", landing_dir)
        .parquet(*paths)
    )


def _build_weekly_summaries(
    spark: SparkSession, log_entries: Collection[Row]
) -> DataFrame:
    """Build weekly summaries directly from the delivery log's counts, since each delivery covers a full week."""
    rows = [
        (entry.week_start, entry.records, entry.correct_records / entry.records)
        for entry in log_entries
    ]
    return create_local_dataframe(
        spark, rows, "period date, total_attempts bigint, correct_ratio double"
    )
