"""Keep the weekly summary in sync with the raw table.

The summary is partitioned by its key, so a partition overwrite acts as an upsert without reading the
target. A week with no raw rows produces no summary row, so its existing metrics are kept rather than zeroed.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame

from weekmart.analytics.metrics import filter_to_run_weeks, weekly_summary
from weekmart.operators.tables import Table


def summarize_weeks(
    raw_df: DataFrame, summary: Table, clock: datetime | None = None
) -> None:
    """Atomically upsert the summary of every week in ``raw_df``."""
    summary.overwrite_partitions(weekly_summary(raw_df, clock))


def summarize_week(
    raw_df: DataFrame, summary: Table, ds: date, clock: datetime | None = None
) -> None:
    """Upsert the summary of the run date's week."""
    summarize_weeks(filter_to_run_weeks(raw_df, ds), summary, clock)
