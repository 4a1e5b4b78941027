"""Forecast next week's attempts per task, for planning grader and tutor capacity."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from datetime import date, timedelta
from itertools import product
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from weekmart.functions.passback import extract_task_id, with_required_passback_fields
from weekmart.scratch import materialize
from weekmart.session import create_local_dataframe

# Candidate values for the weight of a week relative to the following week.
DECAY_FACTORS = (0.1, 0.3, 0.5, 0.7, 0.8, 0.9)
BACKTEST_WEEKS = 8

# The expected total is the median of this many recent weeks, which is robust to a holiday or a partial load.
LEVEL_WEEKS = 3

_WEIGHTS_SCHEMA = "memory double, target date, upload_period date, weight double"


def forecast_task_load(raw_df: DataFrame, week: date) -> DataFrame:
    """Forecast each task's attempts in ``week`` from earlier weeks, alongside the previous and actual counts.

    A forecast is the task's exponentially smoothed share of all attempts times the expected total. Small
    counts need slow decay and large counts fast decay, so the decay factor is selected by backtesting.
    """
    attempts_df = with_required_passback_fields(
        raw_df.filter(col("upload_period") <= week), task=extract_task_id()
    )
    counts_df = materialize(
        attempts_df.groupBy("task", "upload_period").count(), "counts"
    )
    history_df = counts_df.filter(col("upload_period") < week)
    totals = dict(history_df.groupBy("upload_period").sum("count").collect())

    level = (
        median(totals[past_week] for past_week in sorted(totals)[-LEVEL_WEEKS:])
        if totals
        else 0
    )
    weights_df = create_local_dataframe(
        raw_df.sparkSession,
        _compute_smoothing_weights(
            totals, _select_decay_factor(history_df, totals), week, level
        ),
        _WEIGHTS_SCHEMA,
    )
    period = col("upload_period")
    count = col("count")
    return (
        counts_df.join(weights_df, "upload_period", "left")
        .groupBy("task")
        .agg(
            F.sum(when(period == week - timedelta(days=7), count).otherwise(0)).alias(
                "last_attempts"
            ),
            F.sum(when(period == week, count).otherwise(0)).alias("actual_attempts"),
            F.sum(count * col("weight")).alias("forecast"),
        )
        .dropna(subset="forecast")
    )


def _compute_smoothing_weights(
    totals: Mapping[date, int], decay: float, target: date, level: float
) -> Iterator[tuple]:
    """Yield the per-attempt weight of each week before ``target``, scaled so task forecasts sum to ``level``."""
    weeks_desc = sorted((week for week in totals if week < target), reverse=True)
    weights = {week: decay**lag for lag, week in enumerate(weeks_desc)}
    weighted_total = sum(weight * totals[week] for week, weight in weights.items())
    for week, weight in weights.items():
        yield decay, target, week, level * weight / weighted_total


def _select_decay_factor(history_df: DataFrame, totals: Mapping[date, int]) -> float:
    """Return the decay factor that allocates recent weekly totals across tasks with the lowest absolute error."""
    weight_rows = []
    for decay, target in product(DECAY_FACTORS, sorted(totals)[1:][-BACKTEST_WEEKS:]):
        weight_rows += [
            *_compute_smoothing_weights(totals, decay, target, totals[target]),
            (decay, target, target, -1.0),
        ]
    errors = dict(
        history_df.join(
            create_local_dataframe(
                history_df.sparkSession, weight_rows, _WEIGHTS_SCHEMA
            ),
            "upload_period",
        )
        .groupBy("memory", "target", "task")
        .agg(F.abs(F.sum(col("count") * col("weight"))).alias("error"))
        .groupBy("memory")
        .sum("error")
        .collect()
    )
    return min(DECAY_FACTORS, key=lambda decay: errors.get(decay, 0))
