"""Readiness checks: ordered SQL probes that determine whether the next step can run."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, size
from pyspark.sql.types import (
    AnsiIntervalType,
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    MapType,
    NumericType,
    StringType,
)

# Strings that mean "not ready". Matching is exact and case-sensitive: "false" and "0.0" are truthy.
FALSY_STRINGS = ("", "0", "False", "None")


@dataclass(frozen=True)
class ReadinessResult:
    """Result of a readiness check. ``probes_run`` includes the failed probe, and ``reason`` describes the failure."""

    is_ready: bool
    probes_run: int
    reason: str | None = None


def is_truthy(value: Column, data_type: DataType) -> Column:
    """Return false for null, false, zero, empty values and ``FALSY_STRINGS``; true otherwise, including for NaN."""
    if isinstance(data_type, BooleanType):
        predicate = value
    elif isinstance(data_type, NumericType):
        predicate = value != 0
    elif isinstance(data_type, AnsiIntervalType):
        predicate = value != -value
    elif isinstance(data_type, StringType):
        predicate = ~value.isin(*FALSY_STRINGS)
    elif isinstance(data_type, BinaryType):
        predicate = length(value) > 0
    elif isinstance(data_type, ArrayType | MapType):
        predicate = size(value) > 0
    else:
        predicate = value.isNotNull()
    return predicate.eqNullSafe(True)


def is_first_cell_truthy(df: DataFrame) -> bool:
    """Return whether the first column of the first row is truthy. Spark stops reading once it has that row."""
    renamed_df = df.toDF(*(f"column_{index}" for index in range(len(df.columns))))
    first_row = renamed_df.select(
        is_truthy(col("column_0"), df.schema[0].dataType)
    ).first()
    return first_row is not None and first_row[0]


def check_probes(
    run_sql: Callable[[str], DataFrame], probes: Sequence[str]
) -> ReadinessResult:
    """Run probes in order, stopping at the first failure. Spark errors are reported as failures, not raised."""
    for probes_run, probe in enumerate(probes, start=1):
        try:
            result_df = run_sql(probe)
            if not result_df.columns or not is_first_cell_truthy(result_df):
                return ReadinessResult(
                    False, probes_run, f"no row or a false value from: {probe}"
                )
        except (PySparkException, Py4JJavaError) as error:
            return ReadinessResult(False, probes_run, f"error from: {probe}\n{error}")
    return ReadinessResult(True, len(probes))
