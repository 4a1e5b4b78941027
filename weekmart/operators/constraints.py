"""Key and length constraints. Parquet tables enforce neither, so batches are validated before writing."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, length, lit, when

from weekmart.operators.tables import TableSpec


class ConstraintError(ValueError):
    """Raised when a batch violates the table's schema or constraints. Nothing is written."""


def find_key_violations(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return one row per key that contains a null or is duplicated, with its row count in ``records``."""
    violation = when(_any_null(key_columns), "null_key").when(
        col("records") > 1, "duplicate_key"
    )
    return (
        df.groupBy(*key_columns)
        .agg(F.count("*").alias("records"))
        .select(*key_columns, violation.alias("violation"), "records")
        .filter(col("violation").isNotNull())
    )


def exceeds_max_length(spec: TableSpec, column: str) -> Column:
    """Return a predicate for values over the column's character limit. Nulls evaluate to false."""
    return coalesce(length(column) > spec.max_lengths[column], lit(False))


def find_violations_by_partition(
    df: DataFrame, spec: TableSpec
) -> dict[object, str | None]:
    """Map each partition value in ``df`` to a description of its constraint violations, or None if valid.

    A key duplicated across partitions is reported under the lowest partition value.
    """
    required_columns = list(dict.fromkeys([spec.partition_by, *spec.key]))
    is_too_long = reduce(
        or_,
        (exceeds_max_length(spec, column) for column in spec.max_lengths),
        lit(False),
    )
    checks = {
        "a null key": count_if(_any_null(required_columns)),
        "a repeated key": F.count("*") - 1 if spec.key else lit(0),
        "overlong text": count_if(is_too_long),
    }
    counts_by_key_df = df.groupBy(*spec.key or required_columns).agg(
        F.min(spec.partition_by).alias("_partition"),
        *(expr.alias(label) for label, expr in checks.items()),
    )
    violations = {}
    for partition, *counts in (
        counts_by_key_df.groupBy("_partition").sum(*checks).collect()
    ):
        messages = [
            f"{count} rows with {label}"
            for count, label in zip(counts, checks, strict=True)
            if count
        ]
        violations[partition] = ", ".join(messages) or None
    return violations


def validate_constraints(df: DataFrame, spec: TableSpec) -> set:
    """Validate key and length constraints, and return the partition values in ``df``.

    Raise ``ConstraintError`` on a null or duplicate key, or a string over its length limit.
    """
    violations = find_violations_by_partition(df, spec)
    if messages := [
        f"{reason} in {partition}" for partition, reason in violations.items() if reason
    ]:
        raise ConstraintError(
            f"{spec.name} refuses the batch: {'; '.join(sorted(messages))}"
        )
    return set(violations)


def _any_null(columns: Sequence[str]) -> Column:
    return reduce(or_, (col(column).isNull() for column in columns))
