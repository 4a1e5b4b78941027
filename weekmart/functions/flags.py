"""Column expressions for parsing and aggregating the ``is_correct`` flag."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, count, count_if, isnan, lit, when

# JSON literals treated as false: false, the empty string and any numeric representation of zero.
_FALSY_JSON_PATTERN = r'\A(false|""|-?0(\.0+)?([eE][+-]?\d+)?)\z'


def flag_from_number(value: Column, null_as: bool | None = True) -> Column:
    """Convert a number to a boolean, true if non-zero. Null and NaN mean "ungraded" and map to ``null_as``."""
    return when(value.isNull() | isnan(value), lit(null_as)).otherwise(value != 0)


def flag_from_json(raw_json: Column, null_as: bool | None = True) -> Column:
    """Convert a raw JSON value, with string quotes intact, to a boolean.

    ``false``, zero and ``""`` are false. Any other value is true, including the string ``"0"``. Null, which
    also represents a missing key, means "ungraded" and maps to ``null_as``.
    """
    return when(raw_json.isNull(), lit(null_as)).otherwise(
        ~raw_json.rlike(_FALSY_JSON_PATTERN)
    )


def is_correct() -> Column:
    """Return whether an attempt is correct. A null flag is treated as incorrect."""
    return col("is_correct").eqNullSafe(True)


def is_submit() -> Column:
    """Return whether an attempt was submitted for grading rather than only run."""
    return col("attempt_type").eqNullSafe("submit")


def correct_ratio() -> Column:
    """Return an aggregate for the fraction of correct rows. Null flags count towards the denominator."""
    return count_if(is_correct()) / count("*")
