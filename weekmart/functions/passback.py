"""Field extraction from ``passback_params``, the ``key=value&key=value`` string used for LTI grade passback."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    lit,
    nullif,
    regexp_extract,
    struct,
)


def extract_passback_value(key: str) -> Column:
    """Extract the first value for ``key`` without decoding it. Return null if it is missing or empty."""
    # Prepending "&" lets the pattern start with a literal prefix that the regex engine can skip ahead to.
    query_string = concat(lit("&"), col("passback_params"))
    return nullif(regexp_extract(query_string, rf"\Q&{key}=\E([^&]*)", 1), lit(""))


def course() -> Column:
    """Extract the attempt's course ID."""
    return extract_passback_value("context_id")


def extract_task_id() -> Column:
    """Extract the attempt's task ID."""
    return extract_passback_value("resource_link_id")


def with_required_passback_fields(attempts: DataFrame, **fields: Column) -> DataFrame:
    """Add passback fields as columns and drop attempts where any of them is null."""
    # The generator blocks predicate pushdown below the projection, which would parse the string twice.
    parsed = inline(
        array(struct(*(value.alias(name) for name, value in fields.items())))
    )
    return attempts.select("*", parsed).dropna(subset=list(fields))
