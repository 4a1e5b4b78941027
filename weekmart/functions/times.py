"""Column expressions for timestamps without a time zone (``TIMESTAMP_NTZ``).

Many Spark functions implicitly convert these to the session time zone, which shifts values that
fall in a daylight-saving gap. These expressions avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    expr,
    floor,
    hour,
    lit,
    localtimestamp,
    make_dt_interval,
    when,
)

# yyyy-MM-dd HH:mm:ss with up to six fractional digits. Spark's cast alone also accepts date-only strings,
# time zones, padding and year 0.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?\z"


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp strictly, returning null if the format or value is invalid."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def refresh_timestamp(now: datetime | None = None) -> Column:
    """Return a single timestamp for all rows of a refresh: ``now`` if given, otherwise the query start time."""
    return (
        localtimestamp() if now is None else lit(now.isoformat()).cast("timestamp_ntz")
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds as an exact decimal with microsecond precision."""
    return (end - start).cast("decimal(18, 6)")


def to_microseconds(timestamp: Column) -> Column:
    """Convert a timestamp to the exact number of microseconds since 0001-01-01."""
    return (
        seconds_between(expr("TIMESTAMP_NTZ '0001-01-01'"), timestamp) * 1_000_000
    ).cast("bigint")


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of a timestamp's fixed-width bucket. ``width`` must be a whole number of seconds."""
    seconds = (timestamp - expr("TIMESTAMP_NTZ '0001-01-01'")).cast("bigint")
    return floor(seconds / width.total_seconds())


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )
