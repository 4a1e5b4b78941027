"""Reporting calendar helpers. A week runs from Monday to Sunday and is identified by its start date."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_add, date_format, expr, sequence, to_date, trunc

ISO_DATE_FORMAT = "yyyy-MM-dd"


def get_week_start(day: date) -> date:
    """Return the Monday on or before ``day``."""
    return day - timedelta(days=day.weekday())


def get_week_end(day: date) -> date:
    """Return the Sunday on or after ``day``."""
    return get_week_start(day) + timedelta(days=6)


def weekly_dates(start_date: date, end_date: date) -> list[date]:
    """Return dates at seven-day intervals from ``start_date`` to ``end_date``, inclusive."""
    return [
        start_date + timedelta(days=offset)
        for offset in range(0, (end_date - start_date).days + 1, 7)
    ]


def build_run_parameters(ds: date) -> dict[str, date]:
    """Build the date parameters available to user SQL for the run date ``ds``."""
    return {"ds": ds, "week_start": get_week_start(ds), "week_end": get_week_end(ds)}


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before each date in a column."""
    return trunc(day, "week")


def week_end(day: Column | str) -> Column:
    """Return the Sunday on or after each date in a column."""
    return date_add(week_start(day), 6)


def mondays_between(start_date: Column | str, end_date: Column | str) -> Column:
    """Return an array of the start dates of all weeks that overlap a date range."""
    return sequence(
        week_start(start_date), week_start(end_date), expr("INTERVAL 7 DAYS")
    )


def format_date(day: Column | str) -> Column:
    """Format a date as an ISO string, as used in requests and report names."""
    return date_format(day, ISO_DATE_FORMAT)


def parse_date(text: Column | str) -> Column:
    """Parse an ISO date string."""
    return to_date(text, ISO_DATE_FORMAT)
