"""User-defined deletes and updates, written as SQL expressions with optional run date parameters."""

from __future__ import annotations

import re
import tomllib
from collections.abc import Mapping
from datetime import date
from pathlib import Path

from pyspark.sql import Column
from pyspark.sql.functions import expr

from weekmart.functions.weeks import build_run_parameters
from weekmart.operators.row_changes import Delete, Update

CLOCK_REPAIRS = Path(__file__).parent / "config" / "clock_repairs.toml"

_QUOTED_OR_PARAMETER = re.compile(
    r"""(['"`])(?:\\.|(?!\1).)*\1|(?<!:):(?P<name>\w+)""", re.DOTALL
)


def load_changes(path: str | Path, ds: date) -> list[Delete | Update]:
    """Read changes for ``change_rows`` from a TOML file in the format of ``config/clock_repairs.toml``."""
    entries = tomllib.loads(Path(path).read_text(encoding="utf-8"))["change"]
    return [_change_from_entry(entry, ds) for entry in entries]


def sql_delete(condition: str, ds: date) -> Delete:
    """Build a ``Delete`` whose condition may use ``:ds``, ``:week_start`` and ``:week_end``."""
    return Delete(_bind_date_parameters(condition, ds))


def sql_update(condition: str, assignments: Mapping[str, str], ds: date) -> Update:
    """Build an ``Update`` whose condition and values may use the same date parameters as ``sql_delete``."""
    return Update(
        _bind_date_parameters(condition, ds),
        {name: _bind_date_parameters(sql, ds) for name, sql in assignments.items()},
    )


def _change_from_entry(entry: dict, ds: date) -> Delete | Update:
    if entry.keys() == {"delete_where"}:
        return sql_delete(entry["delete_where"], ds)
    if entry.keys() == {"update_where", "set"}:
        return sql_update(entry["update_where"], entry["set"], ds)
    raise ValueError(
        f"a change has either delete_where, or update_where and set, not {sorted(entry)}"
    )


def _bind_date_parameters(sql: str, ds: date) -> Column:
    literals = {name: f"DATE '{day}'" for name, day in build_run_parameters(ds).items()}
    return expr(
        _QUOTED_OR_PARAMETER.sub(
            lambda match: literals.get(match["name"], match[0]), sql
        )
    )
