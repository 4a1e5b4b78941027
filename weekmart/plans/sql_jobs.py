"""Run user-defined SQL scripts and readiness probes against a warehouse or a relational database."""

from __future__ import annotations

import re
from collections.abc import Sequence
from contextlib import ExitStack
from datetime import date
from pathlib import Path

from pyspark.errors import ParseException

from weekmart.operators.changes import require_unique_keys
from weekmart.operators.constraints import validate_constraints
from weekmart.operators.readiness import ReadinessResult, check_probes
from weekmart.operators.savepoints import Savepoint
from weekmart.sources.database import Database, bind_dates
from weekmart.warehouse import Warehouse

DAILY_ATTEMPTS_SCRIPT = Path(__file__).parent / "config" / "daily_attempts.sql"


def run_sql_job(warehouse: Warehouse, sql: str | Path, ds: date) -> None:
    """Run statements in order, from a string or a ``.sql`` file, and stop at the first error.

    Statements may use the parameters of ``Warehouse.sql``. The entire script is parsed before execution.

    Rows written to the warehouse's open tables must satisfy their key and length constraints, or
    ``ConstraintError`` is raised. On failure, all those tables are rolled back. To allow this, any table
    the script may overwrite is backed up first; tables it only reads or appends to are not. Tables created
    by scripts have no ``TableSpec`` and are neither validated nor rolled back.
    """
    script = _script_text(sql)
    with ExitStack() as rollback_stack:
        savepoints = []
        for name, table in list(warehouse.open_tables.items()):
            may_overwrite = _may_target_table("OVERWRITE|TRUNCATE", name, script)
            if may_overwrite or _may_target_table("INTO", name, script):
                savepoint = Savepoint(
                    table, watched=None, at_risk=None if may_overwrite else []
                )
                savepoints.append((table, rollback_stack.enter_context(savepoint)))
        _run_script(warehouse, script, ds)
        for table, savepoint in savepoints:
            added_df = savepoint.added_rows()
            validate_constraints(added_df, table.spec)
            require_unique_keys(table, added_df, are_stored=True)


def _may_target_table(keyword_pattern: str, table_name: str, script: str) -> bool:
    """Return whether a matching keyword may target the table. Dynamic or unrecognised targets match any table."""
    targets = re.findall(
        rf"(?i)\b(?:{keyword_pattern})\b\s*(?:TABLE\b)?\s*(?:`?\w+`?\s*\.\s*)*`?(\w*)",
        script,
    )
    is_dynamic = re.search(r"(?i)\bIMMEDIATE\b", script) is not None
    return is_dynamic or not {table_name.lower(), "identifier", ""}.isdisjoint(
        map(str.lower, targets)
    )


def _run_script(warehouse: Warehouse, script: str, ds: date) -> None:
    try:
        warehouse.sql(f"BEGIN\n{script}\nEND", ds)
    except ParseException as error:
        # A BEGIN/END block needs a semicolon after its last statement, which a script may omit. At most one of
        # the two forms parses, so no statement runs twice.
        try:
            warehouse.sql(f"BEGIN\n{script}\n;END", ds)
        except ParseException:
            raise error from None


def check_readiness(
    warehouse: Warehouse, probes: Sequence[str], ds: date
) -> ReadinessResult:
    """Check that every probe returns a truthy first cell for the run date. An empty probe list counts as ready."""
    return check_probes(lambda probe: warehouse.sql(probe, ds), probes)


def run_database_job(database: Database, sql: str | Path, ds: date) -> None:
    """Execute SQL on a relational database, in its native dialect, as a single transaction.

    The SQL may use ``$ds``, ``$week_start`` and ``$week_end``, and multiple statements if the database allows it.
    """
    database.execute(bind_dates(_script_text(sql), ds))


def check_database_readiness(
    database: Database, probes: Sequence[str], ds: date
) -> ReadinessResult:
    """Check a relational database as in ``check_readiness``. Probes use the same syntax as ``run_database_job``."""
    return check_probes(lambda probe: database.select(bind_dates(probe, ds)), probes)


def _script_text(sql: str | Path) -> str:
    is_file = isinstance(sql, Path) or (sql.endswith(".sql") and "\n" not in sql)
    return Path(sql).read_text(encoding="utf-8") if is_file else sql
