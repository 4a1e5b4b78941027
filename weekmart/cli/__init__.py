"""CLI entry point. A scheduler passes the run date and retries on a non-zero exit status."""

from __future__ import annotations

import logging
import sys
from collections.abc import Sequence

from weekmart.cli.arguments import build_parser
from weekmart.cli.commands import UnknownTableError
from weekmart.operators.constraints import ConstraintError
from weekmart.operators.tables import InterruptedSwapError
from weekmart.plans.ingest import FetchRejectedError
from weekmart.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("weekmart").setLevel(logging.INFO)
    try:
        errors = options.command(build_session(options.master), options) or []
    except (
        FetchRejectedError,
        ConstraintError,
        InterruptedSwapError,
        UnknownTableError,
        FileExistsError,
    ) as exc:
        errors = [str(exc)]
    for error in errors:
        print(error, file=sys.stderr)
    return 1 if errors else 0
