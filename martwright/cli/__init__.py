"""Command-line interface. Exits with 0 on success, 1 if a quality gate failed and 2 if a job could not run."""

import logging
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from martwright.cli.commands import list_jobs
from martwright.cli.parser import build_parser
from martwright.identity.erasure import IncompleteErasureError
from martwright.operators.cleaning import HeaderError
from martwright.plans.ingest import LoadError
from martwright.quality.checks import QualityGateError
from martwright.session import build_session
from martwright.sources.locations import UnknownSourceError
from martwright.sources.warehouse import MissingTableError

log = logging.getLogger("martwright")

# Errors with self-explanatory messages, printed without a traceback.
USER_FACING_ERRORS = (
    AnalysisException,
    HeaderError,
    IncompleteErasureError,
    LoadError,
    MissingTableError,
    UnknownSourceError,
)


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    if args.action is list_jobs:
        list_jobs()
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)-7s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.action(SparkSession.getActiveSession() or build_session(), args)
    except QualityGateError as exc:
        print(exc, file=sys.stderr)
        return 1
    except USER_FACING_ERRORS as exc:
        print(exc, file=sys.stderr)
        return 2
    except Exception:
        log.exception("The job could not run")
        return 2
    return 0
