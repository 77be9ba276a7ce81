"""Corpus reports and archive audits. The exit status is 0 on success, 1 for damage found and 2 if a job cannot run."""

import inspect
import sys
import traceback
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from martwright.llm import jobs
from martwright.llm.fixity import audit_fixity, build_trees, read_trees, write_trees
from martwright.llm.warc import scan_replicas
from martwright.session import build_session

REPORTS = (
    jobs.quality_scores,
    jobs.quality_verdicts,
    jobs.document_languages,
    jobs.license_report,
    jobs.near_duplicate_groups,
    jobs.repeated_passage_report,
    jobs.contamination_report,
    jobs.tokens_per_line,
    jobs.token_round_trip,
)


def write_report(spark: SparkSession, args: Namespace) -> int:
    args.job(spark, args.data).write.parquet(args.output)
    return 0


def hash_archives(spark: SparkSession, args: Namespace) -> int:
    """Hash one replica's WARC files into a Merkle tree, and keep it for later audits."""
    write_trees(
        build_trees(
            scan_replicas(spark, {args.replica: args.archives}), [args.replica]
        ),
        args.output,
    )
    return 0


def audit_archives(spark: SparkSession, args: Namespace) -> int:
    """Compare kept trees, and list the records that are altered, missing, unexpected or disputed."""
    audit_fixity(read_trees(spark, args.trees), args.trusted).write.parquet(args.output)
    counts = (
        spark.read.parquet(args.output).groupBy("replica", "finding").count().collect()
    )
    for replica, finding, count in sorted(counts):
        print(f"{replica}: {count} {finding}")
    return 1 if counts else 0


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="python -m martwright.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(described: Callable, **defaults) -> ArgumentParser:
        description = inspect.getdoc(described)
        options = commands.add_parser(
            described.__name__,
            help=description.splitlines()[0],
            description=description,
        )
        options.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        options.set_defaults(**defaults)
        return options

    for job in REPORTS:
        options = command(job, action=write_report, job=job)
        options.add_argument(
            "--data",
            required=True,
            help="folder with the tables documents, labels and benchmark",
        )

    options = command(hash_archives, action=hash_archives)
    options.add_argument("archives", help="folder of WARC files")
    options.add_argument(
        "--replica", required=True, help="the name under which audits report this copy"
    )

    options = command(audit_archives, action=audit_archives)
    options.add_argument("trees", nargs="+", help="folders that hash_archives wrote")
    options.add_argument(
        "--trusted", help="the replica that is right; by default the majority is"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    try:
        return args.action(
            SparkSession.getActiveSession() or build_session("martwright-corpus"), args
        )
    except (AnalysisException, ValueError) as problem:
        print(problem, file=sys.stderr)
    except Exception:
        traceback.print_exc()
    return 2
