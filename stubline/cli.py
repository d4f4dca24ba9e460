"""Command-line interface: ``python -m stubline JOB SOURCE [options]``."""

import argparse
import inspect
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from stubline.catalog import all_jobs
from stubline.session import apply_defaults, start_session
from stubline.sources.scratch import scratch_scope
from stubline.sources.tables import Extracts, Job
from stubline.sources.warehouse import WorkingCopy
from stubline.streaming.feed import Backfill, Feed, Inbox

# Maps a job parameter's type annotation to its ``add_argument`` keyword arguments.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    date: {"type": date.fromisoformat},
    date | None: {"type": date.fromisoformat},
    Sequence[str]: {"nargs": "+"},
}


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _add_feed_options(subparser: argparse.ArgumentParser) -> None:
    subparser.add_argument(
        "--inbox", help="folder of arriving files; without it, backfill SOURCE"
    )
    subparser.add_argument(
        "--every", help="keep running and look at the inbox this often"
    )
    subparser.add_argument(
        "--max-files", type=int, help="most inbox files in one delivery"
    )
    subparser.add_argument(
        "--deliveries",
        type=int,
        default=Backfill.deliveries,
        help="deliveries of a backfill",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="stubline", description="Run a ticketing job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in all_jobs().items():
        job_doc = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=job_doc.splitlines()[0], description=job_doc
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "source", metavar="SOURCE", help="folder of Parquet extracts"
        )
        subparser.add_argument(
            "--working-copy", help="see SOURCE as changed by the loads in here"
        )
        subparser.add_argument(
            "--save", help="write the result to this new folder as Parquet"
        )
        for option in _get_job_options(job):
            if option.annotation == Feed:
                _add_feed_options(subparser)
                continue
            subparser.add_argument(
                f"--{option.name.replace('_', '-')}",
                default=option.default,
                help="default: %(default)s",
                **_ARGPARSE_KWARGS_BY_TYPE[option.annotation],
            )
    return parser


def _build_feed(args: argparse.Namespace) -> Feed:
    if args.inbox:
        return Inbox(args.inbox, args.every, args.max_files)
    return Backfill(args.deliveries)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified in the arguments, then show or save its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    spark = apply_defaults(SparkSession.getActiveSession() or start_session())
    tables = Extracts(spark, args.source)
    if args.working_copy:
        tables = WorkingCopy(tables, args.working_copy)
        if not tables.warehouse.folder.exists():
            parser.error(
                f"no working copy in {args.working_copy}; --out-dir starts one"
            )
    options = {
        option.name: (
            _build_feed(args) if option.annotation == Feed else vars(args)[option.name]
        )
        for option in _get_job_options(args.job)
    }
    with scratch_scope(spark):
        result = args.job(spark, tables, **options)
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show(truncate=40)
