"""Command-line interface: ``python -m loanloom WAREHOUSE COMMAND ...``."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from loanloom import commands
from loanloom.ingest.adoption import WarehouseNotEmptyError
from loanloom.operators.sampling import DEFAULT_SEED
from loanloom.reports.cohort import DEFAULT_COHORT
from loanloom.scratch import checkpoint
from loanloom.session import create_session
from loanloom.sources.csv_files import MissingColumnsError
from loanloom.sources.csv_records import MalformedCsvError
from loanloom.sources.warehouse import (
    TableNotFoundError,
    TableRewrittenError,
    Warehouse,
)
from loanloom.streaming.loads import NonAtomicDeliveryError

_log = logging.getLogger("loanloom")

# Errors the user can fix. They are logged without a stack trace, which would not help.
_USER_ERRORS = (
    NonAtomicDeliveryError,
    FileNotFoundError,
    MalformedCsvError,
    MissingColumnsError,
    TableNotFoundError,
    TableRewrittenError,
    WarehouseNotEmptyError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a data test fails, and 2 if the command cannot run."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _log.setLevel(logging.INFO)
    try:
        return _run(args)
    except _USER_ERRORS as error:
        _log.error("%s", error)
        return 2


def _run(args: Namespace) -> int:
    result = args.run(Warehouse(create_session(args.master), args.warehouse), args)
    has_test_results = "passed" in result.columns
    if has_test_results:
        result = checkpoint(result)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.rows, truncate=200)
    return int(has_test_results and not result.filter("NOT passed").isEmpty())


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="loanloom", description="A lending-risk warehouse on Spark."
    )
    parser.add_argument("warehouse", help="the warehouse's folder or URI")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, *positionals: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for positional in positionals:
            subparser.add_argument(positional)
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
        subparser.add_argument(
            "--rows", type=int, default=50, help="how many result rows to show"
        )
        subparser.add_argument(
            "--save", metavar="FOLDER", help="write the whole result to a new folder"
        )
        return subparser

    add_command("audit", commands.audit, "input_dir").add_argument(
        "name", choices=commands.AUDITS
    )
    _add_load_options(add_command("ingest", commands.ingest, "input_dir"))
    add_command("adopt", commands.adopt, "data_dir")
    add_command("adopt-rows", commands.adopt_rows, "data_dir")
    _add_database_options(add_command("import-db", commands.import_db, "url"))
    _add_database_options(add_command("export-db", commands.export_db, "url"))
    add_command("verify", commands.verify)
    add_command("build", commands.build)
    _add_load_id(add_command("refresh", commands.load_and_build, "input_dir"))
    add_command("merge", commands.merge)
    add_command("payment-profile", commands.payment_profile)
    add_command("analyse", commands.analyse).add_argument(
        "--buckets", type=int, help="buckets per table"
    )

    report = add_command("report", commands.report)
    report.add_argument("name", choices=[*commands.REPORTS, *commands.COHORT_REPORTS])
    _add_cohort_options(report)
    add_command("sql", commands.sql, "query")
    _add_cohort_options(add_command("dashboard", commands.publish_dashboard))
    add_command("score", commands.score)
    add_command("segment", commands.segment)

    stream = add_command("stream", commands.stream, "inbox")
    stream.add_argument("name", choices=commands.STREAMS)
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help='keep running, for example every "5 minutes"',
    )
    stream.add_argument(
        "--max-files", type=int, help="the most files to take in one batch"
    )

    add_command("repair", commands.repair)
    _add_sample_options(
        add_command("subset", commands.cut_subset, "target"), default_fraction=0.1
    )
    add_command("compact", commands.compact, "table")
    add_command("unused", commands.unused_folders, "table")
    return parser


def _add_load_options(parser: ArgumentParser) -> None:
    _add_sample_options(parser, default_fraction=1.0)
    _add_load_id(parser)
    parser.add_argument(
        "--reset", action="store_true", help="empty the six tables first"
    )
    parser.add_argument(
        "--skip-stored-rows", action="store_true", help="don't store equal rows again"
    )
    parser.add_argument(
        "--exact-cents",
        action="store_true",
        help="don't narrow amounts to 32-bit floats",
    )


def _add_load_id(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--load-id", help="name the load, so that running it again only finishes it"
    )


def _add_sample_options(parser: ArgumentParser, default_fraction: float) -> None:
    parser.add_argument(
        "--fraction", type=float, default=default_fraction, help="the share to keep"
    )
    parser.add_argument("--seed", type=int, default=DEFAULT_SEED)


def _add_database_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--properties",
        metavar="FILE",
        help="JDBC properties such as the login, as JSON",
    )
    parser.add_argument(
        "--connections",
        type=int,
        default=8,
        help="the most connections to open at once",
    )


def _add_cohort_options(parser: ArgumentParser) -> None:
    for setting, default in vars(DEFAULT_COHORT).items():
        parser.add_argument(
            f"--{setting.replace('_', '-')}", type=type(default), default=default
        )
