"""The command line: list the jobs, run one, create the warehouse, or query it."""

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime

from tillhouse.formats import FORMAT_OPTIONS
from tillhouse.plans import JOBS
from tillhouse.schemas.warehouse import STG_TILL_SALE
from tillhouse.session import build_session
from tillhouse.settings import DEFAULT_SETTINGS, Settings, load_settings
from tillhouse.warehouse.catalog import Catalog

EXIT_CHECK_FAILED = 1


def _resolve_settings(arguments: argparse.Namespace) -> Settings:
    """Resolve settings, with CLI flags overriding the config file. ``run_at`` defaults to now."""
    settings = replace(
        DEFAULT_SETTINGS, run_at=datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    )
    if arguments.config:
        settings = load_settings(arguments.config, settings)
    overrides = {"out_dir": arguments.out, "run_at": arguments.run_at}
    return replace(
        settings, **{name: value for name, value in overrides.items() if value}
    )


def _build_catalog(arguments: argparse.Namespace) -> Catalog:
    settings = _resolve_settings(arguments)
    if settings.out_dir is None:
        raise SystemExit(
            "Name the warehouse with --out, or with out_dir in the configuration."
        )
    catalog = Catalog(settings.start_run(build_session()))
    catalog.declare()
    return catalog


def _list_command(_: argparse.Namespace) -> int:
    width = max(map(len, JOBS))
    for name, job in sorted(JOBS.items()):
        print(f"{name:{width}}  {job.summary}")
    return 0


def _run(arguments: argparse.Namespace) -> int:
    spark = build_session()
    settings = _resolve_settings(arguments)
    job = JOBS[arguments.job]
    print(f"To retry this run, pass --run-at {settings.run_at.isoformat()}")
    result_df = job.run(spark, arguments.data, settings)
    if settings.out_dir:
        result_df = settings.start_run(spark).save(
            f"results/{arguments.job}.{arguments.format}", result_df, arguments.format
        )
    result_df.show(arguments.rows, truncate=40)
    return 0 if job.passed(result_df) else EXIT_CHECK_FAILED


def _init_command(arguments: argparse.Namespace) -> int:
    _build_catalog(arguments).run.table(STG_TILL_SALE).create()
    return 0


def _sql_command(arguments: argparse.Namespace) -> int:
    _build_catalog(arguments).sql(arguments.statement).show(
        arguments.rows, truncate=False
    )
    return 0


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument("--config", help="JSON file of settings")
    common_parser.add_argument(
        "--out", help="output folder; without one, a job writes to a scratch folder"
    )
    common_parser.add_argument(
        "--run-at",
        type=datetime.fromisoformat,
        help="UTC time that names the batch and dates reports",
    )
    common_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to print"
    )

    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(
        command=_list_command
    )

    run_parser = subparsers.add_parser("run", parents=[common_parser], help="run a job")
    run_parser.add_argument("job", choices=sorted(JOBS), metavar="JOB")
    run_parser.add_argument("--data", required=True, help="folder of source tables")
    run_parser.add_argument(
        "--format",
        choices=FORMAT_OPTIONS,
        default="parquet",
        help="of the saved result",
    )
    run_parser.set_defaults(command=_run)

    init_parser = subparsers.add_parser(
        "init", parents=[common_parser], help="create the warehouse's tables"
    )
    init_parser.set_defaults(command=_init_command)

    sql_parser = subparsers.add_parser(
        "sql", parents=[common_parser], help="query the warehouse"
    )
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(command=_sql_command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code, which is 1 if a check failed."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    arguments = _build_parser().parse_args(argv)
    return arguments.command(arguments)
