"""Command-line interface: ``python -m fieldledger {import,run,stream,list}``."""

from __future__ import annotations

import argparse
import datetime
import importlib
import inspect
import pkgutil
import sys
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from fieldledger import plans
from fieldledger.operators.lists import BrokenKeyError
from fieldledger.operators.protocol import Protocol
from fieldledger.operators.validation import ERROR_MODES, BadRowsError
from fieldledger.plans.importing.command import IMPORTS, run_imports
from fieldledger.session import create_session
from fieldledger.sources.folders import Folder
from fieldledger.sources.scratch import workspace
from fieldledger.sources.store import StoreMismatchError
from fieldledger.sources.tables import MissingTablesError, Tables
from fieldledger.streaming import quarantine, sheets, sightings, synthesis, transects
from fieldledger.streaming.arrivals import FILES_PER_BATCH, Inbox


def _discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    packages = (
        module.name for module in pkgutil.iter_modules(plans.__path__) if module.ispkg
    )
    return {
        name: job
        for package in packages
        for name, job in vars(
            importlib.import_module(f"{plans.__name__}.{package}.jobs")
        ).items()
        if inspect.isfunction(job)
        and not name.startswith("_")
        and "data_dir" in inspect.signature(job).parameters
    }


JOBS = _discover_jobs()
STREAMS = {
    "sightings": sightings,
    "transects": transects,
    "quarantine": quarantine,
    "sheets": sheets,
    "synthesis": synthesis,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit code is 1 for invalid input data and 2 for invalid arguments."""
    arguments = _build_parser().parse_args(argv)
    try:
        arguments.command(arguments)
    except (
        BadRowsError,
        BrokenKeyError,
        MissingTablesError,
        StoreMismatchError,
    ) as error:
        print(f"fieldledger: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    io_args = argparse.ArgumentParser(add_help=False)
    io_args.add_argument(
        "--input", required=True, help="folder of <table>.parquet inputs"
    )
    io_args.add_argument("--output", required=True, help="folder to write to")
    io_args.add_argument("--master", help="Spark master, unless spark-submit sets it")
    batch_args = argparse.ArgumentParser(add_help=False)
    batch_args.add_argument(
        "--run-date",
        type=datetime.date.fromisoformat,
        default=datetime.date.today(),
        metavar="YYYY-MM-DD",
    )
    batch_args.add_argument(
        "--on-error",
        choices=ERROR_MODES,
        default="quarantine",
        help="what a bad row does to an import",
    )

    parser = argparse.ArgumentParser(prog="fieldledger")
    commands = parser.add_subparsers(required=True, metavar="command")

    import_parser = commands.add_parser(
        "import",
        parents=[io_args, batch_args],
        help="run imports, each into its own folder",
    )
    import_parser.add_argument("jobs", nargs="+", choices=IMPORTS)
    import_parser.set_defaults(command=_import)

    run_parser = commands.add_parser(
        "run", parents=[io_args, batch_args], help="run any one job and save its result"
    )
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "--protocol",
        type=_protocol,
        help="JSON file with a monitoring protocol's settings",
    )
    run_parser.add_argument(
        "--deliveries",
        dest="deliveries_dir",
        help="folder of delivered CSV and JSON files",
    )
    run_parser.add_argument(
        "--release",
        help="name of the release of the lists; each is applied once to an output folder",
    )
    run_parser.add_argument(
        "--store",
        dest="store_dir",
        help="folder with staging and the live store, if not the input",
    )
    run_parser.set_defaults(command=_run)

    stream_parser = commands.add_parser(
        "stream", parents=[io_args], help="take the files that arrive in a folder"
    )
    stream_parser.add_argument("stream", choices=STREAMS)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    stream_parser.add_argument(
        "--interval",
        help='such as "5 minutes"; without it, take what is there and stop',
    )
    stream_parser.add_argument("--files-per-batch", type=int, default=FILES_PER_BATCH)
    stream_parser.set_defaults(command=_stream)

    commands.add_parser("list", help="list the jobs").set_defaults(command=_list)
    return parser


def _protocol(path: str) -> Protocol:
    return Protocol.from_json(Path(path).read_text("utf-8"))


def _import(arguments: argparse.Namespace) -> None:
    spark = create_session(arguments.master)
    summary = run_imports(
        spark,
        arguments.jobs,
        arguments.input,
        arguments.output,
        arguments.run_date,
        arguments.on_error,
    )
    summary.orderBy("job", "output_name").show(100, truncate=False)


def _run(arguments: argparse.Namespace) -> None:
    spark = create_session(arguments.master)
    job = JOBS[arguments.job]
    cli_options = vars(arguments) | {"out_dir": arguments.output}
    job_kwargs = {
        name: cli_options[name]
        for name in inspect.signature(job).parameters
        if cli_options.get(name)
    }
    result_folder = (
        Folder(spark, arguments.output) / f"{arguments.job}_result"
    ).next_run()
    with workspace(spark):
        result_folder.write(job(spark, arguments.input, **job_kwargs)).show(truncate=40)
    print(f"The whole result is in {result_folder.path}")


def _stream(arguments: argparse.Namespace) -> None:
    spark = create_session(arguments.master)
    landing_zone = Inbox(arguments.inbox, arguments.interval, arguments.files_per_batch)
    query = STREAMS[arguments.stream].start(
        landing_zone, Tables(spark, arguments.input), Folder(spark, arguments.output)
    )
    query.awaitTermination()


def _list(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
