"""Command-line interface to run the service, run or list jobs, and maintain topic folders."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from typing import Any

from clinicrelay.plans.catalog import Job, discover_jobs, summary
from clinicrelay.session import build_session
from clinicrelay.settings import ServiceSettings, SettingsError
from clinicrelay.sources.folders import TopicFolders
from clinicrelay.streaming.launch import await_all
from clinicrelay.streaming.relay import log_outcomes
from clinicrelay.streaming.service import start_service

_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def main(
    argv: Sequence[str] | None = None, environment: Mapping[str, str] = os.environ
) -> None:
    """Run a command. Exit with status 2 before starting Spark if the settings are invalid."""
    parser = _build_parser(environment)
    arguments = parser.parse_args(argv)
    try:
        arguments.command(arguments)
    except SettingsError as error:
        parser.error(str(error))


def _build_parser(environment: Mapping[str, str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clinicrelay", description=__doc__)
    commands = parser.add_subparsers(required=True)

    serve = commands.add_parser(
        "serve", help="route the feeds and forward eligible dispensations"
    )
    serve.set_defaults(command=_serve)
    serve.add_argument(
        "--catch-up", action="store_true", help="handle what has arrived, then stop"
    )
    ServiceSettings.add_arguments(serve, environment)

    run = commands.add_parser("run", help="run one job on stored tables")
    jobs = run.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        _add_job_arguments(jobs.add_parser(name, description=inspect.getdoc(job)), job)

    commands.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)

    def add_maintenance_command(
        name: str, command: Callable, help_text: str
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(name, help=help_text)
        subparser.set_defaults(command=command)
        subparser.add_argument("output_dir", help="folder that holds the topic folders")
        return subparser

    add_maintenance_command("compact", _compact, "merge each topic's files")
    add_maintenance_command(
        "unused",
        _list_unused,
        "list the files that earlier runs wrote and nobody reads",
    )
    expire = add_maintenance_command(
        "expire", _expire, "take out the messages that are past their retention"
    )
    expire.add_argument("--retention-days", type=int, required=True)
    expire.add_argument(
        "--as-of", type=datetime.fromisoformat, help="in UTC; default: now"
    )
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    parser.set_defaults(command=_run_job, job=job)
    parser.add_argument("data_dir", help="folder of the stored tables")
    parser.add_argument(
        "--save", metavar="DIR", help="write the result to this new Parquet folder"
    )
    for option in _get_job_options(job):
        flag = "--" + option.name.replace("_", "-")
        if option.annotation is bool:
            parser.add_argument(flag, action="store_true")
        else:
            parse = _PARSERS.get(option.annotation, str)
            parser.add_argument(
                flag, type=parse, default=option.default, help="[%(default)s]"
            )


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the Spark session and data directory."""
    return list(inspect.signature(job).parameters.values())[2:]


def _serve(arguments: argparse.Namespace) -> None:
    settings = ServiceSettings.from_arguments(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    queries = start_service(build_session("clinicrelay"), settings, arguments.catch_up)
    await_all(queries, on_batch=log_outcomes)


def _compact(arguments: argparse.Namespace) -> None:
    spark = build_session("clinicrelay compact")
    TopicFolders(arguments.output_dir).compact(spark).groupBy().sum().show()


def _expire(arguments: argparse.Namespace) -> None:
    spark = build_session("clinicrelay expire")
    as_of = arguments.as_of or datetime.now(UTC).replace(tzinfo=None)
    retention = timedelta(days=arguments.retention_days)
    TopicFolders(arguments.output_dir).expire(
        spark, as_of, retention
    ).groupBy().sum().show()


def _list_unused(arguments: argparse.Namespace) -> None:
    files = TopicFolders(arguments.output_dir).unused_files(
        build_session("clinicrelay unused")
    )
    for file in files.toLocalIterator():
        print(file.path)


def _run_job(arguments: argparse.Namespace) -> None:
    job = arguments.job
    options: dict[str, Any] = {
        param.name: getattr(arguments, param.name) for param in _get_job_options(job)
    }
    result = job(
        build_session(f"clinicrelay {job.__name__}"), arguments.data_dir, **options
    )
    if arguments.save:
        result.write.parquet(arguments.save)
    else:
        result.show(truncate=40)


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:30}{summary(job)}")
