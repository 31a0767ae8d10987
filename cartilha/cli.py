"""Command-line interface: `python -m cartilha JOB --raw-dir ... --lake-dir ... [options]`.

Options are generated from each job's keyword-only parameters, so the two stay in sync.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import fields

from cartilha.jobs import JOBS, CHECK_JOBS, JOB_GROUPS
from cartilha.session import build_session
from cartilha.streaming.feeds import Pacing


def build_parser() -> argparse.ArgumentParser:
    epilog = "\n\n".join(
        "\n".join(
            [
                f"{group}:",
                *(f"  {job.__name__}\n      {_get_job_summary(job)}" for job in jobs),
            ]
        )
        for group, jobs in JOB_GROUPS.items()
    )
    parser_kwargs = {"formatter_class": argparse.RawDescriptionHelpFormatter}
    parser = argparse.ArgumentParser(prog="cartilha", epilog=epilog, **parser_kwargs)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, description=inspect.getdoc(job), **parser_kwargs
        )
        subparser.add_argument(
            "--raw-dir", required=True, help="folder of the tables to read"
        )
        subparser.add_argument(
            "--lake-dir", required=True, help="folder in which tables are stored"
        )
        subparser.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        if job in CHECK_JOBS:
            subparser.add_argument(
                "--strict",
                action="store_true",
                help="exit with 1 if any row has passed = false",
            )
        for option, default in _get_job_options(job).items():
            _add_option(subparser, option, default)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, show the first rows of its result and optionally write the full result."""
    args = vars(build_parser().parse_args(argv))
    job = JOBS[args["job"]]
    options = {
        name: _get_option_value(args, name, default)
        for name, default in _get_job_options(job).items()
    }
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)

    spark = build_session(f"cartilha {job.__name__}")
    result_df = job(spark, args["raw_dir"], args["lake_dir"], **options)
    if args["output"]:
        result_df.write.parquet(args["output"])
        result_df = spark.read.schema(result_df.schema).parquet(args["output"])
    if args["show"]:
        result_df.show(args["show"], truncate=40)
    if args.get("strict") and (failure_count := result_df.filter("NOT passed").count()):
        raise SystemExit(f"{job.__name__}: {failure_count} of its tests did not pass")


def _get_job_summary(job: Callable) -> str:
    return inspect.getdoc(job).splitlines()[0]


def _get_job_options(job: Callable) -> dict[str, object]:
    return inspect.getfullargspec(job).kwonlydefaults or {}


def _add_option(parser: argparse.ArgumentParser, name: str, default: object) -> None:
    flag = f"--{name.replace('_', '-')}"
    common_kwargs = {"default": default, "help": "default: %(default)s"}
    match default:
        case Pacing():
            stream_group = parser.add_argument_group("pacing", inspect.getdoc(Pacing))
            stream_group.add_argument(
                "--batch-files", type=int, default=default.batch_files
            )
            stream_group.add_argument(
                "--batch-bytes", type=int, default=default.batch_bytes
            )
            stream_group.add_argument(
                "--file-events", type=int, default=default.file_events
            )
            stream_group.add_argument(
                "--idle-timeout", type=float, default=default.idle_timeout
            )
        case Mapping():
            parser.add_argument(
                flag,
                type=_year_and_rate,
                nargs="+",
                metavar="YEAR=RATE",
                **common_kwargs,
            )
        case tuple():
            parser.add_argument(flag, type=type(default[0]), nargs="+", **common_kwargs)
        case False:
            parser.add_argument(flag, action="store_true")
        case None:
            parser.add_argument(flag, metavar="PATH")
        case _:
            parser.add_argument(flag, type=type(default), **common_kwargs)


def _get_option_value(args: Mapping[str, object], name: str, default: object) -> object:
    if isinstance(default, Pacing):
        return Pacing(**{field.name: args[field.name] for field in fields(Pacing)})
    return dict(args[name]) if isinstance(default, Mapping) else args[name]


def _year_and_rate(text: str) -> tuple[int, float]:
    year, rate = text.split("=")
    return int(year), float(rate)
