"""Command-line interface: one subcommand per job, with arguments derived from its signature."""

import argparse
import inspect
import sys
from collections.abc import Mapping, Sequence

import tillhouse
from tillhouse.errors import ValidationError
from tillhouse.operators.guards import noting_refusals
from tillhouse.registry import Job, get_all_jobs
from tillhouse.session import get_job_session

MAX_DISPLAY_ROWS = 50


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> int:
    """Run one job. Return exit code 1 if any data check failed, so the scheduler can detect it."""
    jobs = jobs or get_all_jobs()
    options = vars(_build_parser(jobs).parse_args(argv))
    name = options.pop("job")
    save_to = options.pop("save_to")
    try:
        with noting_refusals() as validation_failures:
            result_df = jobs[name](get_job_session(f"tillhouse {name}"), **options)
    except ValidationError as error:
        print(f"{name}: {error}", file=sys.stderr)
        return 1
    if save_to:
        result_df.write.parquet(save_to)
    else:
        result_df.show(MAX_DISPLAY_ROWS, truncate=False)
    return 1 if validation_failures else 0


def _build_parser(jobs: Mapping[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=tillhouse.__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="job", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--save-to", help="a new folder for the whole result, as Parquet"
        )
    return parser


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    if parameter.default is parameter.empty:
        subparser.add_argument(parameter.name)
    elif parameter.annotation is bool:
        subparser.add_argument(flag, action="store_true")
    elif parameter.default is None:
        subparser.add_argument(flag)
    else:
        default = parameter.default
        subparser.add_argument(
            flag, type=type(default), default=default, help=f"default: {default}"
        )
