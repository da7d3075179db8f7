"""Command-line interface for listing jobs and running them on a directory of tables."""

import argparse
import inspect
import logging
from collections.abc import Mapping, Sequence

from statloom.plans.registry import Job, all_jobs
from statloom.session import build_session


def main(
    argv: Sequence[str] | None = None, jobs: Mapping[str, Job] | None = None
) -> None:
    """Run the command in ``argv``, which defaults to the process's command-line arguments.

    ``jobs`` defaults to the jobs registered in ``statloom.plans``.
    """
    jobs = jobs or all_jobs()
    parser = _build_parser(list(jobs))
    args = parser.parse_args(argv)
    if args.command == "list":
        lines = [
            f"{name}: {inspect.getdoc(job).splitlines()[0]}\n"
            for name, job in jobs.items()
        ]
        print("".join(lines), end="")
        return

    job = jobs[args.job]
    try:
        parameters = _parse_job_parameters(job, dict(args.set))
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("statloom").setLevel(logging.INFO)
    result_df = job(
        build_session(args.master, dict(args.conf)), args.data_dir, **parameters
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)


def _build_parser(job_names: Sequence[str]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="statloom", description="Statistics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run_parser = subparsers.add_parser("run", help="run a job")
    run_parser.add_argument(
        "job", choices=job_names, metavar="job", help="a name from the list"
    )
    run_parser.add_argument("data_dir", help="the folder that holds the input tables")
    run_parser.add_argument(
        "--output", help="write the result as Parquet to this new folder"
    )
    run_parser.add_argument(
        "--rows", type=int, default=20, help="rows to show if there is no output"
    )
    run_parser.add_argument(
        "--master", help="the Spark master, if not given to spark-submit"
    )
    key_value_kwargs = {
        "type": _name_and_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    run_parser.add_argument("--conf", help="a Spark setting", **key_value_kwargs)
    run_parser.add_argument(
        "--set", help="a parameter of the job, such as seed=7", **key_value_kwargs
    )
    return parser


def _name_and_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parse_job_parameters(job: Job, raw_values: dict[str, str]) -> dict[str, object]:
    """Convert string values to the annotated types of the job's optional parameters."""
    type_converters = {int: int, float: float, str | None: str}
    param_converters = {
        name: type_converters[parameter.annotation]
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.default is not parameter.empty
        and parameter.annotation in type_converters
    }
    if unknown := sorted(raw_values.keys() - param_converters.keys()):
        known = ", ".join(param_converters) or "no parameters"
        raise ValueError(
            f"{job.__name__} takes {known}, so {', '.join(unknown)} cannot be set"
        )
    return {name: param_converters[name](value) for name, value in raw_values.items()}
