"""Run a job from the command line. Each parameter of the job is an option."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import get_args, get_type_hints

from rosterlink.catalog import get_all_jobs
from rosterlink.session import build_session

Jobs = Mapping[str, Callable]

_OPTION_HELP = {
    "output_dir": "the folder of the tables to write; default: a new one in spark.checkpoint.dir",
    "files_per_batch": "the most files that one batch reads; default: all that have arrived",
    "poll_every": "keep running, and look for new files this often, such as '5 minutes'",
}


def main(argv: Sequence[str] | None = None, jobs: Jobs | None = None) -> None:
    jobs = jobs or get_all_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, master, result_path, num_rows = (
        options.pop(key) for key in ("job", "master", "result", "show")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rosterlink").setLevel(logging.INFO)
    result_df = jobs[job_name](build_session(master), **options)
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(num_rows, truncate=40)


def build_parser(jobs: Jobs | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rosterlink", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job_func in (jobs or get_all_jobs()).items():
        description = inspect.getdoc(job_func)
        subparser = subparsers.add_parser(
            name, help=description.split("\n\n")[0], description=description
        )
        subparser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        _add_job_options(subparser, job_func)
        subparser.add_argument(
            "--result", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="rows to print without --result"
        )
        subparser.add_argument(
            "--master", help="the Spark master; leave out under spark-submit"
        )
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job_func: Callable) -> None:
    hints = get_type_hints(job_func)
    for name, parameter in list(inspect.signature(job_func).parameters.items())[2:]:
        option = "--" + name.replace("_", "-")
        param_type, *_ = get_args(hints[name]) or [hints[name]]
        if param_type is bool:
            subparser.add_argument(option, action="store_true")
        else:
            subparser.add_argument(
                option,
                type=date.fromisoformat if param_type is date else param_type,
                default=parameter.default,
                help=_OPTION_HELP.get(name, "default: %(default)s"),
            )
