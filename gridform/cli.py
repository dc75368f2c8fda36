"""Command-line interface: ``python -m gridform JOB DATA_DIR [options]``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from gridform import jobs
from gridform.domain import SeasonRange
from gridform.session import build_session
from gridform.sources.csv_files import write_csv
from gridform.streaming.runner import StreamOptions


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, then either print its first rows or save the full result."""
    options = vars(_build_parser().parse_args(argv))
    job, num_rows, save_to, as_csv = (
        options.pop(name) for name in ("job", "show", "save_to", "csv")
    )
    if "seasons" in options:
        options["seasons"] = SeasonRange(*options["seasons"])
    stream_args = {
        name: options.pop(name)
        for name in ("files_per_batch", "interval")
        if name in options
    }
    if stream_args:
        options["pace"] = StreamOptions(**stream_args)

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("gridform").setLevel(logging.INFO)
    result = job(build_session(), **options)
    if save_to and as_csv:
        write_csv(result, save_to, mode="error")
    elif save_to:
        result.write.parquet(save_to)
    else:
        result.show(num_rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="gridform", description="Race analytics on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name in jobs.__all__:
        job = getattr(jobs, name)
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        _add_options(subparser, job)
    return parser


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    job_params = inspect.signature(job).parameters
    parser.set_defaults(job=job, show=20, save_to=None, csv=False)
    parser.add_argument("data_dir", help="the folder of the input tables")
    parser.add_argument(
        "--show", type=int, metavar="ROWS", help="how many result rows to print"
    )
    parser.add_argument(
        "--save-to", metavar="DIR", help="write the result to this new folder"
    )
    parser.add_argument(
        "--csv", action="store_true", help="save it as CSV, not as Parquet"
    )
    if "output_dir" in job_params:
        parser.add_argument(
            "--output-dir", metavar="DIR", help="the folder of the stored outputs"
        )
    if "model_dir" in job_params:
        parser.add_argument(
            "--model-dir", metavar="DIR", help="a podium_model saved by training"
        )
    if "race_id" in job_params:
        parser.add_argument(
            "--race-id", metavar="ID", help="serve only this race, like 2025_17"
        )
    if "seasons" in job_params:
        parser.add_argument("--seasons", nargs=2, type=int, metavar=("FIRST", "LAST"))
    if "pace" in job_params:
        parser.add_argument("--files-per-batch", type=int, metavar="FILES")
        parser.add_argument(
            "--interval", help="keep running with this trigger, like '30 seconds'"
        )
