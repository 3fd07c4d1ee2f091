"""Command-line interface: `python -m yearbook JOB DATA_DIR [options]`."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from datetime import UTC, datetime

from yearbook.errors import YearbookError
from yearbook.jobs import JOBS
from yearbook.session import build_session
from yearbook.sources.starter import write_starter_settings
from yearbook.storage import files
from yearbook.storage.formats import write_table

# Help text for optional job parameters.
_OPTION_HELP = {
    "column": "indicator to fit",
    "cutoff": "ISO instant, in UTC unless it says otherwise, from which data counts as new",
    "dataset": "catalog dataset to work on",
    "drop_folder": "take the responses from files in provider=/entity=/code= folders here",
    "entities": "run for these entities only",
    "entity": "the entity of sources that have no column for it",
    "features": "indicators whose earlier values are the model's input",
    "first_test_year": "first year that is held out of training",
    "fmt": "file format: parquet, csv, json or orc",
    "horizon": "number of years to forecast",
    "keywords": "words to look for in a link's target and text",
    "last_year": "last year to keep, or `current`",
    "n_buckets": "buckets per source; 0 for as many as there are shuffle partitions",
    "n_groups": "number of peer groups",
    "n_rows": "number of rows to take",
    "output_dir": "folder for what the job writes; without it, a new one inside spark.checkpoint.dir",
    "places": "decimal places of doubles, or `all`",
    "query": "SQL to run, in which IDENTIFIER(:table) stands for the stored panel",
    "resume": "skip the stages that are already done",
    "run_date": "ISO date of the run, or `now`",
    "side": "dataset of the side source",
    "since": "first year to keep",
    "stage": "run only this stage",
    "table": "name to store the panel under",
    "table_columns": "indicators per table of the SQL script, or `all`",
    "target": "indicator to predict",
    "timeout_seconds": "how long a response may take",
}
_NONE_ALIASES = {"last_year": "current", "places": "all", "table_columns": "all"}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job, then preview its result or save it in full. Return the exit code."""
    options = vars(_build_parser().parse_args(argv))
    command = options.pop("command")
    data_dir = options.pop("data_dir")
    save_to = options.pop("save_to", None)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("yearbook").setLevel(logging.INFO)
    spark = build_session(
        options.pop("master"),
        dict(setting.split("=", 1) for setting in options.pop("conf")),
    )
    try:
        if command == "init":
            print(
                "Wrote:",
                ", ".join(write_starter_settings(spark, data_dir)) or "nothing",
            )
        elif save_to:
            if files.exists(spark, save_to):
                raise YearbookError(f"{save_to} already exists.")
            write_table(JOBS[command](spark, data_dir, **options), save_to)
        else:
            JOBS[command](spark, data_dir, **options).show()
    except YearbookError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("data_dir", help="folder that holds the input tables")
    common.add_argument("--master", help="Spark master, if not the configured one")
    common.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )

    parser = argparse.ArgumentParser(
        prog="yearbook", description="Panels of yearly indicators on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="JOB")
    subparsers.add_parser(
        "init", parents=[common], help="Give a new data folder its settings tables."
    )
    for name, job in JOBS.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, parents=[common], help=docstring.splitlines()[0].replace("%", "%%")
        )
        subparser.description = docstring
        subparser.add_argument(
            "--save-to", help="new folder to store the result in, as Parquet"
        )
        for param in list(inspect.signature(job).parameters.values())[2:]:
            flag = "--" + param.name.replace("_", "-")
            default = param.default
            help_text = _OPTION_HELP[param.name] + (
                "" if default is None else " (default: %(default)s)"
            )
            subparser.add_argument(
                flag,
                default=default,
                help=help_text,
                **_infer_argument_kwargs(param.name, default),
            )
    return parser


def _infer_argument_kwargs(name: str, default: object) -> dict:
    """Infer the `add_argument` keyword arguments from a job parameter's name and default value."""
    if name in _NONE_ALIASES:
        return {"type": lambda text: None if text == _NONE_ALIASES[name] else int(text)}
    if isinstance(default, bool):
        return {"action": argparse.BooleanOptionalAction}
    if isinstance(default, tuple) or name == "entities":
        return {"nargs": "+"}
    if isinstance(default, datetime):
        return {"type": _parse_timestamp}
    return {"type": int if isinstance(default, int) else str}


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.now(UTC) if text == "now" else datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
