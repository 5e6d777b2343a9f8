"""The command line: list the queries and jobs, run one, or choose a saved model version."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Sequence

from wardlens.catalog import QUERIES
from wardlens.errors import WardlensError
from wardlens.models.registry import ModelRegistry
from wardlens.plans.rebuild import STAGES
from wardlens.session import build_session
from wardlens.sources import files
from wardlens.sources.workspace import Workspace
from wardlens.tasks import TASK_NAMES

# Options forwarded to jobs that accept a parameter of the same name.
_JOB_OPTIONS = {
    "output_dir": {
        "help": "the workspace that the job reads models from and writes to"
    },
    "delivery_dir": {"help": "a folder with the CSV files to merge"},
    "log_dir": {"help": "a folder with the prediction log as JSON Lines"},
    "strict": {"action": "store_true", "help": "load nothing if any row is refused"},
    "single_line": {"action": "store_true", "help": "no CSV cell holds a line break"},
    "names": {"nargs": "+", "metavar": "REPORT", "help": "the reports to export"},
    "stage": {"choices": STAGES, "help": "run only this stage of the rebuild"},
    "every": {"metavar": "INTERVAL", "help": "keep a stream running, as in '1 minute'"},
}


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except WardlensError as error:
        print(f"wardlens: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="name every query and job").set_defaults(
        command=_list_queries
    )

    run_parser = subparsers.add_parser("run", help="run a query or job")
    run_parser.set_defaults(command=_run_query)
    run_parser.add_argument("name")
    run_parser.add_argument("data_dir", help="the folder with the input tables")
    run_parser.add_argument(
        "--save", metavar="PATH", help="write the result to a new Parquet folder"
    )
    run_parser.add_argument(
        "--rows", type=int, default=100, help="how many rows to print otherwise"
    )
    for name, settings in _JOB_OPTIONS.items():
        run_parser.add_argument(_to_cli_flag(name), **settings)

    models_parser = subparsers.add_parser(
        "models", help="show a task's saved versions, or select one"
    )
    models_parser.set_defaults(command=_handle_models_command)
    models_parser.add_argument("task", choices=TASK_NAMES)
    models_parser.add_argument("output_dir", help="the workspace with the models")
    models_parser.add_argument(
        "--select", metavar="VERSION", help="use this version from now on"
    )
    return parser


def _to_cli_flag(parameter: str) -> str:
    return f"--{parameter.replace('_', '-')}"


def _list_queries(_: argparse.Namespace) -> None:
    width = max(map(len, QUERIES))
    for name, query in QUERIES.items():
        print(f"{name:{width}}  {inspect.getdoc(query).splitlines()[0]}")


def _run_query(options: argparse.Namespace) -> None:
    if options.name not in QUERIES:
        raise WardlensError(
            f"no query or job '{options.name}'; 'wardlens list' names them all"
        )
    query = QUERIES[options.name]
    job_kwargs = {
        name: value for name in _JOB_OPTIONS if (value := getattr(options, name))
    }
    if unsupported := [
        name for name in job_kwargs if name not in inspect.signature(query).parameters
    ]:
        raise WardlensError(
            f"{options.name} takes no {', '.join(map(_to_cli_flag, unsupported))}"
        )
    spark = build_session(f"wardlens {options.name}")
    if options.save and files.exists(spark, options.save):
        raise WardlensError(f"{options.save} exists already")
    result_df = query(spark, options.data_dir, **job_kwargs)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.rows, truncate=False)


def _handle_models_command(options: argparse.Namespace) -> None:
    registry = ModelRegistry(build_session(), Workspace(options.output_dir).models)
    if options.select:
        registry.select(options.task, options.select, "selected by hand")
    print(json.dumps(registry.entry(options.task), indent=2))
