"""Command-line interface for running jobs."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import Any

from pyspark.sql import SparkSession

from wellstrata.jobs import JOBS, JOB_MODULES
from wellstrata.plans.portal.maintenance import (
    ACTIONS,
    COLUMN_DEFAULTS,
    PortalTable,
    apply_change_list,
)
from wellstrata.session import build_session
from wellstrata.sources.schemas import InputError
from wellstrata.sources.scratch import remove_intermediates


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.command == "list":
        print(_format_job_list())
        return 0
    try:
        command = (
            _change
            if arguments.command == "change"
            else partial(_run_job, options=_get_job_options(arguments))
        )
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wellstrata").setLevel(logging.INFO)
    spark = build_session(
        f"wellstrata {arguments.name}", arguments.master, dict(arguments.conf)
    )
    try:
        command(spark, arguments)
    except InputError as error:
        print(f"wellstrata: {error}", file=sys.stderr)
        return 1
    finally:
        remove_intermediates(spark)
    return 0


def _run_job(
    spark: SparkSession, arguments: argparse.Namespace, options: dict[str, Any]
) -> None:
    result_df = JOBS[arguments.name](spark, arguments.input, **options)
    if arguments.save:
        result_df.write.parquet(arguments.save)
        result_df = spark.read.parquet(arguments.save)
    if arguments.show:
        result_df.show(arguments.show, truncate=40)


def _change(spark: SparkSession, arguments: argparse.Namespace) -> None:
    table = PortalTable(
        spark, arguments.name, arguments.input, arguments.output, arguments.run_date
    )
    print(
        json.dumps(
            apply_change_list(
                table,
                arguments.action,
                arguments.list,
                arguments.key,
                arguments.protect,
            )
        )
    )


def _build_parser() -> argparse.ArgumentParser:
    key_value_kwargs = {
        "type": _parse_key_value,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--input", required=True, metavar="DIR", help="the folder with the input tables"
    )
    common_parser.add_argument(
        "--run-date",
        type=date.fromisoformat,
        default=date.today(),
        help="default: today",
    )
    common_parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    common_parser.add_argument("--conf", help="a Spark setting", **key_value_kwargs)

    parser = argparse.ArgumentParser(
        prog="wellstrata", description="A layered public-health warehouse on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one job"
    )
    run_parser.add_argument("name", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "--output", metavar="DIR", help="where a job that publishes files writes them"
    )
    run_parser.add_argument(
        "--save", metavar="DIR", help="write the result as Parquet to this new folder"
    )
    run_parser.add_argument(
        "--show",
        type=int,
        default=10,
        metavar="ROWS",
        help="preview this many rows (default: 10)",
    )
    run_parser.add_argument(
        "--set",
        help="a further argument of the job, as JSON or plain text",
        **key_value_kwargs,
    )

    change_parser = subparsers.add_parser(
        "change",
        parents=[common_parser],
        help="apply a CSV list to one of the portal's tables",
    )
    change_parser.add_argument("name", choices=COLUMN_DEFAULTS)
    change_parser.add_argument("action", choices=ACTIONS)
    change_parser.add_argument(
        "list", metavar="CSV", help="a list whose header names columns of the table"
    )
    change_parser.add_argument(
        "--output", required=True, metavar="DIR", help="where the changed table is kept"
    )
    append_kwargs = {"action": "append", "default": []}
    change_parser.add_argument(
        "--key",
        metavar="COLUMN",
        help="what updates match on (default: the id)",
        **append_kwargs,
    )
    change_parser.add_argument(
        "--protect",
        type=int,
        metavar="ID",
        help="an id that is never deleted",
        **append_kwargs,
    )
    return parser


def _format_job_list() -> str:
    lines = []
    for module in JOB_MODULES:
        lines += [
            "",
            _get_doc_summary(module),
            *(f"  {name:<35}{_get_doc_summary(JOBS[name])}" for name in module.__all__),
        ]
    return "\n".join(lines[1:])


def _get_job_options(arguments: argparse.Namespace) -> dict[str, Any]:
    job_name = arguments.name
    job_params = list(inspect.signature(JOBS[job_name]).parameters)[2:]
    options = {name: _parse_json_or_text(value) for name, value in arguments.set}
    if unknown := [name for name in options if name not in job_params]:
        raise ValueError(
            f"{job_name} takes no {', '.join(unknown)}; it takes: {', '.join(job_params) or 'nothing'}"
        )
    if "output_dir" in job_params:
        if not arguments.output:
            raise ValueError(f"{job_name} publishes files and needs --output")
        options["output_dir"] = arguments.output
    elif arguments.output:
        raise ValueError(
            f"{job_name} publishes no files; use --save to keep its result"
        )
    if "run_date" in job_params:
        options["run_date"] = arguments.run_date
    return options


def _get_doc_summary(obj: object) -> str:
    return inspect.getdoc(obj).splitlines()[0]


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_json_or_text(value: str) -> Any:
    try:
        return json.loads(value)
    except ValueError:
        return value
