"""Run a job with `python -m doorstep JOB --data-dir ...` or through spark-submit.

A job's options are the parameters of its function. Use `JOB --help` for a description.
"""

import argparse
import inspect
import json
from collections.abc import Mapping, Sequence
from datetime import date
from types import NoneType, UnionType
from typing import get_args, get_origin

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

from doorstep.plans import (
    alternative_matching,
    assignment,
    directory,
    entities,
    estimates,
    evaluation,
    follow_up,
    learning,
    links,
    matching,
    offices,
    repair,
    report,
    sites,
    worklist,
)
from doorstep.rules import Rules
from doorstep.sources import database, snapshots, workbooks
from doorstep.sources.schemas import MissingInput
from doorstep.streaming import feeds
from doorstep.streaming import matching as streaming_matching

JOB_MODULES = (
    report,
    follow_up,
    worklist,
    directory,
    offices,
    sites,
    matching,
    alternative_matching,
    links,
    entities,
    assignment,
    evaluation,
    estimates,
    learning,
    repair,
    workbooks,
    snapshots,
    database,
    feeds,
    streaming_matching,
)

# Settings that the jobs are tuned for. Anything passed to spark-submit takes precedence.
SESSION_DEFAULTS = {
    # Optimise skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Streaming state has no TTL, so store it on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Parsers for types that can't be constructed from a string. DataFrames are passed as Parquet paths.
ARGUMENT_PARSERS = {date: date.fromisoformat, Mapping: json.loads, DataFrame: str}


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a CLI option for a job parameter, required if the parameter has no default."""
    flag = f"--{parameter.name.replace('_', '-')}"
    param_type = parameter.annotation
    if isinstance(param_type, UnionType):
        (param_type,) = set(get_args(param_type)) - {NoneType}
    if param_type is Rules:
        subparser.add_argument(
            "--run-date",
            type=date.fromisoformat,
            help="default: that of --rules, else today",
        )
        subparser.add_argument(
            "--cutoffs", type=int, nargs="+", help="default: 95 90 85"
        )
        subparser.add_argument(
            "--rules", metavar="FILE", help="JSON with other fields of Rules"
        )
    elif param_type is bool:
        subparser.add_argument(flag, action="store_true")
    else:
        converter = ARGUMENT_PARSERS.get(
            get_origin(param_type) or param_type, param_type
        )
        required = parameter.default is parameter.empty
        subparser.add_argument(
            flag, type=converter, required=required, default=parameter.default
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser with a subcommand for every job in each module's `JOBS`."""
    parser = argparse.ArgumentParser(prog="doorstep", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in [job for module in JOB_MODULES for job in module.JOBS]:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.add_argument(
            "--result", metavar="NEW_DIR", help="save the result as Parquet"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    result_dir = options.pop("result")

    if "rules" in options:
        settings = {}
        try:
            if options["rules"]:
                with open(options["rules"], encoding="utf-8-sig") as file:
                    settings = json.load(file)
            default_date = date.fromisoformat(
                settings.get("run_date", date.today().isoformat())
            )
            settings["run_date"] = options.pop("run_date") or default_date
            if cutoffs := options.pop("cutoffs"):
                settings["cutoffs"] = cutoffs
            options["rules"] = Rules(**settings)
        except (OSError, TypeError, ValueError) as error:
            parser.error(f"bad rules: {error}")

    spark = SparkSession.builder.appName(f"doorstep {job.__name__}").getOrCreate()
    for name, value in SESSION_DEFAULTS.items():
        spark.conf.set(name, SparkConf().get(name, value))
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.annotation is DataFrame:
            options[name] = spark.read.parquet(options[name])
    try:
        result = job(spark, **options)
    except MissingInput as error:
        parser.exit(1, f"missing input {error}\n")
    if result_dir:
        result.write.parquet(result_dir)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
