"""Command-line interface for running the replication service or a built-in job."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from wakeline.catalog import TABLES_BY_NAME
from wakeline.deployment import ConfigError, Deployment
from wakeline.plans.registry import jobs
from wakeline.session import create_session
from wakeline.spec import TableSpec


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wakeline").setLevel(options.pop("log_level"))
    spark = create_session(conf=dict(options.pop("conf")))
    try:
        options.pop("command")(spark, **options)
    except ConfigError as error:
        parser.error(str(error))


def _run_deployment(spark: SparkSession, config: str) -> None:
    Deployment.load(config).run(spark)


def _run(
    spark: SparkSession,
    job: Callable[..., DataFrame],
    save: str | None,
    **parameters: Any,
) -> None:
    result_df = job(spark, **parameters)
    if save:
        result_df.write.parquet(save)
    else:
        result_df.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wakeline", description=__doc__)
    parser.add_argument(
        "--log-level", default="INFO", choices=("DEBUG", "INFO", "WARNING")
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_key_value,
        metavar="KEY=VALUE",
        help="a Spark setting, such as spark.checkpoint.dir",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    replicate_parser = subparsers.add_parser(
        "replicate", help="keep replicas current from change streams"
    )
    replicate_parser.add_argument(
        "config", help="a TOML file that names sources, targets and checkpoints"
    )
    replicate_parser.set_defaults(command=_run_deployment)

    run_parser = subparsers.add_parser(
        "run", help="run a ready-made job on a data folder"
    )
    job_subparsers = run_parser.add_subparsers(required=True, metavar="JOB")
    for name, job in sorted(jobs().items()):
        description = inspect.getdoc(job)
        _add_job_arguments(
            job_subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def _add_job_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    """Add a job's CLI arguments, including each optional parameter with a supported type."""
    parser.set_defaults(command=_run, job=job)
    parser.add_argument("data_dir", help="the folder with the logs and tables")
    parser.add_argument(
        "--save", help="write the result to this new folder instead of showing it"
    )
    for name, parameter in inspect.signature(job, eval_str=True).parameters.items():
        if (
            parameter.default is not parameter.empty
            and parameter.annotation in _OPTION_TYPES
        ):
            option_kwargs = _OPTION_TYPES[parameter.annotation]
            parser.add_argument(
                f"--{name.replace('_', '-')}",
                default=argparse.SUPPRESS,
                **option_kwargs,
            )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)


def _table(name: str) -> TableSpec:
    if name not in TABLES_BY_NAME:
        raise argparse.ArgumentTypeError(f"choose from {', '.join(TABLES_BY_NAME)}")
    return TABLES_BY_NAME[name]


_OPTION_TYPES = {
    str: {},
    str | None: {},
    int: {"type": int},
    float: {"type": float},
    date: {"type": date.fromisoformat, "metavar": "DATE"},
    datetime: {"type": _parse_timestamp, "metavar": "INSTANT"},
    Sequence[datetime]: {"type": _parse_timestamp, "metavar": "INSTANT", "nargs": "+"},
    TableSpec: {"type": _table, "metavar": "TABLE"},
}
