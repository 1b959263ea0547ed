"""CLI with one subcommand per entry point, plus ``sql`` and ``status`` to inspect a warehouse."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from epimart.jobs.outcome import JobFailed, get_last_runs
from epimart.jobs.run_log import RunActive
from epimart.operators.gates import Thresholds
from epimart.plans import audits, history, ingest, modelling, refresh, reports, streams
from epimart.runtime import build_session
from epimart.storage.warehouse import Warehouse


def get_entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions of :mod:`epimart.plans`, keyed by name."""
    return {
        name: function
        for module in (refresh, ingest, audits, reports, history, streams, modelling)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and show or write its result. Return exit code 1 if a job failed."""
    options = vars(_build_parser().parse_args(argv))
    command, master, n_rows, output = map(
        options.pop, ("command", "master", "show", "output")
    )
    conf = dict(setting.split("=", 1) for setting in options.pop("conf") or [])
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("epimart").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(master, conf)

    exit_code = 0
    try:
        result_df = command(spark, **options)
    except JobFailed as error:
        result_df, exit_code = error.result.rows, 1
    except RunActive as error:
        logging.error("%s", error)
        return 1
    if output:
        result_df.write.parquet(output)
    else:
        result_df.show(n_rows, truncate=False)
    return exit_code


def _sql(spark: SparkSession, warehouse_dir: str, query: str) -> DataFrame:
    Warehouse(spark, warehouse_dir).register_views()
    return spark.sql(query)


def _status(spark: SparkSession, warehouse_dir: str) -> DataFrame:
    return get_last_runs(Warehouse(spark, warehouse_dir))


def _thresholds(text: str) -> Thresholds:
    """Parse thresholds such as ``cases_rows=100,districts_rows=16``; omitted ones use defaults."""
    overrides = dict(item.split("=") for item in text.split(","))
    return Thresholds(**{name: int(value) for name, value in overrides.items()})


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--master", help="Spark master, unless spark-submit sets it")
    common.add_argument(
        "--conf", action="append", metavar="KEY=VALUE", help="a Spark setting"
    )
    common.add_argument(
        "--show", type=int, default=20, help="rows to print (default: 20)"
    )
    common.add_argument(
        "--output", help="write all rows to this new Parquet folder instead"
    )
    parser = argparse.ArgumentParser(prog="epimart")
    commands = parser.add_subparsers(required=True, metavar="command")

    for name, function in get_entry_points().items():
        docstring = inspect.getdoc(function)
        summary = docstring.splitlines()[0].replace("%", "%%")
        command = commands.add_parser(
            name, parents=[common], help=summary, description=docstring
        )
        command.set_defaults(command=function)
        command.add_argument("data_dir", help="folder of the input tables")
        for parameter in inspect.signature(function).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(command, parameter)

    sql = commands.add_parser(
        "sql", parents=[common], help="Query a warehouse's tables by name."
    )
    sql.set_defaults(command=_sql)
    sql.add_argument("warehouse_dir")
    sql.add_argument("query")

    status = commands.add_parser(
        "status", parents=[common], help="Show how each job last ended."
    )
    status.set_defaults(command=_status)
    status.add_argument("warehouse_dir")
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add a CLI option for a keyword parameter. Dates are required and ``strict`` is always on."""
    flag = "--" + parameter.name.replace("_", "-")
    if parameter.name == "strict":
        parser.set_defaults(strict=True)
    elif parameter.annotation is bool:
        parser.add_argument(flag, action="store_true")
    elif parameter.annotation is dt.date:
        parser.add_argument(
            flag, type=dt.date.fromisoformat, required=True, help="YYYY-MM-DD"
        )
    else:
        converters = {Thresholds: _thresholds, int: int, float: float}
        converter = converters.get(parameter.annotation, str)
        default = parameter.default
        parser.add_argument(
            flag, type=converter, default=default, help="default: %(default)s"
        )
