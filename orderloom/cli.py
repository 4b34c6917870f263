"""Command-line interface: `python -m orderloom <plan> <input_dir> [<output_dir>] [options]`.

Each public function in the plan modules is exposed as a subcommand, with its parameters as arguments.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from orderloom.defaults import utc_today
from orderloom.errors import PipelineError
from orderloom.plans import (
    cleaning,
    conversion,
    estimates,
    feed,
    ingest,
    operations,
    profiling,
    rates,
    refresh,
    repairs,
    revenue,
    streams,
    totals,
)
from orderloom.session import build_session
from orderloom.sources.warehouse import Warehouse

logger = logging.getLogger("orderloom")

_PLAN_MODULES = (
    ingest,
    profiling,
    cleaning,
    rates,
    conversion,
    totals,
    refresh,
    feed,
    repairs,
    revenue,
    streams,
    estimates,
    operations,
)

PLANS: dict[str, Callable] = {
    name: plan
    for module in _PLAN_MODULES
    for name, plan in vars(module).items()
    if inspect.isfunction(plan)
    and plan.__module__ == module.__name__
    and not name.startswith("_")
}

_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    Decimal: {"type": Decimal},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    date | None: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    Sequence[str]: {"nargs": "+"},
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one plan. Return exit code 1 on a `PipelineError` so that a scheduler can detect the failure."""
    arguments = vars(_build_parser().parse_args(argv))
    name = arguments.pop("plan")
    publish_to = arguments.pop("publish_to", None)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(f"orderloom {name}")
    try:
        result = PLANS[name](spark, **arguments)
        if publish_to:
            with Warehouse(spark, publish_to).release() as release:
                result = release.replace(name, result)
    except PipelineError as error:
        logger.error("%s: %s", type(error).__name__, error)
        return 1
    if isinstance(result, DataFrame):
        (
            result.orderBy("position") if result.columns[0] == "position" else result
        ).show(truncate=40)
    elif result is not None:
        print(result)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="orderloom",
        description="Order cleaning and EUR revenue reporting on Spark.",
    )
    subparsers = parser.add_subparsers(dest="plan", required=True, metavar="plan")
    # Scheduled runs need the current date and a non-zero exit code on failure.
    default_overrides = {"today": utc_today(), "must_succeed": True}
    for name, plan in PLANS.items():
        description = inspect.getdoc(plan)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        _, *parameters = inspect.signature(plan).parameters.values()
        for parameter in parameters:
            if parameter.kind is parameter.KEYWORD_ONLY:
                argparse_kwargs = _ARGPARSE_KWARGS_BY_TYPE.get(parameter.annotation, {})
                option = f"--{parameter.name.replace('_', '-')}"
                default = default_overrides.get(parameter.name, parameter.default)
                subparser.add_argument(
                    option,
                    default=default,
                    help="default: %(default)s",
                    **argparse_kwargs,
                )
            else:
                subparser.add_argument(
                    parameter.name,
                    nargs=None if parameter.default is parameter.empty else "?",
                )
        positional_names = [
            parameter.name
            for parameter in parameters
            if parameter.kind is not parameter.KEYWORD_ONLY
        ]
        if positional_names == ["input_dir"]:
            subparser.add_argument(
                "publish_to",
                nargs="?",
                metavar="output_dir",
                help=f"publish the result as {name}",
            )
    return parser
