"""Command-line interface: ``panelcast JOB DATA_DIR --output DIR``. Each job exposes only the options it supports."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date
from typing import Any

from pyspark.sql import DataFrame

from panelcast.functions.rolling import RollingFeatures
from panelcast.operators.periods import Period
from panelcast.plans import (
    audits,
    backtests,
    calibration,
    contracts,
    exploration,
    features,
    forecast,
    maintenance,
    models,
    preparation,
    quick,
    restatements,
    runs,
    splitting,
    streams,
)
from panelcast.session import build_session
from panelcast.settings import SERIES_ORDER, TIME_ORDER, ForecastSettings
from panelcast.sources.store import VersionedTable

Job = Callable[..., DataFrame]

_JOB_MODULES = (
    forecast,
    runs,
    contracts,
    features,
    exploration,
    splitting,
    preparation,
    models,
    backtests,
    audits,
    calibration,
    maintenance,
    restatements,
    streams,
)
_ROW_ORDERS = {"series": SERIES_ORDER, "time": TIME_ORDER}


def discover_jobs() -> dict[str, Job]:
    """Return all jobs by name: the public ``panelcast.plans`` functions that take ``spark, data_dir`` first."""
    return {
        name: member
        for module in _JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job, write its result to ``<output>/<job>`` if ``--output`` is set, and show the first rows."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("panelcast").setLevel(logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    job = discover_jobs()[args.job]
    result = job(spark, args.data_dir, **build_job_kwargs(job, args))
    if args.output:
        result = VersionedTable(spark, f"{args.output}/{args.job}").write(result)
    if args.show:
        result.show(args.show)


def build_parser() -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="panelcast", description="Forecast contract values and audit forecasts."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        doc = inspect.getdoc(job)
        defaults = _get_defaults(job)
        command = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        command.add_argument("data_dir", help="the folder of the input tables")
        command.add_argument(
            "--output",
            metavar="DIR",
            help="the folder for results, reports, models and progress",
        )
        command.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
        )
        command.add_argument(
            "--master", help="the Spark master, if spark-submit does not set it"
        )
        command.add_argument(
            "--conf", type=_setting, action="append", default=[], metavar="KEY=VALUE"
        )
        if "settings" in defaults:
            _add_forecast_options(
                command,
                defaults["settings"],
                "boosting" in defaults or "grid" in defaults,
            )
        if _is_boosted(defaults):
            command.add_argument(
                "--quick",
                action="store_true",
                help="a first look: ten trees, two candidates",
            )
            command.add_argument(
                "--trees", type=int, help="the number of trees of every model"
            )
        if "model_dir" in defaults:
            command.add_argument(
                "--model",
                metavar="DIR",
                help="score with this saved model instead of training one",
            )
        for parameter, default in _get_scalar_defaults(job).items():
            kwargs = (
                {"action": "store_true"}
                if default is False
                else {"type": type(default), "default": default}
            )
            command.add_argument(
                f"--{parameter.replace('_', '-')}",
                help=f"default: {default!r}",
                **kwargs,
            )
    return parser


def build_job_kwargs(job: Job, args: argparse.Namespace) -> dict[str, Any]:
    """Convert parsed command-line arguments to the job's keyword arguments."""
    defaults = _get_defaults(job)
    kwargs = {name: getattr(args, name) for name in _get_scalar_defaults(job)}
    if "output_dir" in defaults:
        kwargs["output_dir"] = args.output
    if "model_dir" in defaults:
        kwargs["model_dir"] = args.model
    if "settings" in defaults:
        kwargs["settings"] = replace(
            defaults["settings"],
            features=RollingFeatures(tuple(args.lags), tuple(args.windows)),
            excluded=Period(*args.exclude),
            out_of_time_offset=args.offset,
            holdout_share=args.holdout,
            row_order=_ROW_ORDERS[args.order],
            folds=args.folds,
            gap=args.gap,
            factor=args.factor,
        )
    if "target" in args:
        roles = defaults["settings"].roles
        roles = replace(roles, excluded=(*roles.excluded, *args.ignore))
        column_overrides = {
            "target": args.target,
            "series": tuple(args.series),
            "roles": roles,
        }
        kwargs["settings"] = replace(kwargs["settings"], **column_overrides)
    if _is_boosted(defaults):
        tree_override = {} if args.trees is None else {"trees": args.trees}
        if "boosting" in defaults:
            kwargs["boosting"] = replace(
                quick.BOOSTING if args.quick else defaults["boosting"], **tree_override
            )
        else:
            grid = quick.GRID if args.quick else defaults["grid"]
            candidates = (
                replace(config, regressor=replace(config.regressor, **tree_override))
                for config in grid
            )
            kwargs["grid"] = list(dict.fromkeys(candidates))
    return kwargs


def _add_forecast_options(
    command: argparse.ArgumentParser, defaults: ForecastSettings, trains_model: bool
) -> None:
    add = command.add_argument_group("forecast settings").add_argument
    excluded = defaults.excluded
    add(
        "--lags",
        type=int,
        nargs="+",
        default=defaults.features.shifts,
        help="months that features look back",
    )
    add(
        "--windows",
        type=int,
        nargs="*",
        default=defaults.features.widths,
        help="months per rolling window",
    )
    add(
        "--exclude",
        type=date.fromisoformat,
        nargs=2,
        default=(excluded.start, excluded.end),
        metavar=("FROM", "TO"),
        help="the period that is not modelled",
    )
    add(
        "--offset",
        type=int,
        default=defaults.out_of_time_offset,
        help="months set aside before the latest one",
    )
    add(
        "--holdout",
        type=float,
        default=defaults.holdout_share,
        help="the share of test rows",
    )
    default_order = next(
        name for name, columns in _ROW_ORDERS.items() if columns == defaults.row_order
    )
    add(
        "--order",
        choices=_ROW_ORDERS,
        default=default_order,
        help="the row order of the holdout and the folds",
    )
    add(
        "--folds",
        type=int,
        default=defaults.folds,
        help="the number of expanding folds",
    )
    add(
        "--gap",
        type=int,
        default=defaults.gap,
        help="rows left out before each validation block",
    )
    add("--factor", type=float, default=defaults.factor, help="the calibration factor")
    if trains_model:
        add(
            "--target",
            default=defaults.target,
            metavar="COLUMN",
            help="the column to predict",
        )
        add(
            "--series",
            nargs="+",
            default=defaults.series,
            metavar="COLUMN",
            help="the keys that have a history",
        )
        add(
            "--ignore",
            nargs="+",
            default=(),
            metavar="COLUMN",
            help="further columns that are no model inputs",
        )


def _get_defaults(job: Job) -> dict[str, Any]:
    return {
        name: parameter.default
        for name, parameter in inspect.signature(job).parameters.items()
    }


def _get_scalar_defaults(job: Job) -> dict[str, Any]:
    """Return the job's boolean, numeric and string defaults. Each becomes a CLI option of the same name."""
    return {
        name: default
        for name, default in _get_defaults(job).items()
        if isinstance(default, (int, float, str))
    }


def _is_boosted(defaults: dict[str, Any]) -> bool:
    return "boosting" in defaults or defaults.get("grid") is forecast.FULL_GRID


def _setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value
