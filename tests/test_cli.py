"""Tests for the command-line interface."""

from datetime import date

import pytest

from panelcast.cli import build_parser, build_job_kwargs, discover_jobs, main
from panelcast.settings import TIME_ORDER, DEFAULT_SETTINGS
from panelcast.sources.store import VersionedTable


def parse_job_arguments(command):
    args = build_parser().parse_args(command.split())
    return build_job_kwargs(discover_jobs()[args.job], args)


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in discover_jobs())


def test_job_uses_defaults_without_options():
    assert parse_job_arguments("build_model_table data") == {
        "settings": DEFAULT_SETTINGS,
        "output_dir": None,
    }
    assert parse_job_arguments("row_errors data") == {}


def test_options_map_to_forecast_settings():
    options = "--lags 1 3 --windows 2 --exclude 2019-01-01 2019-06-30 --offset 1 --order time --factor 0.5"
    settings = parse_job_arguments(f"contract_value_forecast data {options}")[
        "settings"
    ]
    assert (settings.features.shifts, settings.features.widths, settings.row_order) == (
        (1, 3),
        (2,),
        TIME_ORDER,
    )
    assert (settings.excluded.end, settings.out_of_time_offset, settings.factor) == (
        date(2019, 6, 30),
        1,
        0.5,
    )


def test_scalar_job_parameters_are_exposed_as_options():
    assert parse_job_arguments("threshold_split data --threshold 2500.5") == {
        "threshold": 2500.5
    }
    assert parse_job_arguments("duplicate_key_report data --strict whole_row") == {
        "strict": "whole_row"
    }
    assert parse_job_arguments("exclude_period data --strict")["strict"] is True


def test_models_default_to_full_size_unless_overridden():
    assert parse_job_arguments("tweedie_boosting data")["boosting"].trees == 1500
    assert len(parse_job_arguments("train_forecast_model data")["grid"]) == 48
    reduced_grid = parse_job_arguments("train_forecast_model data --trees 50")["grid"]
    assert [candidate.regressor.trees for candidate in reduced_grid] == [50] * 24
    assert parse_job_arguments("tweedie_boosting data --quick")["boosting"].trees == 10
    assert len(parse_job_arguments("train_forecast_model data --quick")["grid"]) == 2


def test_rejects_option_unsupported_by_job():
    with pytest.raises(SystemExit):
        parse_job_arguments("row_errors data --trees 5")


def test_main_writes_and_prints_result(spark, odd_dir, tmp_path, capsys):
    main(
        [
            "calibrate_predictions",
            odd_dir,
            "--output",
            str(tmp_path),
            "--factor",
            "2",
            "--show",
            "1",
        ]
    )
    result_df = VersionedTable(spark, f"{tmp_path}/calibrate_predictions").latest()
    assert (
        result_df.count()
        == result_df.filter("calibrated <=> 2 * prediction").count()
        == 1200
    )
    assert "calibrated" in capsys.readouterr().out
