"""End-to-end CLI tests, from the initial refresh through incremental loads and maintenance."""

import pytest

from skyledger.cli import main

RUN_TIME_ARGS = ("--run-time", "2024-03-07T04:00:00")


@pytest.fixture(scope="module")
def options(spark, odd_data, tmp_path_factory):
    """Refresh a new warehouse once and return the CLI options that select it."""
    warehouse_args = [
        "--warehouse",
        str(tmp_path_factory.mktemp("warehouse")),
        "--prefix",
        "cli_",
    ]
    assert main([*warehouse_args, "refresh", odd_data, *RUN_TIME_ARGS]) == 0
    return warehouse_args


@pytest.fixture
def printed(options, capsys):
    def run_cli(*args) -> str:
        capsys.readouterr()
        assert main([*options, *map(str, args)]) == 0
        return capsys.readouterr().out

    return run_cli


def test_failed_quality_checks_return_nonzero_exit_code(options, capsys):
    assert main([*options, "test"]) == 1
    assert "stg_holidays" in capsys.readouterr().out


def test_repeated_load_leaves_models_current(printed, odd_data):
    assert "bronze.weather" in printed("load", odd_data, *RUN_TIME_ARGS)
    assert "dim_date: current" in printed("build")
    assert "dim_date: built" in printed("build", "dim_date", "--force")


def test_sql_binds_parameters_from_arguments(printed):
    assert "|Kel'Ossua|" in printed(
        "sql", "SELECT DISTINCT city FROM summary WHERE city = ?", "Kel'Ossua"
    )


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        (["inventory"], "fact_daily_weather"),
        (["publish"], "wettest_holidays"),
        (["quarantine"], "no_time"),
        (["report", "Kel'Ossua"], "vs regular"),
        (["overview", "Brindlemouth", "Oddment"], "Oddment: Total Rain (mm)"),
    ],
)
def test_commands_print_expected_output(printed, command, expected):
    assert expected in printed(*command)


def test_dashboard_is_displayed_after_refresh(printed):
    assert "Oddment" in printed("refresh-dashboards")
    assert "New Year" in printed("dashboard", "Kel'Ossua")


def test_all_saved_panels_run(printed, odd_data):
    assert "WARN" in printed("check-panels", odd_data)


def test_adopted_warehouse_serves_endpoints(spark, odd_data, tmp_path, capsys):
    warehouse_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--prefix",
        "adopted_",
    ]
    assert (
        main([*warehouse_args, "adopt", odd_data])
        == main([*warehouse_args, "endpoints", str(tmp_path / "json"), "yearly"])
        == 0
    )
    assert "|yearly " in capsys.readouterr().out


def test_saved_questions_run_against_export(printed, tmp_path):
    assert "yearly_trend" in printed("export", tmp_path)
    assert "The ten wettest holidays" in printed("questions", tmp_path)


def test_incremental_and_maintenance_commands(printed, odd_data, tmp_path):
    assert "Newhaven" in printed("merge-locations", odd_data)
    assert "days_recorded" in printed("merge", odd_data)
    assert "Newhaven" in printed("weekly", odd_data)
    printed("fold")
    assert "20240229_000000" in printed("append", odd_data)
    assert "first_missing" in printed("backfill", odd_data, *RUN_TIME_ARGS)
    assert "change_type" in printed("restate", odd_data, *RUN_TIME_ARGS)
    printed("stream", "holiday_rain_alerts", odd_data)
    assert "|1969|" in printed("archive", tmp_path, "--cutoff-year", 2020)
    assert "purged" in printed("rollover", *RUN_TIME_ARGS)
    assert "/bronze/weather/data-" in printed("obsolete")


def test_predefined_query_does_not_require_warehouse(spark, odd_data, tmp_path):
    assert (
        main(["query", "insight_rain", odd_data, "--output", str(tmp_path / "result")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 2


def test_inventory_requires_warehouse_option(capsys):
    with pytest.raises(SystemExit):
        main(["inventory"])
    assert "needs --warehouse" in capsys.readouterr().err
