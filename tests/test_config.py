"""Tests for the load window and batch ID derived from the run time, and for Spark session configuration."""

from datetime import UTC, date, datetime

import pytest

from skyledger.config import LoadRun
from skyledger.session import build_session


def test_window_ends_one_week_before_run_time():
    run = LoadRun(datetime(2023, 12, 7, 4, 10, 12))
    assert (run.first_day, run.last_day) == (date(2018, 11, 30), date(2023, 11, 30))
    assert run.batch_id == "20231207_041012"


def test_leap_day_falls_back_to_feb_28_only_in_non_leap_years():
    assert LoadRun(datetime(2024, 3, 7)).first_day == date(2019, 2, 28)
    assert LoadRun(datetime(2024, 3, 7), horizon_years=4).first_day == date(2020, 2, 29)


def test_years_are_derived_from_window_not_run_time():
    assert list(LoadRun(datetime(2024, 1, 3), horizon_years=1).years) == [2022, 2023]


@pytest.mark.parametrize(
    "arguments",
    [
        (datetime(2024, 3, 7, tzinfo=UTC),),
        (datetime(2024, 3, 7), 0),
        (datetime(2024, 3, 7), 5, -1),
    ],
)
def test_load_run_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        LoadRun(*arguments)


def test_session_defaults_do_not_override_existing_config(spark):
    session = build_session()
    assert session.conf.get("spark.sql.session.timeZone") == "America/Los_Angeles"
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "32m"
