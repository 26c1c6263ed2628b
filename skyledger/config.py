"""Load run parameters and default values for the predefined queries."""

from calendar import monthrange
from dataclasses import dataclass
from datetime import date, datetime, timedelta


@dataclass(frozen=True)
class LoadRun:
    """A single load run. `run_time` (a naive UTC datetime) determines the batch id and the rolling window.

    The weather feed takes a few days to finalise its data, so the window ends `feed_lag_days` before the run.
    """

    run_time: datetime
    horizon_years: int = 5
    feed_lag_days: int = 7

    def __post_init__(self) -> None:
        if self.run_time.tzinfo is not None:
            raise ValueError("run_time must be given in UTC, without a time zone")
        if self.horizon_years < 1 or self.feed_lag_days < 0:
            raise ValueError(
                "horizon_years must be at least 1 and feed_lag_days at least 0"
            )

    @property
    def batch_id(self) -> str:
        return self.run_time.strftime("%Y%m%d_%H%M%S")

    @property
    def run_date(self) -> date:
        return self.run_time.date()

    @property
    def last_day(self) -> date:
        return self.run_date - timedelta(days=self.feed_lag_days)

    @property
    def first_day(self) -> date:
        """The date `horizon_years` before `last_day`; 29 February falls back to the 28th in non-leap years."""
        year = self.last_day.year - self.horizon_years
        month = self.last_day.month
        return date(year, month, min(self.last_day.day, monthrange(year, month)[1]))

    @property
    def years(self) -> range:
        """The calendar years that overlap the window."""
        return range(self.first_day.year, self.last_day.year + 1)


# Defaults for the load run, the city to report on, the two cities to compare and the first year that is not archived.
DEFAULT_RUN = LoadRun(datetime(2024, 3, 7, 4, 0, 0))
DEFAULT_CITY = "Kel'Ossua"
DEFAULT_CITY_PAIR = ("Brindlemouth", "Kel'Ossua")
DEFAULT_ARCHIVE_CUTOFF = 2021
