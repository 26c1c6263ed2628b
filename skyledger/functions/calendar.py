"""Calendar attributes and date formatting that are independent of the locale and session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# English day, month and season names. Days start on Monday; seasons start in December and span three months each.
DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]
MONTH_NAMES = [
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
]
SEASONS = ["Winter", "Spring", "Summer", "Autumn"]

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO day of the week, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def is_weekend(day: Column | str) -> Column:
    return F.weekday(day) >= 5


def day_name(day: Column | str) -> Column:
    return F.get(F.lit(DAY_NAMES), F.weekday(day))


def week_start(day: Column | str) -> Column:
    """Return the Monday of the week containing `day`."""
    return F.date_sub(day, F.weekday(day))


def season(day: Column | str) -> Column:
    """Return the meteorological season for the northern temperate zone."""
    return F.get(F.lit(SEASONS), (F.month(day) % 12 / 3).cast("int"))


def month_name(month: Column) -> Column:
    """Map month numbers 1 to 12 to 'Jan' to 'Dec'."""
    return F.get(F.lit(MONTH_NAMES), month - 1)


def month_label(month: Column) -> Column:
    """Return a month label that sorts in calendar order, '01-Jan' to '12-Dec'."""
    return F.concat(F.lpad(month.cast("string"), 2, "0"), F.lit("-"), month_name(month))


def parse_day(text: Column) -> Column:
    """Parse a YYYY-MM-DD string, returning null for other formats and invalid dates."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def timestamp_text(timestamp: Column) -> Column:
    """Format a TIMESTAMP_NTZ as 'YYYY-MM-DD HH:MM:SS'. Avoids `date_format`, which shifts values in a DST gap."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def timestamp_literal(moment: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal. A plain `lit` would interpret the value in the local time zone."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def count_distinct_days_in_year(day: str) -> Column:
    """Count the distinct dates in a group. All dates must fall in the same year.

    Uses a bitmap of six longs to avoid the second shuffle that `count_distinct` requires.
    """
    bit_count_exprs = (
        f"bit_count(bit_or(IF(dayofyear({day}) div 64 = {word_index}, shiftleft(1L, dayofyear({day}) % 64), 0L)))"
        for word_index in range(6)
    )
    return F.expr(" + ".join(bit_count_exprs))
