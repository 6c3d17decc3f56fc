"""Calendar expressions."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Russian public holidays and observances of 2017.
HOLIDAYS = (
    "2017-01-01",
    "2017-01-02",
    "2017-01-03",
    "2017-01-04",
    "2017-01-05",
    "2017-01-06",
    "2017-01-07",
    "2017-02-23",
    "2017-02-24",
    "2017-03-08",
    "2017-05-01",
    "2017-05-08",
    "2017-05-09",
    "2017-06-12",
    "2017-11-04",
    "2017-11-06",
    "2017-11-26",
)

_EPOCH = datetime.date(1970, 1, 1)
_ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(text: Column) -> Column:
    """The real date that ``text`` spells exactly as yyyy-MM-dd, else null."""
    return F.when(text.rlike(_ISO_DATE), text.try_cast("date"))


def is_holiday(date: Column, holidays: Sequence[str] = HOLIDAYS) -> Column:
    """1 on one of ``holidays``, 0 on any other day and for a null date."""
    days = [(datetime.date.fromisoformat(day) - _EPOCH).days for day in holidays]
    return F.when(F.unix_date(date).isin(days), 1).otherwise(0)


def calendar_column_names(prefix: str) -> list[str]:
    """The names that :func:`calendar_columns` gives its results."""
    return [f"{prefix}_isholiday", f"{prefix}_wday", f"{prefix}_yday"]


def calendar_columns(
    date: Column, prefix: str, holidays: Sequence[str] = HOLIDAYS
) -> dict[str, Column]:
    """Holiday flag, weekday (Monday is 0) and day of the year (from 1), ready for ``withColumns``."""
    values = (is_holiday(date, holidays), F.weekday(date), F.dayofyear(date))
    return dict(zip(calendar_column_names(prefix), values, strict=True))


def interval_key(start: Column, end: Column) -> Column:
    """One long that sorts like ``(start, end)``, for intervals that do not end before they start.

    A minimum or maximum over it has fixed-width state, so the aggregation hashes instead of sorting its input.
    """
    return F.shiftleft(F.unix_date(start).cast("long"), 32) + F.datediff(end, start)


def interval_days(key: Column) -> Column:
    """The length in days of the interval behind an :func:`interval_key`."""
    return key.bitwiseAND(0xFFFFFFFF).cast("int")
