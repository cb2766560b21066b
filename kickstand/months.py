"""Calendar months, the granularity at which trip and weather data is published and loaded."""

import calendar
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

# Earliest year for which trip archives exist.
FIRST_YEAR = 2013


class Month(NamedTuple):
    """A year and month. Instances sort chronologically."""

    year: int
    month: int

    def __str__(self) -> str:
        return f"{self.year}-{self.month:02d}"

    @property
    def is_valid(self) -> bool:
        return self.year >= FIRST_YEAR and 1 <= self.month <= 12

    def check(self) -> None:
        """Raise ValueError if the month is out of range or the year is before `FIRST_YEAR`."""
        if not self.is_valid:
            raise ValueError(f"{self} is no month of the year {FIRST_YEAR} or later")

    def bounds(self) -> tuple[date, date]:
        """Return the first and last day of the month, as required by weather archive requests."""
        return date(*self, 1), date(*self, calendar.monthrange(*self)[1])

    def matches(self, year_col: str, month_col: str) -> Column:
        """Return a predicate that is true where the year and month columns equal this month."""
        return (col(year_col) == self.year) & (col(month_col) == self.month)


def collect_distinct_months(
    df: DataFrame, year_col: str, month_col: str
) -> list[Month]:
    """Collect the distinct months in the year and month columns, in ascending order."""
    return sorted(
        Month(*row) for row in df.select(year_col, month_col).distinct().collect()
    )
