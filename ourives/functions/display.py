"""Display formatting for the silver tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, date_format, floor, lit, substr

# Date and currency formats used in the silver layer.
DATE_PATTERN = "dd-MM-yyyy"
CURRENCY_PREFIX = "R$ "


def format_date(date_col: str) -> Column:
    """Format a date as a day-first string, such as `05-03-1990`."""
    return date_format(date_col, DATE_PATTERN)


def format_currency(amount_col: str) -> Column:
    """Format a decimal amount as a currency string, such as `R$ 1234.50`."""
    return concat(lit(CURRENCY_PREFIX), col(amount_col).cast("string"))


def parse_currency(formatted_col: str) -> Column:
    """Parse a `format_currency` string back into a decimal amount."""
    return substr(formatted_col, lit(len(CURRENCY_PREFIX) + 1)).cast("decimal(10,2)")


def whole_hours(minutes_col: str) -> Column:
    """Convert minutes to hours, rounding down: 135 gives 2 and -61 gives -2."""
    return floor(col(minutes_col) / 60)


def remainder_minutes(minutes_col: str) -> Column:
    """Return the signed remainder of minutes divided by 60: 135 gives 15 and -61 gives -1."""
    return col(minutes_col) % 60
