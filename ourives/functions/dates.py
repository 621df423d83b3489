"""Date and time expressions that are independent of the session time zone and locale."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import expr


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching how the tables store it."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a `timestamp_ntz` literal. A plain literal would be shifted by the local time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def calendar_attributes(date_col: str) -> list[str]:
    """Return SQL for the date dimension columns, with English names and Sunday as weekday 1."""
    return [
        f"year({date_col}) AS ano",
        f"month({date_col}) AS mes",
        f"quarter({date_col}) AS trimestre",
        f"date_format({date_col}, 'MMMM') AS nome_mes",
        f"dayofweek({date_col}) AS dia_semana",
        f"date_format({date_col}, 'EEEE') AS nome_dia_semana",
    ]


def month_number(date_col: str) -> Column:
    """Return a month index that is continuous across years, for computing month differences."""
    return expr(f"year({date_col}) * 12 + month({date_col}) - 1")


def age_on(date_col: str, birth_col: str) -> Column:
    """Return age in whole years on a date. In non-leap years, 29 February counts as 1 March."""
    before_birthday = f"month({date_col}) * 100 + day({date_col}) < month({birth_col}) * 100 + day({birth_col})"
    return expr(f"year({date_col}) - year({birth_col}) - int({before_birthday})")
