"""Date and timestamp expressions, all independent of the session time zone."""

from __future__ import annotations

import math
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.functions.sql import as_column, double_array

SEASON_FEATURES = ("periodo_sin", "periodo_cos")
DATE_PARTS = ("mes", "ano")

# yyyy-MM-dd, optionally followed by a space or T and HH:mm:ss.
_PERIOD_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?\z"


def parse_period(text: Column | str, strict: bool = False) -> Column:
    """Parse a string column as ``timestamp_ntz``, ignoring leading and trailing spaces.

    Values that are not a valid ISO date with an optional time become null, or fail the job if ``strict``.
    """
    trimmed = F.trim(text)
    parsed = F.when(trimmed.rlike(_PERIOD_PATTERN), trimmed.try_cast("timestamp_ntz"))
    if not strict:
        return parsed
    parse_error = F.raise_error(F.format_string("Unparsable period: '%s'", text))
    return F.when(trimmed.isNotNull(), F.coalesce(parsed, parse_error))


def from_nanoseconds(count: Column | str) -> Column:
    """Convert nanoseconds since the Unix epoch to ``timestamp_ntz``, rounding down to microseconds."""
    microseconds = F.call_function(
        "div", as_column(count) - F.pmod(count, F.lit(1000)), F.lit(1000)
    )
    return F.timestamp_add(
        "MICROSECOND", microseconds, timestamp_ntz_literal(date(1970, 1, 1))
    )


def timestamp_ntz_literal(value: date | datetime | None) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.expr(
        f"TIMESTAMP_NTZ '{value.isoformat()}'"
        if value
        else "CAST(NULL AS timestamp_ntz)"
    )


def date_literal(value: date | None) -> Column:
    """Return a date literal. The value is passed as a string to avoid time zone and calendar conversions."""
    return F.expr(f"DATE '{value.isoformat()}'" if value else "date(NULL)")


def month_start(period: Column | str) -> Column:
    """Return the first day of the month as a date."""
    return F.trunc(as_column(period).cast("date"), "month")


def month_offset(period: Column | str, months: Column | int) -> Column:
    """Add calendar months to a date, clamping to the last day of the resulting month."""
    return F.add_months(as_column(period).cast("date"), months)


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def shift_month(month: date, months: int) -> date:
    """Shift a Python date by ``months`` and return the first day of the resulting month."""
    year, month_index = divmod(month.year * 12 + month.month - 1 + months, 12)
    return date(year, month_index + 1, 1)


def date_parts(period: Column | str) -> dict[str, Column]:
    """Return the month and year expressions, keyed by column name."""
    date_col = as_column(period).cast("date")
    return dict(zip(DATE_PARTS, (F.month(date_col), F.year(date_col))))


def cyclical_month(period: Column | str) -> dict[str, Column]:
    """Return the cyclical (sine and cosine) encoding of the month, which makes December adjacent to January.

    Values are rounded to 14 decimal places so that months with the same sine or cosine compare
    exactly equal and a model cannot distinguish them by floating-point noise.
    """
    month_index = F.month(as_column(period).cast("date")) - 1
    features = {}
    for name, trig_func in zip(SEASON_FEATURES, (math.sin, math.cos)):
        values = (
            round(trig_func(math.tau * month / 12), 14) + 0.0 for month in range(1, 13)
        )
        features[name] = F.get(F.expr(double_array(values)), month_index)
    return features
