"""Time arithmetic on epoch milliseconds, independent of the session time zone.

The click log stores times as epoch milliseconds (UTC).  Calendar fields are
derived arithmetically so that results never depend on
``spark.sql.session.timeZone``: 1970-01-01 was a Thursday, so with Monday = 0
the weekday of day number d is (d + 3) mod 7.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def _c(c) -> Column:
    return c if isinstance(c, Column) else F.col(c)


def floor_div(c, divisor: int) -> Column:
    """floor(c / divisor) as bigint; exact for |c| < 2**53."""
    return F.floor(_c(c) / F.lit(divisor)).cast("bigint")


def ms_to_timestamp(c) -> Column:
    """Epoch milliseconds to a timestamp instant; null stays null."""
    return F.timestamp_millis(_c(c))


def ms_to_day_number(c) -> Column:
    return floor_div(c, DAY_MS)


def ms_to_date(c) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.date_from_unix_date(ms_to_day_number(c).cast("int"))


def ms_to_hour(c) -> Column:
    """UTC hour of day, 0 to 23."""
    return F.pmod(floor_div(c, HOUR_MS), F.lit(24)).cast("int")


def ms_to_weekday(c) -> Column:
    """UTC weekday with Monday = 0 and Sunday = 6."""
    return F.pmod(ms_to_day_number(c) + F.lit(3), F.lit(7)).cast("int")


def ms_to_monday(c) -> Column:
    """Day number of the Monday (00:00 UTC) that starts the week of c."""
    d = ms_to_day_number(c)
    return d - F.pmod(d + F.lit(3), F.lit(7))
