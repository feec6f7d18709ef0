"""Calendar features of epoch seconds, always in UTC.

Hour and weekday come from integer arithmetic on the epoch, so they do not depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
# Weekday names, Sunday first, matching week_day numbers 1 to 7.
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_timestamp(seconds: Column | str) -> Column:
    """The instant ``seconds`` after 1970-01-01 00:00:00 UTC."""
    return F.timestamp_seconds(_col(seconds))


def hour_of_day(seconds: Column | str) -> Column:
    """UTC hour, 0 to 23."""
    return F.floor(F.pmod(_col(seconds), F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def week_day(seconds: Column | str) -> Column:
    """UTC day of week, Sunday = 1 to Saturday = 7 (1970-01-01 was a Thursday, 5)."""
    day = F.floor(_col(seconds) / SECONDS_PER_DAY)
    return (F.pmod(day + 4, F.lit(7)) + 1).cast("int")


def day_name(seconds: Column | str) -> Column:
    """Full English name of the UTC weekday."""
    names = F.array(*[F.lit(d) for d in DAY_NAMES])
    return F.when(_col(seconds).isNotNull(), F.element_at(names, week_day(seconds)))
