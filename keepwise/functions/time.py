"""Date and time helpers that do not depend on the session time zone.

Source timestamps are instants; every calendar date in this library is a UTC
date.  The helpers use epoch arithmetic so results are the same whatever
``spark.sql.session.timeZone`` is set to.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_date(value: str | dt.date) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp column."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int"))


def utc_midnight(d: Column | str) -> Column:
    """Timestamp of midnight UTC at the start of a date column."""
    return F.timestamp_seconds(F.unix_date(_col(d)).cast("long") * SECONDS_PER_DAY)


def month_start(d: Column | str) -> Column:
    return F.trunc(_col(d), "month")


def timestamp_literal(value: str | dt.datetime) -> Column:
    """A UTC timestamp literal; naive values and text are read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_seconds(F.lit(value.timestamp()))


def utc_timestamp_from_text(text: Column | str, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Parse text in ``pattern`` as a UTC time; text in any other form gives NULL."""
    return F.try_to_timestamp(F.concat(_col(text), F.lit("Z")), F.lit(pattern + "X"))


def date_literal_array(dates: Iterable[str | dt.date]) -> Column:
    return F.array(*[F.lit(as_date(d)) for d in sorted({as_date(d) for d in dates})])
