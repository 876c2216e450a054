"""Default parameters of the batch jobs, derived from the data they read.

A batch rerun should give the same answer whenever it runs, so jobs do not
default to the wall clock: the date range defaults to the span of the table,
and the as-of instant to the local midnight that ends its last day.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseledger.settings import DEFAULTS, Settings


def day_span(df: DataFrame, column: str = "local_date") -> tuple[dt.date, dt.date]:
    """First and last day of a date column (one small aggregate); today twice when empty."""
    row = df.agg(F.min(column).alias("a"), F.max(column).alias("b")).first()
    if row is None or row["a"] is None:
        today = dt.datetime.now(dt.timezone.utc).date()
        return today, today
    return row["a"], row["b"]


def end_of_day(day: dt.date, settings: Settings = DEFAULTS) -> dt.datetime:
    """The UTC instant of the local midnight that ends ``day``."""
    nxt = day + dt.timedelta(days=1)
    local = dt.datetime(nxt.year, nxt.month, nxt.day, tzinfo=ZoneInfo(settings.time_zone))
    return local.astimezone(dt.timezone.utc)


def resolve_range(df: DataFrame, desde, hasta, column: str = "local_date"):
    """The given range, or the table's span for a missing bound."""
    if desde is not None and hasta is not None:
        return desde, hasta
    first, last = day_span(df, column)
    return (desde if desde is not None else first.isoformat()), (hasta if hasta is not None else last.isoformat())


def resolve_as_of(df: DataFrame, as_of, column: str = "local_date", settings: Settings = DEFAULTS):
    """The given instant, or the end of the table's last day."""
    if as_of is not None:
        return as_of
    _, last = day_span(df, column)
    return end_of_day(last, settings)
