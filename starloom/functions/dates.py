"""Calendar helpers used by the facts and the audit columns."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_start(col: Column | str) -> Column:
    """First day of the calendar month of a timestamp, as a date (NULL stays NULL)."""
    return F.trunc(F.col(col) if isinstance(col, str) else col, "month")


def year_month(col: Column | str) -> Column:
    """The month of a timestamp as ``yyyy-MM`` text (NULL stays NULL)."""
    month = month_start(col)  # a date, which no time zone shifts
    return F.substring(month.cast("string"), 1, 7)


def load_timestamp(at: _dt.datetime | str | None = None) -> Column:
    """One ``timestamp_ntz`` literal for the audit columns of a run.

    ``at`` may be a datetime or ``yyyy-MM-dd HH:mm:ss`` text; without it the session's
    local time at planning is used, so all rows of one load share the same value.
    """
    if at is None:
        return F.localtimestamp()
    if isinstance(at, str):
        at = _dt.datetime.fromisoformat(at)
    # from text, so neither the Python process's zone nor the session zone shifts it
    return F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz")
