"""Calendar date checks for date text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DATE_FORMAT = "yyyy-MM-dd"
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def is_calendar_date(c: Column | str) -> Column:
    """True when the text is a real calendar date written yyyy-MM-dd, zero padded.

    ``2016-02-30``, ``2016-13-01``, ``2016-9-1`` and ``2016/09/01`` are false,
    and so is NULL; the result itself is never NULL. The pattern fixes the
    layout and the date cast checks the calendar, which is much cheaper per
    row than parsing with a format.
    """
    c = F.col(c) if isinstance(c, str) else c
    ok = c.rlike(DATE_PATTERN) & c.try_cast("date").isNotNull()
    return F.coalesce(ok, F.lit(False))


def to_date(c: Column | str) -> Column:
    """The date of valid date text, NULL otherwise."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(is_calendar_date(c), c.try_cast("date"))
