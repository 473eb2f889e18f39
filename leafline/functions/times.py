"""ISO-8601 parsing and time-of-day formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted reading-time text: date, 'T' or one space, time, an optional
# fraction of one to six digits and an optional zone ('Z' or +hh:mm / -hh:mm).
ISO_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?\z"


def parse_iso_utc(c: Column) -> Column:
    """Parse ISO-8601 text to a UTC timestamp; anything else becomes null.

    A zoneless value is read as UTC (the session zone), a zoned value is
    converted to UTC, and microseconds are kept. Text that does not match
    the accepted shape, impossible dates and null give null, so a bad value
    never aborts the batch.
    """
    return F.when(c.rlike(ISO_TIMESTAMP_PATTERN), F.try_to_timestamp(c))


def time_of_day_text(ts: Column) -> Column:
    """UTC time of day as ``HH:mm:ss.SSSSSS``, always with six fraction digits."""
    return F.date_format(ts, "HH:mm:ss.SSSSSS")
