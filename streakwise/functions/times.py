"""Millisecond event times.

Event times are wall-clock values kept at millisecond precision. Spark's
``TIMESTAMP`` is used for them (a UTC session makes it wall-clock), because
watermarks and ``unix_millis`` do not accept ``TIMESTAMP_NTZ``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted text form of a time: date, a space, time of day, optional fraction.
TIME_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_millis_timestamp(c: Column | str) -> Column:
    """Cast a timestamp (zone-less or not) to TIMESTAMP, cut to milliseconds."""
    return F.date_trunc("MILLISECOND", _col(c).cast("timestamp"))


def text_to_millis_timestamp(c: Column | str) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS[.fraction]`` text; anything else is null."""
    text = _col(c)
    return F.when(
        text.rlike(TIME_TEXT_PATTERN),
        F.date_trunc("MILLISECOND", text.try_cast("timestamp")),
    )


def epoch_millis(c: Column | str) -> Column:
    """Milliseconds since the epoch of a TIMESTAMP column."""
    return F.unix_millis(_col(c))


def millis_to_timestamp(c: Column | str) -> Column:
    """TIMESTAMP from milliseconds since the epoch."""
    return F.timestamp_millis(_col(c))
