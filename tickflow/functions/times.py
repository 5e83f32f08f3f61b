"""Strict parsing of tick event times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event time text: a date, one space, a time, and an optional 1-6 digit fraction.
TICK_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"


def parse_tick_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.f{1,6}]`` as a UTC instant, else null.

    The zone is part of the parsed text, so the result does not depend on the
    session time zone. Impossible dates and times (Feb 30, hour 24, minute 61,
    second 60) give null.
    """
    return F.when(text.rlike(TICK_TIME_PATTERN), F.concat(text, F.lit("Z")).try_cast("timestamp"))
