"""Wall-clock timestamps as numbers and hours, whatever the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def microseconds(ts: str | Column) -> Column:
    """Wall-clock microseconds since 1970."""
    seconds = F.unix_date(F.to_date(ts)).cast("long") * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("second"), ts) * 1_000_000).cast("long")


def day_number(ts: str | Column) -> Column:
    """Calendar days since 1970."""
    return F.unix_date(F.to_date(ts))
