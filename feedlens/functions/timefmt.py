"""Time columns: the wire format, UTC days and report cut-offs.

Report windows are anchored on an explicit ``as_of`` instant (UTC), never on
the clock, so a report can be re-run and gives the same rows. Cut-offs are
computed once on the driver and enter the plan as literals, so Parquet
row-group statistics can skip old data.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'Wed Feb 26 17:31:46 +0000 2025': weekday, month, day, time, offset, year.
WIRE_PATTERN = r"^[A-Za-z]{3} [A-Za-z]{3} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+]0000 [0-9]{4}$"
# Spark cannot parse the weekday field, so it is skipped (it is redundant).
WIRE_FORMAT_AFTER_WEEKDAY = "MMM dd HH:mm:ss Z yyyy"


def wire_timestamp(col: Column) -> Column:
    """Parse the feed's timestamp text; null when absent or in another format."""
    parsed = F.try_to_timestamp(F.substring(col, 5, 64), F.lit(WIRE_FORMAT_AFTER_WEEKDAY))
    return F.when(col.rlike(WIRE_PATTERN), parsed)


def parse_instant(as_of: str | datetime) -> datetime:
    """An aware UTC datetime from 'YYYY-MM-DD HH:MM:SS' (UTC) or a datetime."""
    if isinstance(as_of, datetime):
        return as_of if as_of.tzinfo else as_of.replace(tzinfo=timezone.utc)
    text = as_of.strip().replace("T", " ").rstrip("Z")
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def midnight(as_of: str | datetime) -> datetime:
    t = parse_instant(as_of)
    return t.replace(hour=0, minute=0, second=0, microsecond=0)


def instant_literal(t: datetime) -> Column:
    """A timestamp literal for an absolute instant, independent of session zone."""
    micros = int((t - datetime(1970, 1, 1, tzinfo=timezone.utc)) / timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))


def since_midnight(as_of: str | datetime, weeks: int = 0, days: int = 0) -> Column:
    """Start of as_of's UTC day minus a span, as a literal."""
    return instant_literal(midnight(as_of) - timedelta(weeks=weeks, days=days))


def since_instant(as_of: str | datetime, weeks: int = 0, days: int = 0, seconds: int = 0) -> Column:
    """as_of minus a span, as a literal."""
    return instant_literal(parse_instant(as_of) - timedelta(weeks=weeks, days=days, seconds=seconds))


def ntz_literal(as_of: str | datetime) -> Column:
    """as_of as a wall-clock UTC timestamp without zone (for classified_at)."""
    t = parse_instant(as_of)
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def utc_day(col: Column) -> Column:
    """'YYYY-MM-DD' of the instant in UTC (the session zone is pinned to UTC)."""
    return F.date_format(col, "yyyy-MM-dd")


def utc_datum(col: Column) -> Column:
    """'DD.MM.YYYY' of the instant in UTC."""
    return F.date_format(col, "dd.MM.yyyy")
