"""Time arithmetic that gives the same answer in every session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_utc_timestamp,
    lit,
    overlay,
    rpad,
    timestamp_add,
    timestamp_seconds,
    unix_micros,
    when,
)


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")


def _to_local_timestamp(instant: Column | str, zone: str = "UTC") -> Column:
    shifted = instant if zone == "UTC" else from_utc_timestamp(instant, zone)
    return timestamp_add("MICROSECOND", unix_micros(shifted), _epoch())


def format_iso_timestamp(instant: Column | str, zone: str = "UTC") -> Column:
    """``YYYY-MM-DDTHH:MM:SS.ffffff`` in ``zone``, without the fraction when it is zero."""
    text = overlay(_to_local_timestamp(instant, zone).cast("string"), lit("T"), 11)
    return when(unix_micros(instant) % 1_000_000 == 0, text).otherwise(
        rpad(text, 26, "0")
    )


def utc_date(instant: Column | str) -> Column:
    """The UTC day on which an instant lies."""
    return _to_local_timestamp(instant).cast("date")


def start_of_utc_day(day: date) -> Column:
    """The instant at which a UTC day begins."""
    return lit(f"{day.isoformat()}T00:00:00Z").cast("timestamp")


def from_naive_utc(wall_time: Column) -> Column:
    """The instant that a timestamp without a zone names when it is read as UTC."""
    return timestamp_seconds((wall_time - _epoch()).cast("decimal(18, 6)"))


def parse_iso_timestamp(text: Column) -> Column:
    """The instant of a UTC time written like ``iso_text``; null if it is no such real time."""
    spelled = text.rlike(r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{6})?\z")
    return when(spelled, concat(text, lit("Z")).try_cast("timestamp"))
