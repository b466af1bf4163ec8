"""Run clock, ISO time parsing and epoch conversions.

Every job takes an explicit ``as_of`` instead of reading the clock, so a run
cannot straddle midnight and reruns are reproducible.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Default run time of every job: the end of the landed window.
DEFAULT_AS_OF = dt.datetime(2027, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)

# ISO-8601 date-time with optional fraction and an explicit offset.
_ISO_WITH_OFFSET = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
# ISO-8601 UTC time in whole seconds, as the repository API writes it.
_ISO_UTC_SECONDS = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z$"


def as_timestamp(as_of: dt.datetime | str | None) -> dt.datetime:
    """Normalise a run time to an aware UTC datetime."""
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=dt.timezone.utc)
    return as_of.astimezone(dt.timezone.utc)


def ts_literal(as_of: dt.datetime) -> Column:
    """A timestamp literal for a UTC run time (folded as a constant)."""
    text = as_of.astimezone(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(text))


def epoch_of(as_of: dt.datetime) -> int:
    return int(as_of.timestamp())


def run_day(as_of: dt.datetime) -> dt.date:
    return as_of.astimezone(dt.timezone.utc).date()


def iso_offset_time(text: Column) -> Column:
    """Parse ISO time that carries an explicit offset; NULL otherwise.

    Spark's parser accepts times without an offset, so the offset is checked
    explicitly first.
    """
    return F.when(
        F.coalesce(text.rlike(_ISO_WITH_OFFSET), F.lit(False)),
        F.try_to_timestamp(F.regexp_replace(text, r"(\.\d{1,6})\d*", "$1"), F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")),
    )


def is_iso_utc_seconds(text: Column) -> Column:
    return F.coalesce(text.rlike(_ISO_UTC_SECONDS), F.lit(False))


def iso_utc_epoch(text: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ssZ`` to epoch seconds, always read as UTC."""
    return F.when(
        is_iso_utc_seconds(text),
        F.unix_seconds(F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX"))),
    )


def minutes_later_local(as_of: dt.datetime, minutes: int, offset: str = "+08:00") -> str:
    """Run time plus ``minutes``, shown at ``offset`` as ``yyyy-MM-dd HH:mm``."""
    sign = 1 if offset[0] == "+" else -1
    hours, mins = (int(p) for p in offset[1:].split(":"))
    zone = dt.timezone(sign * dt.timedelta(hours=hours, minutes=mins))
    return (as_of + dt.timedelta(minutes=minutes)).astimezone(zone).strftime("%Y-%m-%d %H:%M")
