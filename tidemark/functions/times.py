"""Instants and their contract spelling, independent of the session time zone.

The contract writes every instant in UTC as ``yyyy-MM-ddTHH:mm:ss.SSSZ``,
truncated to milliseconds, and accepts only texts that carry an explicit
offset.  Spark's ``date_format`` and ``to_date`` follow the session zone, so
these helpers go through a UTC wall-clock ``timestamp_ntz`` built from
``unix_micros``, which no zone setting can shift.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CONTRACT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
# A date-time with optional fraction and a mandatory offset (Z or +-HH:MM).
OFFSET_TIME_REGEX = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"
# The same shape without an offset.
NAIVE_TIME_REGEX = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?\z"

_EPOCH_NTZ = "timestamp_ntz'1970-01-01 00:00:00'"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_wall(ts: Column | str) -> Column:
    """The UTC wall-clock time of an instant, as ``timestamp_ntz``."""
    micros = F.unix_micros(_col(ts))
    return F.expr(_EPOCH_NTZ) + micros * F.expr("interval '0.000001' second")


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of an instant."""
    return utc_wall(ts).cast("date")


def contract_time_text(ts: Column | str) -> Column:
    """Contract spelling of an instant: UTC, milliseconds (truncated), ``Z``."""
    return F.date_format(utc_wall(ts), CONTRACT_TIME_FORMAT)


def ntz_as_utc(ntz: Column | str) -> Column:
    """Read a zone-less wall-clock time as a UTC instant."""
    n = _col(ntz)
    return F.make_timestamp(
        F.year(n), F.month(n), F.dayofmonth(n), F.hour(n), F.minute(n), F.date_part(F.lit("SECOND"), n), F.lit("UTC")
    )


def has_offset_shape(text: Column | str) -> Column:
    return F.coalesce(_col(text).rlike(OFFSET_TIME_REGEX), F.lit(False))


def parse_offset_time(text: Column | str) -> Column:
    """The instant named by a date-time text with an explicit offset, else null."""
    t = _col(text)
    return F.when(has_offset_shape(t), F.try_to_timestamp(t))


def millis_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in milliseconds at microsecond precision (double)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1000.0)
