"""Calendar helpers that do not depend on the session time zone.

Timestamps are UTC instants. The UTC day, hour and weekday are computed from
the epoch microseconds, so a session running in another zone gives the same
answers. Day-first and month-first text dates are parsed with an explicit
shape check, so strictness never depends on the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000
# Day/month with one or two digits and a four-digit year.
_SLASH_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"


def utc_unix_day(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int")


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of a timestamp."""
    return F.date_from_unix_date(utc_unix_day(ts))


def utc_hour(ts: Column) -> Column:
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_HOUR)), F.lit(24)).cast("int")


def utc_weekday(ts: Column) -> Column:
    """1 = Monday .. 7 = Sunday. 1970-01-01 was a Thursday."""
    return (F.pmod(utc_unix_day(ts) + F.lit(3), F.lit(7)) + F.lit(1)).cast("int")


def utc_month(ts: Column) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def parse_day_first(c: Column) -> Column:
    """Trimmed ``d/M/yyyy`` text as a date; NULL when NULL or unreadable."""
    t = F.trim(c)
    return F.when(t.rlike(_SLASH_DATE), F.try_to_date(t, "d/M/yyyy"))


def parse_month_first(c: Column) -> Column:
    """Trimmed ``M/d/yyyy`` text as a date; NULL when NULL or unreadable."""
    t = F.trim(c)
    return F.when(t.rlike(_SLASH_DATE), F.try_to_date(t, "M/d/yyyy"))


def parse_day_first_strict(c: Column, what: str = "date") -> Column:
    """As :func:`parse_day_first`, but a non-NULL unreadable value fails the job."""
    parsed = parse_day_first(c)
    return F.when(
        c.isNotNull() & parsed.isNull(),
        F.raise_error(F.concat(F.lit(f"unreadable {what}: '"), c, F.lit("'"))),
    ).otherwise(parsed)


def utc_iso(ts: Column) -> Column:
    """ISO-8601 UTC text of a timestamp, e.g. 2024-10-24T06:14:44.817953Z.

    Built from the epoch microseconds, so the session time zone never
    changes the text.
    """
    micros = F.unix_micros(ts)
    of_day = F.pmod(micros, F.lit(_MICROS_PER_DAY))

    def part(n, width):
        return F.lpad(n.cast("string"), width, "0")

    return F.when(
        ts.isNotNull(),
        F.concat(
            F.date_format(utc_date(ts), "yyyy-MM-dd"),
            F.lit("T"),
            part(F.floor(of_day / F.lit(_MICROS_PER_HOUR)), 2),
            F.lit(":"),
            part(F.floor(F.pmod(of_day, F.lit(_MICROS_PER_HOUR)) / F.lit(60_000_000)), 2),
            F.lit(":"),
            part(F.floor(F.pmod(of_day, F.lit(60_000_000)) / F.lit(1_000_000)), 2),
            F.lit("."),
            part(F.pmod(of_day, F.lit(1_000_000)), 6),
            F.lit("Z"),
        ),
    )
