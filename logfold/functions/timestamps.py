"""ISO 8601 log timestamps as wall-clock ``timestamp_ntz`` values in whole seconds.

Accepted text, after every ``Z`` is replaced by ``+00:00``:

* a date: ``YYYY-MM-DD``, ``YYYYMMDD``, or an ISO week date ``YYYY-Www``,
  ``YYYY-Www-D``, ``YYYYWww``, ``YYYYWwwD`` (day defaults to Monday);
* optionally one separator character of any kind and a time ``HH``,
  ``HH:MM``, ``HH:MM:SS``, ``HHMM`` or ``HHMMSS``, with an optional fraction
  of one or more digits after ``.`` or ``,``;
* optionally an offset: ``+`` or ``-`` and any of these time forms, fractions included,
  under 24 hours in all.

Fields must be valid (a real day, hour 0-23, minute and second 0-59, year
from 1). The offset is dropped, not applied, and the fraction is cut off,
so the result is the time as written. Anything else gives null.

Everything here is a built-in column expression: one regular-expression
match rewrites the text into a canonical ``|``-separated form, which
``from_csv`` splits into named parts once, then a cast validates the result.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Groups: 1-3 calendar date with dashes, 4-6 compact calendar date,
# 7-9 week date with dashes, 10-12 compact week date, 13-17 time
# (hour, minute and second with colons, minute and second without),
# 18-23 offset (sign, hours, minutes and seconds with colons and without).
TIMESTAMP_PATTERN = (
    r"(?s)^(?:(\d{4})-(\d{2})-(\d{2})|(\d{4})(\d{2})(\d{2})"
    r"|(\d{4})-W(\d{2})(?:-(\d))?|(\d{4})W(\d{2})(\d)?)"
    r"(?:.(\d{2})(?::(\d{2})(?::(\d{2}))?|(\d{2})(\d{2})?)?(?:[.,]\d+)?"
    r"(?:([+-])(\d{2})(?::(\d{2})(?::(\d{2}))?|(\d{2})(\d{2})?)?(?:[.,]\d+)?)?)?\z"
)
# Canonical form of a match: calendar year, month, day | week year, week,
# weekday | hour, minute, second | offset hours, minutes, seconds.
_CANONICAL = "$1$4|$2$5|$3$6|$7$10|$8$11|$9$12|$13|$14$16|$15$17|$19|$20$22|$21$23"


_PARTS_SCHEMA = (
    "y string, mo string, d string, wy string, w string, wd string, "
    "h string, mi string, s string, oh string, om string, os string"
)


def _two(value: Column) -> Column:
    return F.coalesce(value, F.lit("00"))


def _week_date(year: Column, week: Column, weekday: Column) -> Column:
    """Calendar date of an ISO week date; null when the week does not exist."""
    jan4 = F.make_date(year, F.lit(1), F.lit(4))
    week1_monday = F.date_sub(jan4, F.weekday(jan4))
    weeks_in_year = F.weekofyear(F.make_date(year, F.lit(12), F.lit(28)))
    valid = (week >= 1) & (week <= weeks_in_year) & (weekday >= 1) & (weekday <= 7)
    return F.when(
        valid, F.date_add(week1_monday, (week - 1) * 7 + (weekday - 1))
    )


def normalize_timestamp(text: Column) -> Column:
    """Wall-clock ``timestamp_ntz`` of an ISO 8601 string column, or null."""
    t = F.replace(text, F.lit("Z"), F.lit("+00:00"))
    matches = t.rlike(TIMESTAMP_PATTERN)
    canonical = F.when(matches, F.regexp_replace(t, TIMESTAMP_PATTERN, _CANONICAL))
    p = F.from_csv(canonical, _PARTS_SCHEMA, {"sep": "|", "mode": "PERMISSIVE"})
    year, month, day = p["y"], p["mo"], p["d"]
    wyear, week, wday = p["wy"], p["w"], p["wd"]
    hour, minute, second = p["h"], p["mi"], p["s"]
    off_h, off_m, off_s = p["oh"], p["om"], p["os"]

    wyear_i = wyear.try_cast("int")
    week_date = _week_date(
        wyear_i, week.try_cast("int"), F.coalesce(wday.try_cast("int"), F.lit(1))
    )
    date_text = F.coalesce(
        F.concat(year, F.lit("-"), month, F.lit("-"), day),
        F.when(wyear_i >= 1, F.date_format(week_date, "yyyy-MM-dd")),
    )
    stamp = F.concat(
        date_text, F.lit(" "), _two(hour), F.lit(":"), _two(minute), F.lit(":"), _two(second)
    )
    offset_seconds = (
        F.coalesce(off_h.try_cast("int"), F.lit(0)) * 3600
        + F.coalesce(off_m.try_cast("int"), F.lit(0)) * 60
        + F.coalesce(off_s.try_cast("int"), F.lit(0))
    )
    year_ok = F.coalesce(year.try_cast("int"), wyear_i) >= 1
    ok = matches & year_ok & (offset_seconds < 86400)
    return F.when(ok, stamp.try_cast("timestamp_ntz"))
