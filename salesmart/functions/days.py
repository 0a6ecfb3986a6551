"""Column functions for purchase days and arrival times.

A purchase day is text.  It is *well formed* when it is exactly ``yyyy-MM-dd``
in ASCII digits and names a real calendar date; ``2023/05/01``, ``2023-5-1``,
`` 2023-05-01`` and ``2023-05-01T00:00:00`` are not.  All time arithmetic is
done on epoch microseconds, so results are in UTC whatever the session time
zone is.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MICROS_PER_DAY = 86_400_000_000

_DAY_RE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def is_well_formed_day(col: Column | str) -> Column:
    """True when the text is a real ``yyyy-MM-dd`` date, False otherwise (never NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(
        c.rlike(DAY_PATTERN) & F.try_to_date(c, "yyyy-MM-dd").isNotNull(),
        F.lit(False),
    )


# Spellings of a day that leave no doubt, and where year, month and day stand in them.
_DAY_FORMS = [
    (r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$", (1, 2, 3)),
    (r"^([0-9]{4})/([0-9]{2})/([0-9]{2})$", (1, 2, 3)),
    (r"^([0-9]{2})-([0-9]{2})-([0-9]{4})$", (3, 2, 1)),
    (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$", (1, 2, 3)),
]


def repaired_day(col: Column | str) -> Column:
    """The day that a text means, as ``yyyy-MM-dd``; NULL if it is none of the known spellings of a real date."""
    c = F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"^\s+|\s+$", "")
    spelled = [
        F.when(c.rlike(form), F.concat_ws("-", *[F.lpad(F.regexp_extract(c, form, i), 2 if i != year else 4, "0") for i in (year, month, day)]))
        for form, (year, month, day) in _DAY_FORMS
    ]
    found = F.coalesce(*spelled)
    return F.when(is_well_formed_day(found), found)


def check_day(day: str) -> str:
    """Validate a run day given by a caller; raise ``ValueError`` unless it is a real date."""
    if not isinstance(day, str) or not _DAY_RE.fullmatch(day):
        raise ValueError(f"run day must be a yyyy-MM-dd string, got {day!r}")
    try:
        _dt.date.fromisoformat(day)
    except ValueError as exc:
        raise ValueError(f"run day {day!r} is not a calendar date") from exc
    return day


def days_between(first: str, last: str) -> list[str]:
    """Every day from ``first`` to ``last`` inclusive, as ``yyyy-MM-dd`` text."""
    start = _dt.date.fromisoformat(check_day(first))
    end = _dt.date.fromisoformat(check_day(last))
    if end < start:
        raise ValueError(f"range ends before it starts: {first} .. {last}")
    return [(start + _dt.timedelta(days=i)).isoformat() for i in range((end - start).days + 1)]


def day_start(col: Column | str) -> Column:
    """Timestamp of 00:00 UTC on a well-formed day (NULL for any other text)."""
    c = F.col(col) if isinstance(col, str) else col
    as_date = F.when(is_well_formed_day(c), F.try_to_date(c, "yyyy-MM-dd"))
    return F.timestamp_micros(F.unix_date(as_date).cast("long") * F.lit(MICROS_PER_DAY))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def day_key(ts: Column | str) -> Column:
    """The ``yyyy-MM-dd`` key of a timestamp's UTC day, zero padded."""
    return F.date_format(utc_date(ts), "yyyy-MM-dd")


def utc_timestamp_text(ts: Column | str) -> Column:
    """A timestamp written ``yyyy-MM-dd HH:mm:ss.SSSSSS`` in UTC."""
    c = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(c)
    of_day = F.pmod(micros, F.lit(MICROS_PER_DAY))
    hours = F.floor(of_day / F.lit(3_600_000_000))
    minutes = F.floor(F.pmod(of_day, F.lit(3_600_000_000)) / F.lit(60_000_000))
    seconds = F.floor(F.pmod(of_day, F.lit(60_000_000)) / F.lit(1_000_000))
    fraction = F.pmod(of_day, F.lit(1_000_000))

    def pad(x: Column, n: int) -> Column:
        return F.lpad(x.cast("long").cast("string"), n, "0")

    return F.when(
        c.isNotNull(),
        F.concat(
            day_key(c), F.lit(" "), pad(hours, 2), F.lit(":"), pad(minutes, 2),
            F.lit(":"), pad(seconds, 2), F.lit("."), pad(fraction, 6),
        ),
    )


def whole_days_between(day: Column | str, ts: Column | str) -> Column:
    """Whole days from 00:00 UTC of ``day`` to ``ts``, rounded down (negative before it)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    delta = F.unix_micros(t) - F.unix_micros(day_start(day))
    return F.floor(delta / F.lit(MICROS_PER_DAY)).cast("int")


def as_text(col: Column | str) -> Column:
    """Cast any value to text; integers come out in plain decimal digits."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")
