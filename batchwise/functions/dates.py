"""Run-date validation and UTC day arithmetic as Spark column expressions.

A run date is valid when the whole text, untrimmed, is four ASCII digits,
'-', one or two ASCII digits, '-', one or two ASCII digits, and names a real
proleptic Gregorian date with year >= 1. Valid dates are normalised to the
zero-padded 'YYYY-MM-DD' form, so '2024-3-5' and '2024-03-05' name one day.
"""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# The accepted shape of a run date; \z anchors at the very end, so a trailing
# newline is rejected too.
RUN_DATE_SHAPE = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_PY_SHAPE = re.compile(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", re.ASCII)

MICROS_PER_DAY = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def run_date(c) -> Column:
    """The DATE a run-date text names, or NULL when the text is not a valid run date."""
    c = _col(c)
    parsed = F.try_to_date(c, "yyyy-M-d")
    return F.when(c.rlike(RUN_DATE_SHAPE) & (F.year(parsed) >= 1), parsed)


def normalized_run_date(c) -> Column:
    """Zero-padded 'YYYY-MM-DD' text of a valid run date, else NULL."""
    return F.date_format(run_date(c), "yyyy-MM-dd")


def normalize_date_arg(text: str | None) -> str:
    """Validate one run-date argument on the driver, before any Spark work.

    Raises ValueError for anything that is not a valid run date.
    """
    if not isinstance(text, str) or not _PY_SHAPE.fullmatch(text):
        raise ValueError(f"invalid run date {text!r}: expected YYYY-MM-DD")
    y, m, d = (int(p) for p in text.split("-"))
    try:
        day = date(y, m, d)
    except ValueError as exc:
        raise ValueError(f"invalid run date {text!r}: {exc}") from None
    return day.isoformat()


def utc_day(ts) -> Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.call_function("div", micros - F.pmod(micros, F.lit(MICROS_PER_DAY)), F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day_start(d) -> Column:
    """Timestamp of 00:00 UTC on a DATE (or 'YYYY-MM-DD' text) column."""
    day = F.to_date(_col(d))
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(MICROS_PER_DAY))
