"""Day arithmetic for validation ranges.

Readings carry zoneless timestamps (``timestamp_ntz``). All bounds are built
from dates and cast to ``timestamp_ntz``, so neither the session time zone nor
daylight saving can move a reading to another day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_KEY_FORMAT = "yyyyMMdd"


def as_date(value: dt.date | str) -> dt.date:
    """Accept a ``date``, a ``datetime`` or ISO / ``yyyyMMdd`` text."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    text = str(value).strip()
    if len(text) == 8 and text.isdigit():
        return dt.datetime.strptime(text, "%Y%m%d").date()
    return dt.date.fromisoformat(text)


def days_between(start: dt.date | str, end: dt.date | str) -> list[dt.date]:
    """The days of the inclusive range ``[start, end]``.

    A start after the end is an error: a backwards range never means "nothing".
    """
    lo, hi = as_date(start), as_date(end)
    if lo > hi:
        raise ValueError(f"start {lo} is after end {hi}")
    return [lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)]


def day_key(day: dt.date | str) -> str:
    """The ``yyyyMMdd`` label MDM stores for a day."""
    return as_date(day).strftime("%Y%m%d")


def day_keys(start: dt.date | str, end: dt.date | str) -> list[str]:
    """``yyyyMMdd`` labels of every day in the inclusive range."""
    return [day_key(d) for d in days_between(start, end)]


def day_bounds(start: dt.date | str, end: dt.date | str) -> tuple[Column, Column]:
    """Half-open reading-time bounds ``[start 00:00, end + 1 day 00:00)``.

    Both are ``timestamp_ntz`` literals, which Catalyst folds and pushes into
    the Parquet scan.
    """
    lo = as_date(start)
    hi = as_date(end) + dt.timedelta(days=1)
    if lo >= hi:
        raise ValueError(f"start {start} is after end {end}")
    return (
        F.lit(lo).cast("timestamp_ntz"),
        F.lit(hi).cast("timestamp_ntz"),
    )


def reading_date(ts: Column | str) -> Column:
    """Calendar day of a zoneless reading time; midnight starts a day."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.to_date(col)


def parse_day_key(label: Column | str) -> Column:
    """Date named by a ``yyyyMMdd`` label, or null for anything else.

    Only exactly eight ASCII digits forming a real calendar date parse:
    spaces, dashes, blanks, seven digits or ``20240230`` give null. The regex
    guard keeps lenient parsing from accepting other shapes.
    """
    col = F.col(label) if isinstance(label, str) else label
    text = col.cast("string")
    return F.when(
        text.rlike("^[0-9]{8}$"), F.try_to_date(text, DAY_KEY_FORMAT)
    )


def format_day_key(day: Column | str, fmt: str = DAY_KEY_FORMAT) -> Column:
    """Date as ``yyyyMMdd`` (or another pattern) text."""
    col = F.col(day) if isinstance(day, str) else day
    return F.date_format(col, fmt)


def day_table_name(day: dt.date | str, pattern: str) -> str:
    """Per-day table name from the unpadded day of month, e.g. ``day{n}_hes_blp``."""
    return pattern.format(n=as_date(day).day)


def date_spine(spark, start: dt.date | str, end: dt.date | str):
    """One row per day of the inclusive range, as column ``read_date``."""
    lo, hi = as_date(start), as_date(end)
    if lo > hi:
        raise ValueError(f"start {lo} is after end {hi}")
    return spark.range(1).select(
        F.explode(
            F.sequence(F.lit(lo), F.lit(hi), F.expr("interval 1 day"))
        ).alias("read_date")
    )


def ntz_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zoneless timestamp.

    Built from the calendar fields, which ``timestamp_ntz`` stores as they
    are; converting through ``timestamp`` would apply the session time zone
    and its daylight-saving shifts.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    days = F.datediff(F.to_date(col), F.lit(dt.date(1970, 1, 1))).cast("long")
    seconds = F.date_part(F.lit("SECOND"), col)
    return (
        days * F.lit(86_400_000_000)
        + F.hour(col).cast("long") * F.lit(3_600_000_000)
        + F.minute(col).cast("long") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("long")
    )


def ntz_seconds_between(earlier: Column | str, later: Column | str) -> Column:
    """Seconds from ``earlier`` to ``later`` as a double, with microseconds."""
    return (ntz_micros(later) - ntz_micros(earlier)) / F.lit(1_000_000.0)
