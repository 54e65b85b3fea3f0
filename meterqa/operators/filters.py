"""Row filters and projections.

Every filter is a plain Column predicate over raw columns, so Catalyst pushes
it into the Parquet scan (``PushedFilters``) and prunes unread columns.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterqa.functions.dates import as_date, day_bounds
from meterqa.rules import ValidationRules


def active_condition(rules: ValidationRules) -> Column:
    """Registry-row predicate: active status, installed, the given entry type if the rules name one."""
    installed = (F.col("record_status") == F.lit(rules.active_status)) & F.col("mtr_installed_date").isNotNull()
    if rules.entry_type is None:
        return installed
    return installed & (F.col("mtr_entry_type") == F.lit(rules.entry_type))


def active_keys(registry: DataFrame, rules: ValidationRules) -> DataFrame:
    """Meter numbers of qualifying registry rows, repeats kept.

    The build side of a semi-join: repeated keys there never multiply rows,
    so no de-duplicating shuffle is spent on it.
    """
    return registry.filter(active_condition(rules) & F.col("mtr_number").isNotNull()).select("mtr_number")


def active_meters(registry: DataFrame, rules: ValidationRules) -> DataFrame:
    """Distinct non-null meter numbers with at least one qualifying registry row.

    A key with several rows qualifies if any one of them does. Keys are
    compared exactly; the result has one row per key, so joins on it never
    multiply rows.
    """
    return active_keys(registry, rules).distinct()


def filter_time_range(
    df: DataFrame, ts_col: str, start: dt.date | str, end: dt.date | str
) -> DataFrame:
    """Keep rows with ``ts_col`` in ``[start 00:00, end + 1 day 00:00)``; nulls drop."""
    lo, hi = day_bounds(start, end)
    return df.filter((F.col(ts_col) >= lo) & (F.col(ts_col) < hi))


def success_condition(rules: ValidationRules) -> Column:
    """Both head-end success markers, matched exactly (nulls fail)."""
    return (F.col("status") == F.lit(rules.success_status)) & (
        F.col("status_message") == F.lit(rules.success_message)
    )


def filter_successful(df: DataFrame, rules: ValidationRules) -> DataFrame:
    """Keep head-end rows whose status and message are both the success markers."""
    return df.filter(success_condition(rules))


def filter_day_keys(df: DataFrame, day_col: str, keys: Iterable[str]) -> DataFrame:
    """Keep rows whose day label equals one of ``keys`` exactly (no trimming)."""
    return df.filter(F.col(day_col).isin(list(keys)))


def incomplete_condition(cnt: Column, complete_counts: Iterable[int]) -> Column:
    """A count that is below the largest complete count and not itself complete.

    For ``(48, 96)`` this is exactly ``cnt < 48 or 49 <= cnt <= 95``: 48 and
    anything from 96 up pass.
    """
    counts = sorted({int(c) for c in complete_counts})
    return (cnt < F.lit(counts[-1])) & ~cnt.isin(counts)


def filter_incomplete(
    df: DataFrame, cnt_col: str, complete_counts: Iterable[int]
) -> DataFrame:
    """Keep rows whose count falls in an incomplete band."""
    return df.filter(incomplete_condition(F.col(cnt_col), complete_counts))


def project_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename: ``{"meter_number": "mtr_number"}``."""
    return df.select([F.col(src).alias(dst) for src, dst in mapping.items()])


def day_slice(df: DataFrame, day: dt.date | str, date_col: str = "read_date") -> DataFrame:
    """One day of a multi-day result, without the date column."""
    return df.filter(F.col(date_col) == F.lit(as_date(day))).drop(date_col)
