"""Writers for validation outputs: Parquet datasets partitioned by day, or per-day tables.

Stored outputs are partitioned by ``read_date``. Replacing days uses dynamic
partition overwrite, so days outside the request are never touched, and a
requested day that has no new rows is overwritten with an empty file so stale
rows cannot survive a rerun. Partitioned writes are rebalanced by day first
(AQE splits large days and merges small ones), so each day gets a few
evenly sized files instead of one file per task.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterqa.functions.dates import as_date, day_table_name


def sink_append(df: DataFrame, target: str, partition_by: Iterable[str] = ()) -> None:
    """Append rows to a Parquet dataset."""
    cols = list(partition_by)
    writer = (df.hint("rebalance", *cols) if cols else df).write.mode("append")
    if cols:
        writer = writer.partitionBy(*cols)
    writer.parquet(target)


def sink_overwrite(df: DataFrame, target: str, writers: int | None = None) -> None:
    """Replace a whole Parquet dataset, optionally with ``writers`` output tasks."""
    out = df.coalesce(writers) if writers else df
    out.write.mode("overwrite").parquet(target)


def partition_path(target: str, day: dt.date | str, date_col: str = "read_date") -> str:
    return os.path.join(target, f"{date_col}={as_date(day).isoformat()}")


def replace_found_days(df: DataFrame, target: str, date_col: str = "read_date") -> None:
    """Replace the days of ``target`` that ``df`` has rows of; rows without a date form a group of their own."""
    (
        df.hint("rebalance", date_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(date_col)
        .parquet(target)
    )


def replace_days(
    df: DataFrame,
    target: str,
    days: Iterable[dt.date | str],
    date_col: str = "read_date",
    present: Iterable[dt.date] | None = None,
) -> list[dt.date]:
    """Make each requested day of ``target`` hold exactly ``df``'s rows of that day.

    Rows of other days in ``df`` are ignored; days of ``target`` outside the
    request keep their files. Returns the requested days that ended empty.
    ``present`` (the days that have rows, if the caller knows them) saves a
    pass over ``df``; otherwise ``df`` should be materialized first, as it is
    read twice.
    """
    wanted = sorted({as_date(d) for d in days})
    if not wanted:
        return []
    rows = df.filter(F.col(date_col).isin(wanted))
    replace_found_days(rows, target, date_col)
    if present is None:
        present = [r[0] for r in rows.select(date_col).distinct().collect()]
    have = {as_date(d) for d in present}
    empty = [d for d in wanted if d not in have]
    if empty:
        spark = df.sparkSession
        payload = T.StructType([f for f in df.schema.fields if f.name != date_col])
        blank = spark.createDataFrame([], payload)
        for day in empty:
            blank.coalesce(1).write.mode("overwrite").parquet(partition_path(target, day, date_col))
    return empty


def read_days(
    spark: SparkSession,
    target: str,
    schema: T.StructType,
    days: Iterable[dt.date | str] | None = None,
    date_col: str = "read_date",
) -> DataFrame:
    """Read a day-partitioned output; a day filter prunes partitions."""
    df = spark.read.schema(schema).parquet(target).select(*schema.fieldNames())
    if days is not None:
        df = df.filter(F.col(date_col).isin(sorted({as_date(d) for d in days})))
    return df


def day_table_names(days: Iterable[dt.date | str], pattern: str) -> dict[dt.date, str]:
    """Per-day table names; two days sharing a name are an error."""
    names: dict[dt.date, str] = {}
    seen: dict[str, dt.date] = {}
    for day in sorted({as_date(d) for d in days}):
        name = day_table_name(day, pattern)
        if name in seen:
            raise ValueError(f"days {seen[name]} and {day} would both write table {name}")
        seen[name] = day
        names[day] = name
    return names


def route_by_day(
    df: DataFrame,
    days: Iterable[dt.date | str],
    pattern: str,
    root: str,
    staging: str,
    writers: int | None = None,
    date_col: str = "read_date",
) -> dict[dt.date, str]:
    """Write each day's rows, without the date, to its own table under ``root``.

    Each per-day table is replaced whole. Name collisions are rejected before
    anything is written. ``df`` is computed once, into the new folder
    ``staging`` partitioned by day, so each table reads its own day only.
    """
    names = day_table_names(days, pattern)
    sink_append(df.filter(F.col(date_col).isin(list(names))), staging, [date_col])
    for day, name in names.items():
        part = read_days(df.sparkSession, staging, df.schema, [day], date_col).drop(date_col)
        if writers:
            part = part.coalesce(writers)
        part.write.mode("overwrite").parquet(os.path.join(root, name))
    return names
