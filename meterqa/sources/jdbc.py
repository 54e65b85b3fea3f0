"""JDBC sources and sinks for running the validation inside a relational database.

Reads are split into parallel JDBC partitions with explicit predicates:
half-open time slices for the HES feed and one day label per partition for
MDM, so every source row in the range is read exactly once. Predicates are
built only from parsed dates and quoted identifiers, never from free text.
Writes replace whole tables with ``truncate=true``, which keeps the table
definition, indexes and grants.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterqa.functions.dates import as_date, day_key, days_between

FETCH_SIZE = 100_000
BATCH_SIZE = 100_000


@dataclass(frozen=True)
class JdbcConnection:
    """A JDBC URL and its connection properties (user, password, driver, ...)."""

    url: str
    properties: dict = field(default_factory=dict)

    def props(self, **extra) -> dict:
        out = {"fetchsize": str(FETCH_SIZE), **self.properties}
        out.update({k: str(v) for k, v in extra.items()})
        return out


def quote_identifier(name: str) -> str:
    """Double-quote a (possibly schema-qualified) identifier, escaping quotes."""
    return ".".join('"' + part.replace('"', '""') + '"' for part in name.split("."))


def _ts_literal(value: dt.datetime) -> str:
    return f"TIMESTAMP '{value.strftime('%Y-%m-%d %H:%M:%S')}'"


def time_slices(start: dt.date | str, end: dt.date | str, n: int) -> list[tuple[dt.datetime, dt.datetime]]:
    """``n`` (at most) half-open slices covering ``[start 00:00, end + 1 day 00:00)``.

    Slices are whole seconds, contiguous and non-overlapping; empty slices
    are dropped.
    """
    days = days_between(start, end)
    lo = dt.datetime.combine(days[0], dt.time())
    hi = dt.datetime.combine(days[-1] + dt.timedelta(days=1), dt.time())
    total = int((hi - lo).total_seconds())
    n = max(1, min(int(n), total))
    cuts = [lo + dt.timedelta(seconds=total * i // n) for i in range(n + 1)]
    return [(a, b) for a, b in zip(cuts, cuts[1:]) if a < b]


def time_slice_predicates(ts_col: str, start: dt.date | str, end: dt.date | str, n: int) -> list[str]:
    """One ``col >= a AND col < b`` predicate per slice; null times fall in none."""
    col = quote_identifier(ts_col)
    return [f"{col} >= {_ts_literal(a)} AND {col} < {_ts_literal(b)}" for a, b in time_slices(start, end, n)]


def day_key_predicates(day_col: str, days) -> list[str]:
    """One ``col = 'yyyyMMdd'`` predicate per distinct day."""
    col = quote_identifier(day_col)
    return [f"{col} = '{day_key(d)}'" for d in sorted({as_date(x) for x in days})]


def scan_jdbc_query(spark: SparkSession, conn: JdbcConnection, sql: str) -> DataFrame:
    """Read the result of a source-side query, so the database filters and projects."""
    return spark.read.format("jdbc").option("url", conn.url).option("query", sql).options(**conn.props()).load()


def scan_jdbc_table(spark: SparkSession, conn: JdbcConnection, table: str) -> DataFrame:
    """Read a whole table in one partition (for small dimensions such as the registry)."""
    return spark.read.jdbc(conn.url, quote_identifier(table), properties=conn.props())


def scan_jdbc_time_range(
    spark: SparkSession,
    conn: JdbcConnection,
    table: str,
    ts_col: str,
    start: dt.date | str,
    end: dt.date | str,
    partitions: int,
) -> DataFrame:
    """Read a time range in ``partitions`` parallel half-open slices."""
    preds = time_slice_predicates(ts_col, start, end, partitions)
    return spark.read.jdbc(
        conn.url, quote_identifier(table), predicates=preds, properties=conn.props(preferTimestampNTZ="true")
    )


def scan_jdbc_day_keys(
    spark: SparkSession, conn: JdbcConnection, table: str, day_col: str, days
) -> DataFrame:
    """Read the rows of a list of ``yyyyMMdd`` day labels, one partition per label."""
    preds = day_key_predicates(day_col, days)
    return spark.read.jdbc(
        conn.url, quote_identifier(table), predicates=preds, properties=conn.props(preferTimestampNTZ="true")
    )


def write_jdbc(
    df: DataFrame,
    conn: JdbcConnection,
    table: str,
    mode: str = "overwrite",
    writers: int | None = None,
    batch_size: int = BATCH_SIZE,
) -> None:
    """Write to a table; ``overwrite`` truncates it instead of dropping it."""
    out = df.coalesce(writers) if writers else df
    props = conn.props(batchsize=batch_size, truncate="true")
    out.write.mode(mode).jdbc(conn.url, quote_identifier(table), properties=props)


def replace_days_jdbc(
    df: DataFrame,
    conn: JdbcConnection,
    table: str,
    days,
    date_col: str = "read_date",
    writers: int | None = None,
) -> None:
    """Make the requested days of a table hold exactly ``df``'s rows, keeping other days.

    Spark's JDBC writer cannot delete rows, so the kept days are read back
    (the day filter is pushed to the database), unioned with the new rows and
    checkpointed, and the table is then truncated and reloaded.
    """
    spark = df.sparkSession
    wanted = sorted({as_date(d) for d in days})
    kept = scan_jdbc_table(spark, conn, table).filter(~F.col(date_col).isin(wanted))
    rows = df.filter(F.col(date_col).isin(wanted)).select(*kept.columns)
    staged = kept.unionByName(rows).checkpoint(eager=True)
    write_jdbc(staged, conn, table, "overwrite", writers)
