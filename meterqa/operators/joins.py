"""Equi-joins that restrict readings to meters and meter-days.

All restrictions are semi-joins: they never multiply rows, whatever the
registry holds twice. Spark picks the strategy: under AQE a small side is
broadcast after its runtime size is measured against
``spark.sql.autoBroadcastJoinThreshold``, and a large one is sort-merge
joined with skewed partitions split.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterqa.functions.dates import parse_day_key

METER_PARTS = 16
# Meter numbers that are broadcast at most, some tens of megabytes.
MAX_BROADCAST_KEYS = 500_000


def _dealt(readings: DataFrame, per_meter: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """``per_meter`` with a row for each of ``METER_PARTS`` parts, and the condition that meets readings with one of them."""
    parts = F.explode(F.sequence(F.lit(0), F.lit(METER_PARTS - 1)))
    keys = per_meter.withColumnRenamed("mtr_number", "_meter").withColumn("_part", parts)
    part = F.pmod(F.xxhash64(*readings.columns), F.lit(METER_PARTS)).cast("int")
    return keys, (F.col(key) == F.col("_meter")) & (part == F.col("_part"))


def semi_join_active(
    readings: DataFrame, active: DataFrame, key: str = "mtr_number"
) -> DataFrame:
    """Readings whose ``key`` equals an active meter number exactly.

    Each meter's readings are dealt into ``METER_PARTS`` parts and every key is
    listed once for each part. Where the keys are too many to broadcast, a
    meter with a large share of all readings so spreads over that many tasks.
    """
    keys, same = _dealt(readings, active.select("mtr_number"), key)
    return readings.join(keys, same, "left_semi")


def look_up_meters(readings: DataFrame, per_meter: DataFrame, key: str = "mtr_number") -> DataFrame:
    """All readings, with the columns that ``per_meter`` has for their meter, else nulls.

    ``per_meter`` has one row for each ``mtr_number``. Meters are dealt into
    parts as in :func:`semi_join_active`.
    """
    keys, same = _dealt(readings, per_meter, key)
    return readings.join(keys, same, "left").drop("_meter", "_part")


def broadcast_join_active(
    readings: DataFrame, active: DataFrame, key: str = "mtr_number", most: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """The same restriction with a forced broadcast of the keys, if there are at most ``most``.

    The keys are counted first; more of them are joined by :func:`semi_join_active`.
    """
    keys = active.select(F.col("mtr_number").alias("_active_key")).distinct()
    if keys.limit(most + 1).count() > most:
        return semi_join_active(readings, active, key)
    return readings.join(F.broadcast(keys), F.col(key) == F.col("_active_key"), "inner").drop("_active_key")


def semi_join_incomplete(hes: DataFrame, incomplete: DataFrame) -> DataFrame:
    """HES meter-days that are also in that day's incomplete MDM set."""
    return hes.join(
        incomplete.select("read_date", "mtr_number"), ["read_date", "mtr_number"], "left_semi"
    )


def join_on_day_and_meter(hes: DataFrame, mdm: DataFrame, mdm_day_col: str = "read_date") -> DataFrame:
    """Inner join on day and meter; an MDM day label is parsed from text first."""
    if mdm_day_col != "read_date":
        mdm = mdm.withColumn("read_date", parse_day_key(mdm_day_col)).drop(mdm_day_col)
    return hes.join(mdm, ["read_date", "mtr_number"], "inner")
